"""How far the sources of a corpus differ in their words, and which words tell a source from its language.

Words are counted in one pass over the texts. Each task reads texts until its block
is full, and hands the block's index on as a run sorted by word: for every word a
posting per source, with its documents and occurrences. Runs are dealt into shards
by hashed word, and each shard merges its runs with a heap into frequencies. The
number of shards follows from what the runs hold, and a merge takes a bounded number
of runs, so that neither a large corpus nor a frequent word makes a large task.

Two sources are compared over all words that their language keeps. Most words occur
in neither, and those all add the same amount. It is taken for every word at first,
and then corrected by the words that do occur.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratus.llm.common import read_corpus_table, written

LEAST_DOCUMENTS = 10  # a language keeps the words that so many of its documents hold
TOP_TERMS = 10
BLOCK_BYTES = 1 << 25  # text that a task indexes at a time
SHARD_POSTINGS = 500_000
RUNS_IN_MERGE = 256
BILLION = 1_000_000_000  # shares are whole numbers of billionths

# ASCII letters in lower case, other ASCII characters as gaps, all else as it is.
WORD_BYTES = np.array([b if b >= 128 else ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(256)], np.uint8)

RUN_COLUMNS = "run bigint, place bigint, lang string, term string, sources array<string>, documents array<bigint>, counts array<bigint>"
NUMBERS = pa.list_(pa.int64())
RUN = pa.schema([("run", pa.int64()), ("place", pa.int64()), ("lang", pa.string()), ("term", pa.string()), ("sources", pa.list_(pa.string())), ("documents", NUMBERS), ("counts", NUMBERS)])

SOURCE_DIVERGENCE_SQL = r"""
WITH docs AS (
  SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
         regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') AS words
  FROM documents
), words AS (SELECT lang, source, doc, unnest(words) AS term FROM docs),
kept AS MATERIALIZED (SELECT lang, term, count(*)::HUGEINT AS n_lang FROM words GROUP BY ALL HAVING count(DISTINCT doc) >= 10),
sizes AS (SELECT lang, count(*)::HUGEINT AS v, sum(n_lang)::HUGEINT AS total FROM kept GROUP BY lang),
groups AS (SELECT DISTINCT lang, source FROM docs),
counts AS MATERIALIZED (SELECT lang, source, term, count(*)::HUGEINT AS n FROM words SEMI JOIN kept USING (lang, term) GROUP BY ALL),
totals AS (SELECT lang, source, sum(n)::HUGEINT AS total FROM counts GROUP BY ALL),
shares AS MATERIALIZED (
  SELECT g.lang, g.source, k.term, coalesce(c.n, 0) AS n,
         1 + (1000000000 * (coalesce(c.n, 0) + 2)) // (coalesce(t.total, 0) + 2 * s.v) AS p,
         1 + (1000000000 * (k.n_lang + 2)) // (s.total + 2 * s.v) AS q
  FROM groups g JOIN kept k USING (lang) JOIN sizes s USING (lang)
  LEFT JOIN totals t ON t.lang = g.lang AND t.source = g.source
  LEFT JOIN counts c ON c.lang = g.lang AND c.source = g.source AND c.term = k.term
), pairs AS (
  SELECT a.lang, a.source, b.source AS item, sum((a.p - b.p) * (a.p - b.p) // (a.p + b.p)) AS value
  FROM shares a JOIN shares b ON a.lang = b.lang AND a.term = b.term AND a.source <> b.source GROUP BY ALL
), parts AS (
  SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(p.value, 0) AS value
  FROM groups a JOIN groups b ON a.lang = b.lang AND a.source <> b.source
  LEFT JOIN pairs p ON p.lang = a.lang AND p.source = a.source AND p.item = b.source
  UNION ALL
  SELECT lang, source, 'term', term, (p - q) * (p - q) // (p + q) FROM shares WHERE n > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item) AS rank
FROM parts QUALIFY part = 'pair' OR rank <= 10
"""


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of all batches in blocks that hold ``BLOCK_BYTES`` of text, or one longer text more."""
    pending, room = [], BLOCK_BYTES
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch["text"]).to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < len(batch):
            before = ends[start - 1] if start else 0
            end = int(np.searchsorted(ends, before + room)) + 1
            pending.append(batch.slice(start, end - start))
            room -= ends[min(end, len(batch)) - 1] - before
            start = end
            if room <= 0:
                yield pa.Table.from_batches(pending)
                pending, room = [], BLOCK_BYTES
    if pending:
        yield pa.Table.from_batches(pending)


def _in_order(column: pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    """The distinct texts of ``column`` in the order of their bytes, and every row's place among them."""
    encoded = column.combine_chunks().dictionary_encode()
    order = pc.array_sort_indices(encoded.dictionary).to_numpy()
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    return encoded.dictionary.take(order), place[encoded.indices.to_numpy()]


def _words(texts: pa.ChunkedArray) -> pa.ListArray:
    """The words of every text."""
    texts = texts.combine_chunks()
    texts = pa.concat_arrays([texts, pa.array([""])])  # a copy whose buffers begin with its first text
    _, offsets, data = texts.buffers()
    letters = pa.py_buffer(WORD_BYTES[np.frombuffer(data or b"", np.uint8)])
    return pc.ascii_split_whitespace(pa.StringArray.from_buffers(len(texts), offsets, letters))


def _run(number: int, langs: pa.Array, terms: pa.Array, starts: np.ndarray, postings: list[pa.Array]) -> pa.RecordBatch:
    """A run: its words in order, and the postings that begin at ``starts`` for each."""
    offsets = pa.array(np.append(starts, len(postings[0])), pa.int32())
    lists = [pa.ListArray.from_arrays(offsets, values) for values in postings]
    return pa.RecordBatch.from_arrays([pa.array(np.full(len(starts), number)), pa.array(np.arange(len(starts))), langs, terms, *lists], schema=RUN)


def index_block(block: pa.Table, number: int) -> pa.RecordBatch:
    """The postings of all words of a block of (lang, source, text) rows, sorted by language and word."""
    langs, lang = _in_order(block["lang"])
    sources, source = _in_order(block["source"])
    pieces = _words(block["text"])
    terms, term = _in_order(pa.chunked_array([pieces.flatten()]))
    document = np.repeat(np.arange(len(pieces)), pieces.value_lengths().to_numpy())
    if len(terms) and terms[0].as_py() == "":  # before a first and after a last gap
        document, term = document[term > 0], term[term > 0]
    in_document, times = np.unique(document * max(len(terms), 1) + term, return_counts=True)
    document, term = np.divmod(in_document, max(len(terms), 1))
    key = (lang[document] * len(terms) + term) * len(sources) + source[document]
    order = np.argsort(key, kind="stable")
    key, starts, documents = np.unique(key[order], return_index=True, return_counts=True)
    counts = np.add.reduceat(times[order], starts) if len(starts) else times
    word, first = np.unique(key // len(sources), return_index=True)
    postings = [sources.take(key % len(sources)), pa.array(documents), pa.array(counts)]
    return _run(number, langs.take(word // max(len(terms), 1)), terms.take(word % max(len(terms), 1)), first, postings)


def index_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted runs of word postings, one for each block of (lang, source, text) rows."""
    context = TaskContext.get()
    first = (context.partitionId() if context else 0) << 32
    for number, block in enumerate(_blocks(batches)):
        yield index_block(block, first + number)


def merge_runs(key: tuple, shard: pa.Table) -> pa.Table:
    """The runs of one shard, given in any order of rows, merged into one by a heap of their next words."""
    shard = shard.take(np.lexsort((shard["place"].to_numpy(), shard["run"].to_numpy()))).combine_chunks()
    ends = np.flatnonzero(np.diff(shard["run"].to_numpy(), append=-1)) + 1
    langs, lang = _in_order(shard["lang"])
    langs = pa.array([b"%09d" % place for place in range(len(langs))]).take(lang)
    words = pc.binary_join_element_wise(langs, shard["term"].combine_chunks().cast(pa.binary()), pa.scalar(b"")).to_pylist()
    runs = [zip(words[start:end], range(start, end), strict=True) for start, end in zip([0, *ends[:-1]], ends, strict=True)]
    number, firsts, last = np.empty(len(words), np.int64), [], None
    for word, at in heapq.merge(*runs):
        if word != last:
            firsts.append(at)
            last = word
        number[at] = len(firsts) - 1
    lists = [shard[name].combine_chunks() for name in ("sources", "documents", "counts")]
    sources, source = _in_order(pa.chunked_array([lists[0].flatten()]))
    posting = np.repeat(number, lists[0].value_lengths().to_numpy()) * len(sources) + source
    order = np.argsort(posting, kind="stable")
    posting, starts = np.unique(posting[order], return_index=True)
    sums = [pa.array(np.add.reduceat(values.flatten().to_numpy()[order], starts)) for values in lists[1:]]
    first = np.searchsorted(posting // len(sources), np.arange(len(firsts)))
    chosen = shard.select(["lang", "term"]).take(firsts).combine_chunks()
    merged = _run(key[1].as_py(), chosen["lang"].combine_chunks(), chosen["term"].combine_chunks(), first, [sources.take(posting % len(sources)), *sums])
    return pa.Table.from_batches([merged])


def word_frequencies(documents: DataFrame) -> DataFrame:
    """(lang, term, sources, documents, counts) for every word of every language.

    For each of ``sources`` the lists hold the number of documents with the word
    and that of its occurrences.
    """
    texts = documents.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    runs = written(texts.mapInArrow(index_runs, RUN_COLUMNS), "word-runs")
    size = runs.agg(F.sum(F.size("sources")).alias("postings"), F.count_distinct("run").alias("runs")).first()
    shard = F.pmod(F.xxhash64("lang", "term"), F.lit(-(-(size["postings"] or 0) // SHARD_POSTINGS) or 1)).alias("shard")
    left = size["runs"]
    while True:
        left = -(-left // RUNS_IN_MERGE) or 1
        merge = F.pmod(F.xxhash64("run"), F.lit(left)).alias("merge")
        runs = written(runs.groupBy(shard, merge).applyInArrow(merge_runs, RUN_COLUMNS), "word-runs")
        if left == 1:
            return runs.drop("run", "place")


def _whole_part(a: Column, b: Column) -> Column:
    return F.call_function("div", a, b)


def _share(n: Column, total: Column, kept: Column) -> Column:
    """The smoothed share of a word with ``n`` of ``total`` occurrences among ``kept`` words, in billionths, plus one."""
    return 1 + _whole_part((n + 2).cast("decimal(20,0)") * F.lit(BILLION).cast("decimal(10,0)"), (total + 2 * kept).cast("decimal(20,0)"))


def _difference(p: Column, q: Column) -> Column:
    return _whole_part((p - q) * (p - q), p + q)


def source_divergence(documents: DataFrame, least_documents: int = LEAST_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """(lang, source, part, item, value, rank) for every source of every language.

    Part ``pair`` compares a source with each other source of the language, over
    all words that at least ``least_documents`` of the language's documents hold.
    Part ``term`` names the ``top_terms`` words that the source uses most beyond
    their share in the language. Larger values come first, ties in the order of
    items. Null lang, source and text count as empty; a source without words is
    compared too, and in a language without kept words all values are 0. Other
    columns are ignored.
    """
    def total(numbers: str) -> Column:
        return F.aggregate(numbers, F.lit(0).cast("bigint"), lambda a, b: a + b)

    kept = word_frequencies(documents).filter(total("documents") >= least_documents)
    in_lang = total("counts")
    postings = kept.select("lang", "term", in_lang.alias("n_lang"), F.explode(F.arrays_zip("sources", "counts")).alias("posting"))
    postings = postings.select("lang", "term", "n_lang", F.col("posting.sources").alias("source"), F.col("posting.counts").alias("n"))
    langs = kept.groupBy("lang").agg(F.count("*").alias("kept"), F.sum(in_lang).alias("lang_total"))
    totals = postings.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    names = documents.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source"))).distinct()
    groups = names.join(totals, ["lang", "source"], "left").join(langs, "lang", "left").fillna(0, ["total", "kept", "lang_total"])
    absent = F.when(F.col("kept") > 0, _share(F.lit(0), F.col("total"), F.col("kept")))
    groups = written(groups.withColumn("absent", absent), "source-groups")

    shares = postings.join(groups, ["lang", "source"]).select(
        "lang", "source", "term", "absent", _share(F.col("n"), F.col("total"), F.col("kept")).alias("p"), _share(F.col("n_lang"), F.col("lang_total"), F.col("kept")).alias("q")
    )
    shares = written(shares, "word-shares")
    place = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    terms = shares.filter("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), _difference(F.col("p"), F.col("q")).alias("value"))
    terms = terms.withColumn("rank", F.row_number().over(place)).filter(F.col("rank") <= top_terms)

    other = groups.select("lang", F.col("source").alias("item"), F.col("absent").alias("item_absent"))
    neither = _difference(F.col("absent"), F.col("item_absent"))
    every_word = groups.join(other, "lang").filter("source <> item").select("lang", "source", "item", F.coalesce(F.col("kept") * neither, F.lit(0)).alias("value"))
    # Words of one source as if the other had none of them, for all words of equal share at once.
    alike = shares.groupBy("lang", "source", "absent", "p").agg(F.count("*").alias("words"))
    one_has = alike.join(other, "lang").filter("source <> item").select("lang", "source", "item", (F.col("words") * (_difference(F.col("p"), F.col("item_absent")) - neither)).alias("value"))
    # Words of both sources: what that assumed from either side makes way for the true difference.
    second = shares.select("lang", "term", F.col("source").alias("item"), F.col("absent").alias("item_absent"), F.col("p").alias("item_p"))
    true = _difference(F.col("p"), F.col("item_p")) - _difference(F.col("p"), F.col("item_absent")) - _difference(F.col("absent"), F.col("item_p")) + neither
    both_have = shares.join(second, ["lang", "term"]).filter("source <> item").select("lang", "source", "item", true.alias("value"))
    mirrored = one_has.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value")
    pairs = every_word.union(one_has).union(mirrored).union(both_have).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", "value").withColumn("rank", F.row_number().over(place))
    return pairs.union(terms)


def source_divergence_report(spark: SparkSession, tables: str) -> DataFrame:
    """The divergence of all sources of the table ``documents``."""
    return source_divergence(read_corpus_table(spark, tables, "documents"))
