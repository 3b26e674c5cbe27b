"""Finding benchmark passages inside training documents.

Every benchmark item is cut into windows of consecutive words. A window is a
set of shingles (short word runs); it can only occur in a document that holds
its rarest shingle, so only that one-shingle prefix is joined. The few
candidates left are bounded by position and length and then verified shingle by
shingle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratus.llm.common import broadcast_within, lower_ascii, read_corpus_table, split_words, written

NON_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"  # after lower-casing: ASCII other than 0-9 and a-z
WINDOW_WORDS = 10
SHINGLE_WORDS = 5
BROADCAST_ROWS = 1_000_000  # rows of a few numbers each: at most about 100 MB


def _shingles(words: Column, length: int) -> Column:
    """A hash for each word and the ``length - 1`` after it; runs cut off by the end never equal whole ones."""

    def of(all_words: Column) -> Column:
        def run(word: Column, i: Column) -> Column:
            return F.xxhash64(F.lit(length), word, *[F.get(all_words, i + k) for k in range(1, length)])

        return F.transform(all_words, run)

    # Bound as a lambda variable, the list of word hashes is built once per text.
    return F.transform(F.array(F.transform(words, lambda word: F.xxhash64(word))), of)[0]


def item_windows(benchmark: DataFrame, window: int = WINDOW_WORDS, shingle: int = SHINGLE_WORDS) -> DataFrame:
    """(item_id, window_id, length, run, tokens): the windows of every item with at least one word.

    An item shorter than ``window`` is one window. ``run`` is the number of
    words in a shingle, fewer than ``shingle`` only for items that short.
    """
    items = benchmark.select(F.col("item_id"), split_words(lower_ascii(F.col("text")), NON_WORD).alias("words"))
    items = items.withColumn("n", F.size("words")).filter("n > 0")
    runs = [F.when(F.col("n") == k, _shingles(F.col("words"), k)) for k in range(1, shingle)]
    items = items.select(
        "item_id",
        F.least("n", F.lit(window)).alias("length"),
        F.least("n", F.lit(shingle)).alias("run"),
        F.coalesce(*runs, _shingles(F.col("words"), shingle)).alias("shingles"),
        F.explode(F.sequence(F.lit(0), F.greatest(F.col("n") - window, F.lit(0)))).alias("start"),
    )
    tokens = F.slice("shingles", F.col("start") + 1, F.col("length") - F.col("run") + 1)
    return items.select("item_id", "length", "run", tokens.alias("tokens")).select(
        "item_id", F.xxhash64("length", "tokens").alias("window_id"), "length", "run", "tokens"
    )


def _occurrences(documents: DataFrame, tokens: DataFrame, runs: list[int]) -> DataFrame:
    """(doc_id, text_hash, n_words, pos, token) wherever a document holds one of ``tokens``.

    One more row per document, with a null token, carries its word count, so
    that the texts are read and split once.
    """
    words = split_words(lower_ascii(F.col("text")), NON_WORD)
    shingles = F.transform(F.array(words), lambda w: F.concat(*[_shingles(w, k) for k in runs], F.array(F.lit(0).cast("long"))))[0]
    rows = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), shingles.alias("shingles"))
    rows = rows.select(
        "doc_id", "text_hash", F.floor((F.size("shingles") - 1) / max(len(runs), 1)).cast("int").alias("n_words"), F.posexplode_outer("shingles").alias("at", "token")
    )
    end = F.col("at") == F.col("n_words") * len(runs)
    wanted = tokens.unionByName(tokens.sparkSession.range(1).select(F.lit(0).cast("long").alias("token")))
    found = rows.join(broadcast_within(wanted, BROADCAST_ROWS), "token")
    return found.filter(end | (F.col("token") != 0)).select(
        "doc_id", "text_hash", "n_words",
        F.when(~end, F.col("at") % F.greatest("n_words", F.lit(1))).alias("pos"),
        F.when(~end, F.col("token")).alias("token"),
    )


def find_windows(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, shingle: int = SHINGLE_WORDS) -> tuple[DataFrame, DataFrame]:
    """Where benchmark windows occur in documents.

    Returns (doc_id, text_hash, n_words) for every distinct document row, and
    (doc_id, text_hash, start, length, item_id) for every occurrence of a
    window. Null texts have no words; items without words have no windows.
    """
    windows = written(item_windows(benchmark, window, shingle), "benchmark-windows")
    runs = sorted(r["run"] for r in windows.select("run").distinct().collect()) or [shingle]
    tokens = windows.select(F.explode("tokens").alias("token")).filter("token != 0").distinct()
    seen = written(_occurrences(documents, tokens, runs), "benchmark-shingles")
    sizes = seen.filter("token is null").select("doc_id", "text_hash", "n_words").distinct()
    hits = seen.filter("token is not null")

    # The rarest shingle of a window, by its count in all documents, is its prefix.
    counts = hits.groupBy("token").count()
    distinct = windows.dropDuplicates(["window_id"]).select("window_id", "length", "tokens")
    rarest = (
        distinct.select("window_id", F.posexplode("tokens").alias("offset", "token"))
        .join(counts, "token", "left")
        .groupBy("window_id")
        .agg(F.min(F.struct(F.coalesce("count", F.lit(0)).alias("count"), "token", "offset")).alias("rarest"))
        .filter("rarest.count > 0")
    )
    prefixes = written(distinct.join(rarest, "window_id").select("window_id", "length", "tokens", "rarest.token", "rarest.offset"), "benchmark-prefixes")
    start = F.col("pos") - F.col("offset")
    candidates = (
        hits.join(broadcast_within(prefixes, BROADCAST_ROWS), "token")
        .filter((start >= 0) & (start + F.col("length") <= F.col("n_words")))
        .select("doc_id", "text_hash", start.alias("start"), "window_id", "length", "tokens")
        .distinct()
    )
    expected = candidates.select(
        F.col("doc_id").alias("d"), F.col("text_hash").alias("h"), "start", "window_id", "length", F.size("tokens").alias("needed"), F.posexplode("tokens").alias("k", "t")
    )
    found = hits.select("doc_id", "text_hash", "pos", "token").distinct()
    same = (F.col("d").eqNullSafe(F.col("doc_id"))) & (F.col("h") == F.col("text_hash")) & (F.col("pos") == F.col("start") + F.col("k")) & (F.col("token") == F.col("t"))
    verified = expected.join(found, same).groupBy("doc_id", "text_hash", "start", "window_id", "length", "needed").count().filter("count = needed")
    members = windows.select("window_id", "item_id").distinct()
    return sizes, verified.join(broadcast_within(members, BROADCAST_ROWS), "window_id").select("doc_id", "text_hash", "start", "length", "item_id")


def contamination(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, shingle: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, n_words, n_hit, item_ids) for every document: its words, those inside benchmark windows, and the items found.

    ``item_ids`` holds the ids as strings in string order. A row repeated whole
    gives one row; null texts and tables without benchmark rows give no hits;
    an item without an id marks words but is not listed.
    """
    sizes, hits = find_windows(documents, benchmark, window, shingle)
    before = Window.partitionBy("doc_id", "text_hash").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    reached = F.coalesce(F.max("end").over(before), F.lit(0))
    covered = (
        hits.withColumn("end", F.col("start") + F.col("length"))
        .withColumn("new", F.greatest(F.col("end") - F.greatest("start", reached), F.lit(0)))
        .groupBy("doc_id", "text_hash")
        .agg(F.sum("new").alias("n_hit"), F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids"))
        .select(F.col("doc_id").alias("d"), F.col("text_hash").alias("h"), "n_hit", "item_ids")
    )
    return sizes.join(covered, F.col("doc_id").eqNullSafe(F.col("d")) & (F.col("text_hash") == F.col("h")), "left").select(
        "doc_id",
        F.col("n_words").cast("long").alias("n_words"),
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
    )


def benchmark_contamination(spark: SparkSession, tables: str) -> DataFrame:
    """For each document, how much of it repeats benchmark passages and a digest of the items found."""
    found = contamination(read_corpus_table(spark, tables, "documents"), read_corpus_table(spark, tables, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents, all their columns kept, that hold no full-length benchmark window and aren't a benchmark item themselves.

    An item shorter than a window, such as a one-word answer, also occurs in
    texts that have nothing to do with it. It only counts if it is all of a text.
    """
    sizes, hits = find_windows(documents, benchmark)
    hits = written(hits.select("doc_id", "text_hash", "length").distinct(), "benchmark-hits")
    short = hits.filter(F.col("length") < WINDOW_WORDS).select(F.col("doc_id").alias("d"), F.col("text_hash").alias("h"), "length")
    whole = sizes.join(short, F.col("doc_id").eqNullSafe(F.col("d")) & (F.col("text_hash") == F.col("h")) & (F.col("n_words") == F.col("length")), "left_semi")
    found = hits.filter(F.col("length") == WINDOW_WORDS).select("doc_id", "text_hash").union(whole.select("doc_id", "text_hash"))
    bad = written(found.select(F.col("doc_id").alias("bad_id"), F.col("text_hash").alias("bad_hash")).distinct(), "contaminated")
    rows = documents.select(F.struct("*").alias("row"))  # so that no column of theirs clashes
    same = F.col("row.doc_id").eqNullSafe(F.col("bad_id")) & (F.xxhash64("row.text") == F.col("bad_hash"))
    return rows.join(broadcast_within(bad, BROADCAST_ROWS), same, "left_anti").select("row.*")
