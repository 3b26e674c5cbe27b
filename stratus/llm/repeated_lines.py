"""Deleting runs of lines that repeat across or inside documents.

A run of lines repeats if the suffixes of the line sequence that start at its
copies share a prefix of its length. Prefix doubling names every run of 1, 2, 4
... lines by the names of its halves; two overlapping power-of-two names then
name a run of any length. Suffixes with one name form an interval of the suffix
array with that common prefix, and all of it but the first copy is deleted.

A line is part of a repeated run of at least ``min_words`` words exactly if a
shortest such run that starts, or one that ends, at some line covers it and
repeats. So only those two runs per line are compared, and as each line holds a
word, they have at most ``min_words`` lines, whatever the length of the texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm.common import WHITE_SPACE, read_corpus_table, split_words, written

MIN_WORDS = 50


def _has_word(line: Column) -> Column:
    return F.trim(line, F.lit(" \t\n\x0b\x0c\r")) != ""


def _runs(documents: DataFrame, min_words: int) -> DataFrame:
    """(doc_id, text_hash, first, last, length, head, tail): the shortest long-enough runs from and to every line.

    ``first`` and ``last`` count the lines that aren't blank; ``head`` and
    ``tail`` are the names of the overlapping halves that cover the run.
    """
    lines = F.filter(F.split(F.coalesce("text", F.lit("")), "\n"), _has_word)
    rows = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), lines.alias("lines")).filter(F.size("lines") > 0)
    counts = F.transform("lines", lambda line: F.size(split_words(line, WHITE_SPACE)))
    rows = rows.select("doc_id", "text_hash", F.transform("lines", lambda line: F.xxhash64(line)).alias("n0"), counts.alias("words"))
    levels = range(1, max(min_words, 1).bit_length())
    for k in levels:
        half = 2 ** (k - 1)
        rows = rows.withColumn(f"n{k}", _doubled(F.col(f"n{k - 1}"), half))

    def window(i: Column, step: int) -> Column:
        """Lines from ``i``, in the direction of ``step``, up to the first at which enough words are reached."""
        ahead = F.slice("words", i + 1, min_words) if step > 0 else F.reverse(F.slice("words", F.greatest(i - min_words + 2, F.lit(1)), F.least(i + 1, F.lit(min_words))))
        state = F.struct(F.lit(0).alias("sum"), F.lit(0).alias("n"))
        more = F.aggregate(ahead, state, lambda s, w: F.when(s["sum"] >= min_words, s).otherwise(F.struct((s["sum"] + w).alias("sum"), (s["n"] + 1).alias("n"))))
        return F.when(more["sum"] >= min_words, more["n"])

    def both(_: Column, i: Column) -> Column:
        return F.array(
            F.struct(i.alias("first"), window(i, 1).alias("length")),
            F.transform(F.array(window(i, -1)), lambda n: F.struct((i - n + 1).alias("first"), n.alias("length")))[0],
        )

    rows = rows.withColumn("run", F.explode(F.array_distinct(F.flatten(F.transform("words", both))))).filter("run.length is not null")
    first, length = F.col("run.first"), F.col("run.length")
    names = [(2**k, F.get(f"n{k}", first), F.get(f"n{k}", first + length - 2**k)) for k in [0, *levels]]
    head, tail = (F.coalesce(*[F.when(length >= size, both[part]) for size, *both in reversed(names)]) for part in (0, 1))
    return rows.select("doc_id", "text_hash", first.alias("first"), length.alias("length"), head.alias("head"), tail.alias("tail"))


def _doubled(names: Column, half: int) -> Column:
    return F.transform(F.array(names), lambda all_names: F.transform(all_names, lambda name, i: F.xxhash64(name, F.get(all_names, i + half))))[0]


def repeated_lines(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """(doc_id, text_hash, lines): the numbers, among lines that aren't blank, of those that repeat an earlier run.

    Earlier means a smaller (doc_id, text hash, line); a null doc_id comes first. A
    copy that overlaps the first one doesn't count, so the first copy stays whole.
    """
    runs = written(_runs(documents, min_words), "line-runs")
    place = F.struct("doc_id", "text_hash", "first")
    name = ["length", "head", "tail"]
    firsts = runs.groupBy(*name).agg(F.min(place).alias("kept"), F.max(place).alias("last")).filter("kept < last").drop("last")
    in_kept = F.col("doc_id").eqNullSafe(F.col("kept.doc_id")) & F.col("text_hash").eqNullSafe(F.col("kept.text_hash")) & (F.col("first") < F.col("kept.first") + F.col("length"))
    later = runs.join(firsts, name).filter((place > F.col("kept")) & ~in_kept)
    lines = later.select("doc_id", "text_hash", F.explode(F.expr("sequence(first, first + length - 1)")).alias("line"))
    return lines.groupBy("doc_id", "text_hash").agg(F.collect_set("line").alias("lines"))


def drop_repeated_lines(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """(doc_id, text, lines_removed): every document without the runs of ``min_words`` or more words seen earlier.

    A run is one or more whole lines, compared exactly; blank lines don't
    interrupt it and stay. Words are what ASCII white space separates. Null texts
    stay null; a document that repeats an earlier one becomes empty but for
    blank lines; rows repeated whole are one document.
    """
    marks = repeated_lines(documents, min_words).select(F.col("doc_id").alias("d"), F.col("text_hash").alias("h"), "lines")
    rows = documents.select("doc_id", "text").withColumn("text_hash", F.xxhash64("text"))
    rows = rows.join(marks, F.col("doc_id").eqNullSafe(F.col("d")) & (F.col("text_hash") == F.col("h")), "left")

    split = F.split("text", "\n")

    def numbers(not_blank: Column) -> Column:
        return F.transform("lines", lambda n: F.get(not_blank, n))

    def without(gone: Column) -> Column:
        return F.filter(split, lambda line, i: ~F.array_contains(gone, i))

    # Lists used for every line are bound as lambda variables, so that they are built once.
    not_blank = F.filter(F.transform(split, lambda line, i: F.when(_has_word(line), i)), lambda i: i.isNotNull())
    kept = F.transform(F.transform(F.array(not_blank), numbers), without)[0]
    return rows.select("doc_id", F.when(F.col("lines").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")).alias("text"), F.coalesce(F.size("lines"), F.lit(0)).cast("long").alias("lines_removed"))


def line_deduplication(spark: SparkSession, tables: str) -> DataFrame:
    """All documents without the long line runs that an earlier document or passage already holds."""
    return drop_repeated_lines(read_corpus_table(spark, tables, "documents"))
