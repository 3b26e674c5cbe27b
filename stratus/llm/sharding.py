"""Dealing documents into shards of nearly equal bytes by sampled splitters.

Records are ordered by a hash of their text, so that equal texts are
neighbours. Splitters drawn from a size-weighted sample of the keys cut that
order into ranges, each small enough for one task; a range that turns out too
full is divided again. The measured sizes of the ranges then place every record
exactly, without a global sort.
"""

from __future__ import annotations

from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratus.llm.common import read_corpus_table, written

SHARDS = 24
RANGES = 256
SAMPLES_PER_RANGE = 64
WHOLE_GROUP_SHARE = 0.05  # equal texts of up to this part of a shard stay together
HASH_DIGITS = 16


def _keys() -> Column:
    """32 hex digits: a hash of the text, then one of the id."""
    return F.concat(*[F.lpad(F.hex(F.xxhash64(F.lit("shard"), c)), HASH_DIGITS, "0") for c in ("text", "doc_id")])


def _position(key: Column, splitters: list[str]) -> Column:
    """How many of the sorted ``splitters`` are at or below ``key``, by steps of 16 and then one by one."""
    if not splitters:
        return F.lit(0)

    def literal(keys: list[str]) -> Column:
        return F.split(F.lit(",".join(keys)), ",")

    def below(keys: Column) -> Column:
        return F.size(F.filter(keys, lambda s: s <= key))

    coarse = below(literal(splitters[15::16])) * 16 if len(splitters) > 15 else F.lit(0)
    return F.transform(F.array(coarse), lambda c: c + below(F.slice(literal(splitters), c + 1, 15)))[0]


def _whole_texts(splitters: list[str]) -> list[str]:
    """Moves a splitter to the start of its text unless the text is so common that it holds several."""
    out: list[str] = []
    for text, group in groupby(sorted(set(splitters)), lambda key: key[:HASH_DIGITS]):
        out += [text + "0" * HASH_DIGITS, *list(group)[1:]]
    return out


def choose_splitters(rows: DataFrame, total: int, ranges: int = RANGES) -> list[str]:
    """Sorted keys that cut (key, size) rows into ranges of at most about twice the mean size.

    The driver sees a sample of about ``ranges * SAMPLES_PER_RANGE`` keys and one
    row per range, whatever the size of the table.
    """
    splitters: list[str] = []
    full = {0: ranges}  # the range of everything, and into how many it should go
    for seed in range(4):
        placed = rows.withColumn("range", _position(F.col("key"), splitters))
        chance = F.pmod(F.xxhash64(F.lit(seed), "key", "size"), F.lit(2**40)) / 2.0**40
        sample = placed.filter(F.col("range").isin(*full) & (chance * total < F.col("size") * ranges * SAMPLES_PER_RANGE)).select("range", "key")
        more = []
        for at, drawn in groupby(sorted(tuple(r) for r in sample.collect()), lambda r: r[0]):
            keys = [key for _, key in drawn]
            more += [keys[len(keys) * i // full[at]] for i in range(1, full[at])]
        if set(more) <= set(splitters):
            break
        splitters = _whole_texts([*splitters, *more])
        sums = rows.groupBy(_position(F.col("key"), splitters).alias("range")).agg(F.sum("size").alias("bytes"), F.count("*").alias("n"))
        full = {r["range"]: int(r["bytes"] * ranges // total) + 1 for r in sums.filter((F.col("bytes") > 2 * total / ranges) & (F.col("n") > 1)).collect()}
        if not full:
            break
    return splitters


def place_records(documents: DataFrame, shards: int = SHARDS, ranges: int = RANGES) -> DataFrame:
    """(doc_id, size, text_crc32, key, shard, slot) for every row: shards nearly equal in bytes, slots gapless from 0.

    Size is the text's UTF-8 bytes plus 8; a null text has no bytes. Equal texts
    share a shard unless they fill more than a twentieth of one; then they are
    divided. Rows repeated whole get slots of their own.
    """
    text = F.coalesce("text", F.lit(""))
    rows = written(documents.select("doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), _keys().alias("key")), "shard-sizes")
    total = rows.agg(F.sum("size")).first()[0] or 0
    rows = rows.withColumn("range", _position(F.col("key"), choose_splitters(rows, max(total, 1), ranges)))
    sums = rows.groupBy("range").agg(F.sum("size").alias("bytes"), F.count("*").alias("n"))
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)  # one row per range
    starts = sums.select("range", F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("bytes_before"), F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("rows_before"))

    in_order = Window.partitionBy("range").orderBy("key", "size")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    same_text = Window.partitionBy("range", F.substring("key", 1, HASH_DIGITS))
    placed = rows.join(F.broadcast(starts), "range")  # at most a few times ``ranges`` rows
    placed = placed.withColumn("start", F.col("bytes_before") + F.sum("size").over(so_far) - F.col("size")).withColumn("index", F.col("rows_before") + F.row_number().over(in_order) - 1)
    small = F.sum("size").over(same_text) <= WHOLE_GROUP_SHARE * total / shards
    group = F.min("start").over(same_text) + F.sum("size").over(same_text) / 2
    at = F.when(small, group).otherwise(F.col("start") + F.col("size") / 2)  # the middle decides
    shard = F.least((at * shards / F.lit(max(total, 1))).cast("int"), F.lit(shards - 1))
    placed = written(placed.select("doc_id", "size", "text_crc32", "key", "index", shard.alias("shard")), "shard-records")
    first = placed.groupBy("shard").agg(F.min("index").alias("first"))
    return placed.join(F.broadcast(first), "shard").select("doc_id", "size", "text_crc32", "key", "shard", (F.col("index") - F.col("first")).alias("slot"))


def shard_report(spark: SparkSession, tables: str) -> DataFrame:
    """Where every document goes when shards are to be nearly equal in bytes."""
    placed = place_records(read_corpus_table(spark, tables, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def shard_documents(documents: DataFrame, shards: int = SHARDS) -> DataFrame:
    """The documents, all their columns kept, with their ``shard``, which replaces a column of that name.

    Shards are runs of the key order, so their first keys are enough to place a
    document where it lies.
    """
    placed = place_records(documents, shards)
    firsts = sorted((r["shard"], r["key"]) for r in placed.groupBy("shard").agg(F.min("key").alias("key")).collect())
    number = F.array(*[F.lit(s) for s, _ in firsts]) if firsts else F.array(F.lit(0))
    at = _position(_keys(), [k for _, k in firsts])
    return documents.select(*[F.col(f"`{c}`") for c in documents.columns if c != "shard"], F.get(number, at - 1).alias("shard"))
