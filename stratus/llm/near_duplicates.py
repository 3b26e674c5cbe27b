"""Near-duplicate documents by SimHash fingerprints.

A fingerprint's 64 bits are cut into segments, and each segment is mapped to its
number of set bits. The Manhattan distance of two such count vectors is never
more than the number of differing bits, so close fingerprints are close in
counts. Segments are gathered into a few groups; within ``max_bits`` differences
some groups must agree in all counts, and the counts of every choice of that many
groups are the grid cells in which fingerprints meet. Pairs that pass the
Manhattan bound are then verified bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm.common import read_corpus_table, written
from stratus.llm.components import connected_components

SHINGLE_WORDS = 3
MAX_BITS = 3
SEGMENT_BITS = 2
HASH_SEED = 42
BLOCK = 1 << 16  # shingle hashes whose bits are counted at a time


def simhash(text: str | None, shingle: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text as a signed number: a bit is set if it is in over half the shingles' hashes.

    A-Z count as lower case; words are what ASCII white space separates. A text
    with fewer words than a shingle is one shingle; one without words gives 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()  # bytes: ASCII letters and white space only
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(min(shingle, len(words)))), strict=False)
    count, ones = 0, np.zeros(64, np.int64)
    hashes = (xxhash.xxh64_intdigest(b" ".join(run), HASH_SEED) for run in runs)
    total = max(len(words) - shingle + 1, 1)
    while count < total:
        block = np.fromiter(hashes, np.uint64, min(BLOCK, total - count))
        ones += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        count += len(block)
    return int(np.packbits(2 * ones > total, bitorder="little").view(np.int64)[0])


def fingerprints(text: Column, shingle: int = SHINGLE_WORDS) -> Column:
    """``simhash`` of a text column."""

    @F.pandas_udf("long")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([simhash(t, shingle) for t in texts], dtype="int64")

    return of(text)


def _segment_counts(fingerprint: Column) -> Column:
    """The number of set bits of every 2-bit segment, still in its two bits."""
    odd = F.lit(0x5555555555555555)
    high = F.shiftrightunsigned(fingerprint, 1).bitwiseAND(odd)
    low = fingerprint.bitwiseAND(odd)
    both = high.bitwiseAND(low)  # 2 set bits: binary 10; 1: 01; 0: 00
    return F.shiftleft(both, 1).bitwiseOR(high.bitwiseXOR(low))


def _cells(counts: Column, max_bits: int) -> Column:
    """Hashes of the grid cells of a count vector.

    The segments go into ``2 max_bits`` groups. ``max_bits`` differences touch
    at most so many groups, and the counts of the others agree.
    """
    groups, segments = max(2 * max_bits, 1), 64 // SEGMENT_BITS
    masks = []
    for g in range(groups):
        bits = sum(0b11 << (SEGMENT_BITS * s) for s in range(segments) if s * groups // segments == g)
        masks.append(bits)
    cells = []
    for number, chosen in enumerate(combinations(masks, groups - max_bits)):
        mask = sum(chosen)
        cells.append(F.xxhash64(F.lit(number), counts.bitwiseAND(F.lit(mask - 2**64 if mask >= 2**63 else mask))))
    return F.array(*cells)


def _distance_in_counts(a: Column, b: Column) -> Column:
    """Manhattan distance of two packed count vectors, from those counts that differ by one and by two."""
    odd = F.lit(0x5555555555555555)
    changed = a.bitwiseXOR(b)
    high, low = F.shiftrightunsigned(changed, 1).bitwiseAND(odd), changed.bitwiseAND(odd)
    # 0-1: 01, 1-2: 11, 0-2: 10
    return F.bit_count(low) + 2 * F.bit_count(high.bitwiseAND(F.bitwise_not(low)))


def close_pairs(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """(a, b) for all pairs of different ``fingerprint`` values with at most ``max_bits`` differing bits."""
    counts = distinct.select("fingerprint", _segment_counts(F.col("fingerprint")).alias("counts"))
    cells = counts.select("fingerprint", F.explode(_cells(F.col("counts"), max_bits)).alias("cell"))
    left, right = cells.select("cell", F.col("fingerprint").alias("a")), cells.select("cell", F.col("fingerprint").alias("b"))
    near = _distance_in_counts(_segment_counts(F.col("a")), _segment_counts(F.col("b"))) <= max_bits
    exact = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits
    return left.join(right, (left["cell"] == right["cell"]) & (F.col("a") < F.col("b")) & near & exact).select("a", "b").distinct()


def near_duplicate_groups(documents: DataFrame, shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row; a component is the smallest doc_id that links reach.

    Documents link if their fingerprints differ in at most ``max_bits`` bits.
    Equal fingerprints count as one, so copies never meet each other. Null and
    empty texts share fingerprint 0. A row without doc_id is linked but never
    names a component, unless none of its group has an id: then it is null.
    """
    rows = written(documents.select("doc_id", fingerprints(F.col("text"), shingle).alias("fingerprint")), "fingerprints")
    classes = written(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("smallest")), "fingerprint-classes")
    members = connected_components(close_pairs(classes, max_bits))
    linked = members.join(classes, F.col("node") == F.col("fingerprint")).select("node", "component", "smallest")
    names = linked.groupBy("component").agg(F.min("smallest").alias("component_id"))
    named = linked.join(names, "component").select(F.col("node").alias("f"), "component_id")
    ids = classes.join(named, F.col("fingerprint") == F.col("f"), "left").select(F.col("fingerprint").alias("f"), F.when(F.col("f").isNull(), F.col("smallest")).otherwise(F.col("component_id")).alias("component_id"))
    return rows.join(ids, F.col("fingerprint") == F.col("f")).select("doc_id", "fingerprint", "component_id")


def near_duplicate_report(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's fingerprint in hex and the group of near-duplicates it belongs to."""
    groups = near_duplicate_groups(read_corpus_table(spark, tables, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each_group(documents: DataFrame, shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The documents, all their columns kept, without near-duplicates: exactly one row of each group stays.

    It is the one with the smallest doc_id; rows without one come last. Rows are
    told apart by a key written with them, so doc_ids may repeat or be missing.
    """
    keyed = documents.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("row_key"), fingerprints(F.col("text"), shingle).alias("fingerprint"))
    rows = written(keyed, "keyed-documents")
    place = F.struct(F.col("row.doc_id").isNull().alias("no_id"), F.col("row.doc_id").alias("doc_id"), "row_key")
    classes = written(rows.groupBy("fingerprint").agg(F.min(place).alias("first")), "fingerprint-classes")
    members = connected_components(close_pairs(classes, max_bits))
    groups = classes.join(members, F.col("fingerprint") == F.col("node"), "left").groupBy(F.coalesce("component", "fingerprint").alias("group"))
    kept = groups.agg(F.min("first").alias("first")).select(F.col("first.row_key").alias("kept_key"))
    return rows.join(kept, F.col("row_key") == F.col("kept_key"), "left_semi").select("row.*")
