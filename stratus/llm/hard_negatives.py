"""Hard negatives for contrastive training: for an anchor and a row of its label, the most similar rows of other labels.

Vectors are turned into whole numbers, so that every score is an exact integer.
Scores are computed with subset-sum tables: for every eight dimensions an anchor
has a table of the sums of all 256 subsets of its components. A row's components
are cut into bit planes, eight dimensions to a byte. A byte picks a subset, so one
look-up a byte, shifted by the plane and added up, gives the whole inner product.

Anchors are compared with all rows in blocks of bounded size, dealt out by hashed
ids, so neither a common label nor a large table makes a large task. A row meets
an anchor of its own label in the search for positives and any other anchor in the
search for negatives, so every pair is scored once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratus.llm.common import written
from stratus.llm.vectors import all_finite, as_matrix

SCALE = 256  # a component x becomes floor(SCALE * x)
LARGEST = 1 << 20  # components that large after scaling could overflow a score
POSITIVES = 5
NEGATIVES = 5
LEAST_PERCENT = 80  # a negative's score is at least so much of the positive's, and at most as high
ANCHORS_IN_BLOCK = 4096
ROWS_IN_BLOCK = 8192
ANCHORS_AT_ONCE = 128  # their tables and scores stay in the processor's cache
NONE = np.iinfo(np.int64).min


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """Per group of eight dimensions, subset and anchor the sum of the anchor's components in the subset.

    Bit j of a subset's number stands for the group's dimension j.
    """
    tables = np.zeros((anchors.shape[1] // 8, 256, len(anchors)), np.int64)
    for dimension, component in enumerate(anchors.T):
        table, size = tables[dimension // 8], 1 << dimension % 8
        table[size : 2 * size] = table[:size] + component
    return tables


def bit_planes(rows: np.ndarray) -> np.ndarray:
    """The rows' components in two's complement, a plane for each bit, lowest first, eight dimensions to a byte."""
    bits = int(np.abs(rows).max(initial=0)).bit_length() + 1
    return np.stack([np.packbits((rows >> bit & 1).astype(np.uint8), axis=1, bitorder="little") for bit in range(bits)])


def exact_scores(tables: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """Inner products of all rows (down) with all anchors (across)."""
    total = np.zeros((planes.shape[1], tables.shape[2]), np.int64)
    for number, plane in enumerate(planes[::-1]):
        total <<= 1
        for table, subsets in zip(tables, plane.T, strict=True):
            if number == 0:  # the sign bit
                total -= table[subsets]
            else:
                total += table[subsets]
    return total


def _best_rows(scores: np.ndarray, count: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(anchor, row) positions of every anchor's ``count`` highest scores; the first row wins a tie."""
    anchors = np.arange(scores.shape[1])
    for _ in range(min(count, len(scores))):
        rows = scores.argmax(axis=0)
        found = scores[rows, anchors] != NONE
        yield anchors[found], rows[found]
        scores[rows, anchors] = NONE


def _positives(anchors: pa.Table, rows: pa.Table, width: int, count: int) -> pa.Table:
    """Every anchor's best rows of its own label among the rows of one block."""
    rows = rows.sort_by("vec_id")
    ids, labels, planes = rows["vec_id"].to_numpy(), rows["label"].to_numpy(), bit_planes(as_matrix(rows["vector"], width, np.int64))
    anchor_ids, anchor_labels, vectors = anchors["vec_id"].to_numpy(), anchors["label"].to_numpy(), as_matrix(anchors["vector"], width, np.int64)
    found = []
    for label in np.unique(anchor_labels):
        same, mine = np.flatnonzero(labels == label), np.flatnonzero(anchor_labels == label)
        for start in range(0, len(mine), ANCHORS_AT_ONCE):
            chosen = mine[start : start + ANCHORS_AT_ONCE]
            scores = exact_scores(subset_sums(vectors[chosen]), planes[:, same])
            at = np.searchsorted(ids[same], anchor_ids[chosen])
            own = (at < len(same)) & (ids[same][np.minimum(at, len(same) - 1)] == anchor_ids[chosen]) if len(same) else np.zeros(len(chosen), bool)
            scores[at[own], np.flatnonzero(own)] = NONE  # an anchor is no positive of its own
            kept = scores.copy()
            found += [(anchor_ids[chosen[a]], ids[same[r]], kept[r, a]) for a, r in _best_rows(scores, count)]
    columns = [np.concatenate(c) if found else np.zeros(0, np.int64) for c in (zip(*found, strict=True) if found else [()] * 3)]
    return pa.table({"anchor_id": columns[0], "positive_id": columns[1], "positive_score": columns[2]})


def _negatives(anchors: pa.Table, rows: pa.Table, width: int, count: int, least: int) -> pa.Table:
    """For every anchor and positive the best fitting rows of other labels among the rows of one block."""
    rows = rows.sort_by("vec_id")
    ids, labels, planes = rows["vec_id"].to_numpy(), rows["label"].to_numpy(), bit_planes(as_matrix(rows["vector"], width, np.int64))
    anchor_labels, vectors = anchors["label"].to_numpy(), as_matrix(anchors["vector"], width, np.int64)
    found = []
    for start in range(0, len(anchors), ANCHORS_AT_ONCE):
        some = slice(start, start + ANCHORS_AT_ONCE)
        scores = exact_scores(subset_sums(vectors[some]), planes)
        positives = anchors["positives"][some].to_pylist()
        lowest = np.array([min(p["positive_score"] for p in own) for own in positives])
        highest = np.array([max(p["positive_score"] for p in own) for own in positives])
        fits = (labels[:, None] != anchor_labels[some]) & (100 * scores >= least * lowest) & (scores <= highest)
        of, row = np.nonzero(fits.T)
        order = np.lexsort((row, -scores[row, of], of))
        of, row = of[order], row[order]
        score = scores[row, of]
        ends = np.searchsorted(of, np.arange(len(positives) + 1))
        for a, own in enumerate(positives):
            first, end = ends[a], ends[a + 1]
            for p in own:
                best = first + np.searchsorted(-score[first:end], -p["positive_score"])
                for at in range(best, min(best + count, end)):
                    if 100 * score[at] >= least * p["positive_score"]:
                        found.append((anchors["vec_id"][start + a].as_py(), p["positive_id"], p["positive_score"], int(ids[row[at]]), int(score[at])))
    names = ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"]
    return pa.table({name: pa.array([f[i] for f in found], pa.int64()) for i, name in enumerate(names)})


def _whole_numbers(vectors: DataFrame) -> DataFrame:
    """(vec_id, label, vector) of the rows that take part, with scaled vectors.

    Left out are rows without id, label or vector, and those with a component that
    is null, not finite or too large. Of rows that share an id one stays.
    """
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE))
    usable = vectors.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & all_finite(F.col("embedding")))
    small = usable.select("vec_id", "label", scaled.alias("vector")).filter(F.forall("vector", lambda x: F.abs(x) < LARGEST))
    row = F.min(F.struct(F.col("label").cast("bigint").alias("label"), "vector")).alias("row")
    return small.groupBy(F.col("vec_id").cast("bigint").alias("vec_id")).agg(row).select("vec_id", "row.*")


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES, least_percent: int = LEAST_PERCENT) -> DataFrame:
    """Ranked hard negatives of every anchor and positive, from a table (vec_id, embedding, label).

    Rows where ``is_anchor`` holds (a condition on ``vec_id``) are anchors. An
    anchor's positives are its best other rows of the same label. The negatives of
    a positive are the best rows of other labels whose score is from
    ``least_percent`` to 100 percent of the positive's. Higher scores come first,
    ties by smaller ids. Anchors without a positive or fitting negative have no rows.
    Shorter vectors count as ending in zeros; other columns are ignored.
    """
    rows = written(_whole_numbers(vectors), "whole-number-vectors")
    size = rows.agg(F.count("*").alias("rows"), F.count_if(is_anchor).alias("anchors"), F.max(F.size("vector")).alias("width")).first()
    width = max(-(-(size["width"] or 0) // 8) * 8, 8)
    parts, slices = -(-size["anchors"] // ANCHORS_IN_BLOCK) or 1, -(-size["rows"] // ROWS_IN_BLOCK) or 1
    place = F.xxhash64("vec_id")
    blocks = rows.withColumn("slice", F.pmod(place, F.lit(slices))).withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))).groupBy("part", "slice")

    def with_all_rows(anchors: DataFrame, compare, schema: str) -> DataFrame:
        dealt = anchors.withColumn("part", F.pmod(place, F.lit(parts)).cast("int")).withColumn("slice", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(slices - 1).cast("bigint"))))
        return dealt.groupBy("part", "slice").cogroup(blocks).applyInArrow(compare, schema)

    anchors = rows.filter(is_anchor)
    near = with_all_rows(anchors, lambda a, r: _positives(a, r, width, positives), "anchor_id bigint, positive_id bigint, positive_score bigint")
    first = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    best = near.withColumn("place", F.row_number().over(first)).filter(F.col("place") <= positives)
    chosen = best.groupBy("anchor_id").agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    with_positives = written(anchors.join(chosen, F.col("vec_id") == F.col("anchor_id")).drop("anchor_id"), "anchors-with-positives")

    columns = "anchor_id bigint, positive_id bigint, positive_score bigint, negative_id bigint, negative_score bigint"
    hard = with_all_rows(with_positives, lambda a, r: _negatives(a, r, width, negatives, least_percent), columns)
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    ranked = hard.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= negatives)
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
