"""Near-duplicate vectors: all pairs with a high cosine, their number for each vector, and the groups they form.

Vectors are projected on many random directions. A vector is listed only under the
few directions along which it reaches furthest, since few unrelated vectors reach as
far there, and each list is sorted by the projected value. Two vectors collide under a
direction if either lies in the window around the other. Vectors at an angle keep
most of their furthest directions in common, however the data lie, so the number of
collisions that pairs at the least cosine reach is known from simulated pairs. Only
pairs with so many are compared exactly, and only their vectors are moved.

Lists are compared in blocks of bounded size. A pair belongs to the first direction
it collides under, where it is counted once; blocks return numbers of links and a
chain through every group instead of pairs, so a dense group doesn't multiply.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm.common import read_corpus_table, written
from stratus.llm.components import connected_components
from stratus.llm.vectors import all_finite, as_matrix

LEAST_COSINE = 0.95
RECALL = 0.99  # of pairs at exactly the least cosine; closer pairs are found more surely
LISTS = 10  # directions that a vector is listed under
DIRECTIONS_PER_ROOT = 16  # directions for each unit of the square root of the number of vectors
LEAST_DIRECTIONS = 512
WINDOW = 1.5  # half a window's width, in distances of unit vectors at the least cosine
ROWS_IN_BLOCK = 4096
PAIRS_AT_ONCE = 1 << 16
DIRECTIONS_AT_ONCE = 1 << 13
VECTORS_AT_ONCE = 512
SEED = 20240101


def _furthest(values: np.ndarray, places: np.ndarray, reached: np.ndarray, first: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``LISTS`` highest of every row's ``values`` at ``places`` and those ``reached`` at places from ``first`` on."""
    numbers = np.broadcast_to(np.arange(first, first + reached.shape[1], dtype=np.int32), reached.shape)
    values, places = np.hstack([values, reached.astype(np.float32)]), np.hstack([places, numbers])
    best = np.argpartition(values, -LISTS, axis=1)[:, -LISTS:]
    return np.take_along_axis(values, best, 1), np.take_along_axis(places, best, 1)


def _none_yet(rows: int) -> tuple[np.ndarray, np.ndarray]:
    return np.empty((rows, 0), np.float32), np.empty((rows, 0), np.int32)


def furthest_directions(units: np.ndarray, directions: int) -> tuple[np.ndarray, np.ndarray]:
    """How far every unit vector reaches along its furthest random directions, and their numbers."""
    best = _none_yet(len(units))
    for start in range(0, directions, DIRECTIONS_AT_ONCE):
        some = np.random.default_rng([SEED, start]).standard_normal((units.shape[1], min(DIRECTIONS_AT_ONCE, directions - start)))
        best = _furthest(*best, units @ some, start)
    return best


def _collisions(values: np.ndarray, places: np.ndarray, x: np.ndarray, y: np.ndarray, window: float) -> np.ndarray:
    """For each pair of rows ``x`` and ``y``: which directions of the one (down) are one of the other (across) with values within the window."""
    near = np.abs(values[x][:, :, None] - values[y][:, None, :]) <= window
    return near & (places[x][:, :, None] == places[y][:, None, :])


def least_collisions(directions: int, least_cosine: float, window: float, recall: float = RECALL, pairs: int = 1000) -> int:
    """The highest number of collisions that the share ``recall`` of pairs at the least cosine reach.

    Along random directions a pair's projections are normal numbers correlated by
    its cosine, whatever the vectors are, so such numbers stand for all pairs.
    """
    random, first, second = np.random.default_rng(SEED), _none_yet(pairs), _none_yet(pairs)
    for start in range(0, directions, DIRECTIONS_AT_ONCE):
        one, apart = random.standard_normal((2, pairs, min(DIRECTIONS_AT_ONCE, directions - start)))
        first = _furthest(*first, one, start)
        second = _furthest(*second, least_cosine * one + math.sqrt(1 - least_cosine**2) * apart, start)
    values, places = (np.vstack(both) for both in zip(first, second, strict=True))
    counts = _collisions(values, places, np.arange(pairs), np.arange(pairs, 2 * pairs), window).sum(axis=(1, 2))
    return max(int(np.quantile(counts, 1 - recall, method="lower")), 1)


def _units(vectors: np.ndarray) -> np.ndarray:
    """The vectors at length one; dividing by the largest component first keeps squares in range."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _colliding_pairs(block: pa.Table, window: float, least: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows of one block, as arrays of bounded size, that collide often enough and belong here.

    A pair belongs to the first direction under which it collides, there to the
    block of its two parts.
    """
    values, places = (as_matrix(block[name], LISTS, kind) for name, kind in (("values", np.float32), ("places", np.int32)))
    direction, part = block["direction"][0].as_py(), block["part"].to_numpy()
    one_part = block["low"][0].as_py() == block["high"][0].as_py()
    own = values[places == direction]
    order = np.argsort(own, kind="stable")
    own = own[order]
    partners = np.searchsorted(own, own + np.float32(window), "right") - np.arange(len(own)) - 1
    before = np.concatenate([[0], np.cumsum(partners)])
    start = 0
    while start < len(own):
        end = max(int(np.searchsorted(before, before[start] + PAIRS_AT_ONCE, "right")) - 1, start + 1)
        x = np.repeat(np.arange(start, end), partners[start:end])
        y = x + 1 + np.arange(len(x)) - (before[x] - before[start])
        x, y, start = order[x], order[y], end
        if not one_part:
            apart = part[x] != part[y]
            x, y = x[apart], y[apart]
        shared = _collisions(values, places, x, y, window)
        first = np.where(shared, places[x][:, :, None], np.iinfo(np.int32).max).min(axis=(1, 2), initial=np.iinfo(np.int32).max)
        here = (first == direction) & (shared.sum(axis=(1, 2)) >= least)
        yield x[here], y[here]


def _join_groups(group: np.ndarray, x: np.ndarray, y: np.ndarray) -> None:
    """Gives all rows that the pairs connect the number of the first of them."""
    while True:
        a, b = group[x], group[y]
        apart = a != b
        if not apart.any():
            return
        np.minimum.at(group, np.maximum(a, b)[apart], np.minimum(a, b)[apart])
        while (group[group] != group).any():
            group[:] = group[group]


def _distinct_vectors(rows: DataFrame) -> DataFrame:
    """(node, same, copies, smallest, embedding) for every different vector of rows that can link."""
    return written(
        rows.filter(F.col("same").isNotNull())
        .groupBy("same")
        .agg(F.count("*").alias("copies"), F.min("vec_id").alias("smallest"), F.any_value("embedding").alias("embedding"))
        .withColumn("node", F.monotonically_increasing_id()),
        "distinct-vectors",
    )


def _in_blocks(listed: DataFrame) -> DataFrame:
    """Rows by direction, split into parts where a list is long; every two parts of a list meet in one block."""
    lengths = listed.groupBy("direction").agg(F.ceil(F.count("*") / ROWS_IN_BLOCK).cast("int").alias("parts"))
    parted = listed.join(lengths, "direction").withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int"))
    met = parted.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    return met.select("direction", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "part", "node", "values", "places")


def vector_links(vectors: DataFrame, least_cosine: float = LEAST_COSINE) -> tuple[DataFrame, DataFrame]:
    """Links between different vectors, from a table (node, copies, embedding) of them.

    Returns (node, links), the copies of all vectors linked to a node, and pairs
    (a, b) of nodes that connect what links connect.
    """
    size = vectors.agg(F.count("*").alias("rows"), F.max(F.size("embedding")).alias("width")).first()
    width, window = size["width"] or 1, WINDOW * math.sqrt(2 - 2 * least_cosine)
    directions = max(DIRECTIONS_PER_ROOT * math.isqrt(size["rows"]), LEAST_DIRECTIONS)
    least = least_collisions(directions, least_cosine, window)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), VECTORS_AT_ONCE):
                some = batch.slice(start, VECTORS_AT_ONCE)
                reached = furthest_directions(_units(as_matrix(some["embedding"], width)), directions)
                yield pa.RecordBatch.from_arrays([some["node"], *(pa.array(list(m)) for m in reached)], ["node", "values", "places"])

    def mark(block: pa.Table) -> pa.Table:
        found = np.zeros(len(block), bool)
        for x, y in _colliding_pairs(block, window, least):
            found[x] = found[y] = True
        return block.filter(pa.array(found))

    def verify(block: pa.Table) -> pa.Table:
        units, copies, nodes = _units(as_matrix(block["embedding"], width)), block["copies"].to_numpy(), block["node"].to_numpy()
        links, group = np.zeros(len(block), np.int64), np.arange(len(block))
        for x, y in _colliding_pairs(block, window, least):
            near = np.einsum("ij,ij->i", units[x], units[y]) >= least_cosine
            x, y = x[near], y[near]
            np.add.at(links, x, copies[y])
            np.add.at(links, y, copies[x])
            _join_groups(group, x, y)
        return pa.table({"node": nodes, "links": links, "leader": nodes[group]}).filter(pa.array(links > 0))

    projected = written(vectors.select("node", "embedding").mapInArrow(project, "node bigint, values array<float>, places array<int>"), "projected-vectors")
    listed = projected.withColumn("direction", F.explode("places"))
    blocks = _in_blocks(listed)
    keys = ["direction", "low", "high"]
    candidates = written(blocks.groupBy(*keys).applyInArrow(mark, blocks.schema), "colliding-vectors")
    found = candidates.join(vectors.select("node", "copies", "embedding"), "node").groupBy(*keys).applyInArrow(verify, "node bigint, links bigint, leader bigint")
    found = written(found, "vector-links")
    return found.groupBy("node").agg(F.sum("links").alias("links")), found.select(F.col("node").alias("a"), F.col("leader").alias("b"))


def _can_link(vector: Column) -> Column:
    return all_finite(vector) & F.exists(vector, lambda x: x != 0)


def near_duplicate_vectors(vectors: DataFrame, least_cosine: float = LEAST_COSINE) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of a table (vec_id, embedding).

    Rows link if their cosine is at least ``least_cosine``. ``n_links`` counts the
    other rows linked directly, and ``component_id`` is the smallest id that links
    reach; the row that has it is kept. Vectors that are null, empty or zero, or
    hold a null or a value that isn't finite, link with nothing. Equal vectors are
    compared once. Shorter vectors count as ending in zeros. A row without an id
    names no group, unless no row of its group has an id. Other columns are ignored.
    """
    same = F.struct(F.xxhash64("embedding").alias("one"), F.xxhash64(F.lit(1), "embedding").alias("two"))
    rows = vectors.select("vec_id", "embedding", F.when(_can_link(F.col("embedding")), same).alias("same"))
    distinct = _distinct_vectors(rows)
    links, connected = vector_links(distinct, least_cosine)
    members = connected_components(connected)
    classes = distinct.select("same", "node", "copies", "smallest").join(links, "node", "left").join(members, "node", "left").withColumn("component", F.coalesce("component", "node"))
    names = classes.groupBy("component").agg(F.min("smallest").alias("component_id"))
    named = classes.join(names, "component").select("same", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), "component_id")
    found = rows.select("vec_id", "same").join(named, "same", "left")
    component = F.when(F.col("same").isNull(), F.col("vec_id")).otherwise(F.col("component_id"))
    return found.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), F.col("vec_id").eqNullSafe(component).alias("kept"))


def near_duplicate_vector_report(spark: SparkSession, tables: str) -> DataFrame:
    """Links and groups of all rows of the table ``embeddings``."""
    return near_duplicate_vectors(read_corpus_table(spark, tables, "embeddings"))
