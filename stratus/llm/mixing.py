"""Mixing sources to target weights by apportioning equal blocks of words.

Every source gets a target number of words. Sainte-Lague apportionment turns
the targets into whole blocks per source and then per shard of a source, and
each shard fills its quota from its documents in a seeded order. Only a table of
one row per shard has to reach the documents, so their texts never move.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratus.llm.common import WHITE_SPACE, broadcast_within, read_corpus_table, split_words, written

BLOCK_WORDS = 64
SHARD_ROWS = 1_000  # documents of a source that one shard holds on average
MAX_REPEATS = 3
BROADCAST_ROWS = 1_000_000


def _word_count() -> Column:
    return F.size(split_words(F.col("text"), WHITE_SPACE)).cast("long")


def _order(seed: int) -> Column:
    """The seeded place of a document in its source; rows repeated whole share it."""
    return F.xxhash64(F.lit(seed), "doc_id", "text")


def repeating_weights(sources: DataFrame) -> DataFrame:
    """(source, weight): weights 1, 2, 3 repeating over the sources by code point, null last."""
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    return sources.select("source").distinct().select("source", ((rank - 1) % 3 + 1).alias("weight"))


def source_targets(sources: DataFrame, weights: DataFrame, repeats: int = MAX_REPEATS) -> DataFrame:
    """Adds ``target`` to (source, source_size): the size of all sources shared out by weight.

    No target exceeds ``repeats`` times its source; what a full source can't
    take is shared among the others. The table has one row per source, so one
    task can rank it.
    """
    weights = weights.select(F.col("source").alias("s"), "weight")
    ranked = sources.join(weights, F.col("source").eqNullSafe(F.col("s"))).drop("s").withColumn("most", F.lit(repeats) * F.col("source_size"))
    by_need = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    before = F.coalesce(F.sum("most").over(by_need.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    open_weight = F.sum("weight").over(by_need.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    ranked = ranked.withColumn("total", F.sum("source_size").over(everything)).withColumn("full", F.col("most") * open_weight <= F.col("weight") * (F.col("total") - before))
    used = F.sum(F.when(F.col("full"), F.col("most")).otherwise(0)).over(everything)
    free = F.sum(F.when(F.col("full"), 0).otherwise(F.col("weight"))).over(everything)
    shared = F.col("weight") * (F.col("total") - used) / F.greatest(free, F.lit(1))
    return ranked.withColumn("target", F.when(F.col("full"), F.col("most")).otherwise(shared).cast("double")).drop("most", "total", "full")


def apportion(claims: DataFrame, group: list[str], member: str, claim: str, seats: str, out: str) -> DataFrame:
    """Adds ``out``: the ``seats`` of each group dealt to its members by the highest quotients claim / (2 n + 1).

    A member's result lies near its share of the seats, so only the quotients
    around that share are ranked, a few per member.
    """
    whole, members = F.sum(claim).over(Window.partitionBy(*group)), F.count("*").over(Window.partitionBy(*group))
    share = F.when(whole > 0, F.col(claim) / whole).otherwise(0.0)
    rows = claims.withColumn("_share", share).withColumn("_slack", F.ceil(F.col("_share") * members).cast("long") + 1)
    rows = rows.withColumn("_sure", F.greatest(F.floor(F.col("_share") * F.col(seats)) - F.col("_slack"), F.lit(0)))
    rows = rows.withColumn("_open", F.col(seats) - F.sum("_sure").over(Window.partitionBy(*group)))
    quotients = rows.withColumn("_n", F.explode(F.expr("sequence(_sure, _sure + 2 * _slack + 1)")))
    best = Window.partitionBy(*group).orderBy((F.col(claim) / (2 * F.col("_n") + 1)).desc(), F.col(member).asc_nulls_last(), "_n")
    won = quotients.withColumn("_won", ((F.row_number().over(best) <= F.col("_open")) & (F.col(claim) > 0)).cast("long"))
    return won.groupBy(*claims.columns).agg((F.first("_sure") + F.sum("_won")).alias(out)).select(*claims.columns, out)


def plan_mix(documents: DataFrame, weights: DataFrame | None = None, block: int = BLOCK_WORDS, seed: int = 7) -> tuple[DataFrame, DataFrame]:
    """Sizes of all documents, and for each shard of a source what the mix takes of it.

    The first table has doc_id, source, size, order; the second source, shards,
    shard, source_size, target, laps, cut, part: documents placed before ``cut``
    are taken ``laps + 1`` times, the one at ``cut`` ``laps`` times and ``part``
    words, the others ``laps`` times.
    """
    rows = written(documents.select("doc_id", "source", _word_count().alias("size"), _order(seed).alias("order")), "mix-sizes")
    sources = written(rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.ceil(F.count("*") / SHARD_ROWS).alias("shards")), "mix-sources")
    targets = source_targets(sources, weights if weights is not None else repeating_weights(sources))
    blocks = targets.withColumn("all", F.lit(0)).withColumn("seats", F.round(F.sum("source_size").over(Window.partitionBy()) / block).cast("long"))
    quotas = written(apportion(blocks, ["all"], "source", "target", "seats", "blocks").drop("all", "seats", "weight"), "mix-quotas")

    placed = rows.join(broadcast_within(sources.select(F.col("source").alias("s"), "shards"), BROADCAST_ROWS), F.col("source").eqNullSafe(F.col("s"))).select(
        "source", "size", "order", _shard(F.col("order"), F.col("shards")).alias("shard")
    )
    shards = placed.groupBy("source", "shard").agg(F.sum("size").alias("shard_size"))
    shards = shards.withColumnRenamed("source", "s").join(quotas, F.col("source").eqNullSafe(F.col("s"))).drop("s")
    shards = apportion(shards, ["source"], "shard", "shard_size", "blocks", "quota").withColumn("takes", F.least(F.col("quota") * block, MAX_REPEATS * F.col("shard_size")))
    shards = shards.withColumn("laps", F.when(F.col("shard_size") > 0, F.expr("takes div shard_size")).otherwise(0)).withColumn("rest", F.col("takes") - F.col("laps") * F.col("shard_size"))

    # The document at which the running size of a shard reaches the words still to take.
    reached = F.sum("size").over(Window.partitionBy("source", "shard").orderBy("order").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    running = placed.withColumn("reached", reached).select(F.col("source").alias("s"), F.col("shard").alias("h"), "order", "size", "reached")
    at = F.col("source").eqNullSafe(F.col("s")) & (F.col("shard") == F.col("h"))
    cuts = shards.join(running, at & (F.col("reached") >= F.col("rest")) & (F.col("size") > 0), "left")
    cuts = cuts.groupBy("source", "shards", "shard", "source_size", "target", "laps", "rest").agg(F.min_by(F.struct("order", "reached", "size"), F.struct("reached", "order")).alias("c"))
    return rows, written(
        cuts.select("source", "shards", "shard", "source_size", "target", "laps", F.col("c.order").alias("cut"), (F.col("rest") - F.col("c.reached") + F.col("c.size")).alias("part")),
        "mix-cuts",
    )


def _shard(order: Column, shards: Column) -> Column:
    return F.pmod(F.xxhash64(order), F.greatest(shards, F.lit(1)))


def _taken(rows: DataFrame, cuts: DataFrame, seed_order: Column, size: Column) -> DataFrame:
    """``rows`` with source_size, target and the words taken of each, looked up in the table of shards."""
    counts = cuts.select(F.col("source").alias("_a"), F.col("shards").alias("_n")).distinct()
    shards = cuts.select(F.col("source").alias("_b"), F.col("shard").alias("_h"), "source_size", "target", F.col("laps").alias("_laps"), F.col("cut").alias("_cut"), F.col("part").alias("_part"))
    found = rows.join(broadcast_within(counts, BROADCAST_ROWS), rows["source"].eqNullSafe(F.col("_a")))
    found = found.join(broadcast_within(shards, BROADCAST_ROWS), rows["source"].eqNullSafe(F.col("_b")) & (_shard(seed_order, F.col("_n")) == F.col("_h")))
    more = F.when(seed_order < F.col("_cut"), size).when(seed_order == F.col("_cut"), F.least(F.col("_part"), size)).otherwise(0)
    return found.withColumn("taken", F.col("_laps") * size + more).drop("_a", "_n", "_b", "_h", "_laps", "_cut", "_part")


def mixed_sizes(documents: DataFrame, weights: DataFrame | None = None, block: int = BLOCK_WORDS, seed: int = 7) -> DataFrame:
    """(doc_id, source, size, source_size, target, taken): the words of each document that the mix takes, repeats counted.

    Null texts have no words and are never taken; a null source is a source of
    its own; rows repeated whole are taken alike.
    """
    rows, cuts = plan_mix(documents, weights, block, seed)
    return _taken(rows, cuts, F.col("order"), F.col("size")).drop("order")


def mix_report(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's size and the words the default mix takes of it."""
    mix = mixed_sizes(read_corpus_table(spark, tables, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", "taken")


def mix_documents(documents: DataFrame, weights: DataFrame | None = None, block: int = BLOCK_WORDS, seed: int = 7) -> DataFrame:
    """The documents as the mix takes them: each as many times as its taken words, rounded to whole texts.

    Documents without words are left out, as a mix takes words.
    """
    _, cuts = plan_mix(documents, weights, block, seed)
    rows = documents.select(F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("row"), "source", _order(seed).alias("_order"), _word_count().alias("_size"))
    taken = _taken(rows, cuts, F.col("_order"), F.col("_size")).withColumn("copies", F.round(F.col("taken") / F.greatest("_size", F.lit(1))).cast("int"))
    return taken.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("row.*")
