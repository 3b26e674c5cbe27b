"""The star schema: dimension upserts and the wide analysis join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.sources.schemas import ANALYSIS_COLUMNS, CITY_DIM, CONDITION_DIM, FACT_COLUMNS

CITY_VALUES = ["city_name", "country", "latitude", "longitude"]
CONDITION_VALUES = ["weather_condition", "weather_description"]
SEQ = "source_seq"
_LOWEST = -(2**63)


def denormalize(facts: DataFrame, cities: DataFrame, conditions: DataFrame) -> DataFrame:
    """Each fact joined to its city and its condition: the 19 analysis columns.

    Inner equi-joins, so facts with a null or unknown key drop out.  Both
    dimensions are left to the planner's size check: Spark broadcasts a side
    whose estimated size is under ``spark.sql.autoBroadcastJoinThreshold``,
    adaptive execution re-checks the measured size at run time, and a side
    over the limit is joined with a sort-merge join whose skewed partitions
    (a hot city) are split.  The condition dimension has one row per weather
    code, so in practice it is always broadcast; the city dimension grows
    with the poll list and is not assumed small.
    """
    f = facts.select(*FACT_COLUMNS)
    c = cities.select("city_id", *CITY_VALUES)
    w = conditions.select("weather_id", *CONDITION_VALUES)
    return f.join(c, "city_id").join(w, "weather_id").select(*ANALYSIS_COLUMNS)


def upsert_latest(
    target: DataFrame,
    source: DataFrame,
    key: str,
    values: list[str],
    order_by: str = "ingest_seq",
) -> DataFrame:
    """Type-1 merge: per key, the source row with the greatest ``order_by``
    overwrites ``values``; keys new to the target are inserted; nothing is deleted.

    The result carries ``source_seq``, the order value that last wrote each
    key (null for rows never written by a source), so merges applied in any
    batch order end in the state of the greatest order value.  Source rows
    with a null key are ignored.  One hash aggregate over target and source,
    with partial aggregation before the shuffle, so a hot key costs nothing.
    """
    if SEQ not in target.columns:
        target = target.withColumn(SEQ, F.lit(None).cast("bigint"))
    tgt = target.select(key, *values, SEQ)
    src = source.filter(F.col(key).isNotNull()).select(key, *values, F.col(order_by).cast("bigint").alias(SEQ))
    both = tgt.unionByName(src)
    rank = F.coalesce(F.col(SEQ), F.lit(_LOWEST).cast("bigint"))
    merged = both.groupBy(key).agg(F.max_by(F.struct(*values, SEQ), rank).alias("_row"))
    return merged.select(key, *[F.col("_row").getField(v).alias(v) for v in values], F.col("_row").getField(SEQ).alias(SEQ))


def upsert_cities(cities: DataFrame, raw: DataFrame) -> DataFrame:
    """Merge raw landed rows into the city dimension on ``city_id``."""
    return upsert_latest(cities, raw, "city_id", CITY_VALUES)


def upsert_conditions(conditions: DataFrame, raw: DataFrame) -> DataFrame:
    """Merge raw landed rows into the condition dimension on ``weather_id``;
    ``weather_main`` becomes ``weather_condition``."""
    source = raw.withColumnRenamed("weather_main", "weather_condition")
    return upsert_latest(conditions, source, "weather_id", CONDITION_VALUES)


def dimension_columns(dim: DataFrame, kind: str) -> DataFrame:
    """A dimension without its bookkeeping columns, in its declared order."""
    schema = CITY_DIM if kind == "city" else CONDITION_DIM
    return dim.select(*[f.name for f in schema.fields])
