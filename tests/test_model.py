"""Dimension upserts and the analysis join."""

from __future__ import annotations

from datetime import datetime

from stratus.operators.model import denormalize, dimension_columns, upsert_latest
from stratus.sources.schemas import CITY_DIM, CONDITION_DIM, OBSERVATION_FACTS

VALUES = ["city_name", "country", "latitude", "longitude"]


def _cities(spark, rows):
    return spark.createDataFrame(rows, CITY_DIM)


def _source(spark, rows):
    return spark.createDataFrame(rows, "ingest_seq bigint, city_id bigint, city_name string, country string, latitude double, longitude double")


def _state(df):
    return sorted(tuple(r) for r in dimension_columns(df, "city").collect())


def test_latest_row_wins_and_new_ids_insert(spark):
    target = _cities(spark, [(1, "Old", "IT", 1.0, 2.0), (2, "Keep", "FR", 3.0, 4.0)])
    src = _source(spark, [(10, 1, "Mid", "IT", 1.1, 2.1), (11, 1, "New ", "it", None, 2.2), (12, 3, "Added", None, 5.0, 6.0), (13, None, "Nobody", "X", 0.0, 0.0)])
    out = _state(upsert_latest(target, src, "city_id", VALUES))
    assert out == [(1, "New ", "it", None, 2.2), (2, "Keep", "FR", 3.0, 4.0), (3, "Added", None, 5.0, 6.0)]


def test_upsert_is_idempotent_and_splittable(spark):
    target = _cities(spark, [(1, "Old", "IT", 1.0, 2.0)])
    rows = [(10, 1, "A", "IT", 1.0, 1.0), (11, 2, "B", "IT", 2.0, 2.0), (12, 1, "C", "IT", 3.0, 3.0)]
    once = upsert_latest(target, _source(spark, rows), "city_id", VALUES)
    twice = upsert_latest(once, _source(spark, rows), "city_id", VALUES)
    assert _state(once) == _state(twice)
    first = upsert_latest(target, _source(spark, rows[:1]), "city_id", VALUES)
    parts = upsert_latest(first, _source(spark, rows[1:]), "city_id", VALUES)
    assert _state(parts) == _state(once)
    late = upsert_latest(once, _source(spark, rows[:1]), "city_id", VALUES)
    assert _state(late) == _state(once)


def test_denormalize_drops_null_and_unknown_keys(spark):
    t = datetime(2024, 1, 1)
    facts = spark.createDataFrame(
        [(1, 1, 800, 1.0, 1.0, 1.0, 1.0, 1, 1.0, 1, 0.0, 0.0, t), (2, None, 800, 1.0, 1.0, 1.0, 1.0, 1, 1.0, 1, 0.0, 0.0, t),
         (3, 1, 999, 1.0, 1.0, 1.0, 1.0, 1, 1.0, 1, 0.0, 0.0, t), (4, 7, 800, 1.0, 1.0, 1.0, 1.0, 1, 1.0, 1, 0.0, 0.0, t),
         (1, 1, 800, 1.0, 1.0, 1.0, 1.0, 1, 1.0, 1, 0.0, 0.0, t)],
        OBSERVATION_FACTS,
    )
    cities = _cities(spark, [(1, "A", "IT", 1.0, 1.0)])
    conditions = spark.createDataFrame([(800, "Clear", "clear sky")], CONDITION_DIM)
    out = denormalize(facts, cities, conditions)
    assert [r.observation_id for r in out.collect()] == [1, 1]
    assert out.columns[:4] == ["observation_id", "observation_time", "city_id", "city_name"]


def test_hot_city_join_is_split_when_not_broadcast(spark):
    from pyspark.sql import functions as F

    n = 30000
    facts = spark.range(n).select(
        F.col("id").alias("observation_id"),
        F.when(F.col("id") % 3 == 0, F.lit(1)).otherwise(F.col("id") % 500 + 2).cast("bigint").alias("city_id"),
        F.lit(800).cast("bigint").alias("weather_id"),
        *[F.lit(1.5).alias(c) for c in ("temperature", "temp_feels_like", "temp_min", "temp_max")],
        F.lit(50).alias("humidity"), F.lit(2.0).alias("wind_speed"), F.lit(90).alias("wind_deg"),
        F.lit(0.0).alias("rain"), F.lit(0.0).alias("clouds"),
        F.lit("2024-05-01 00:00:00").cast("timestamp_ntz").alias("observation_time"),
    )
    cities = spark.range(1, 503).select(F.col("id").alias("city_id"), F.concat(F.lit("c"), F.col("id")).alias("city_name"),
                                        F.lit("IT").alias("country"), F.lit(1.0).alias("latitude"), F.lit(2.0).alias("longitude"))
    conditions = spark.createDataFrame([(800, "Clear", "clear sky")], CONDITION_DIM)
    expected = denormalize(facts, cities, conditions).groupBy("city_name").count().collect()
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1KB",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1KB",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        joined = denormalize(facts, cities, conditions)
        got = joined.groupBy("city_name").count().collect()
        plain = joined.select("observation_id", "city_name")
        plain.collect()
        final_plan = plain._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert sorted(map(tuple, got)) == sorted(map(tuple, expected))
    assert "SortMergeJoin(skew=true)" in final_plan
