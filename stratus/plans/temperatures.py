"""Daily temperature anomalies, heat waves and a one-week forecast per city."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratus.functions.numeric import SUMS, exact_sums, mean_2dp_of, not_nan
from stratus.functions.units import EPOCH_NTZ, as_ntz_literal
from stratus.sources.tables import read_table

USUAL_DAYS = 30
HOT = 40.0
WAVE_DAYS = 3
AS_OF = "2024-11-24 00:00:00"
FORECAST_HOURS = 168
MEMORY_DAYS = 3.0  # a reading this much older than another weighs 1/e of it
PROFILE_DAYS = 30  # the daily course is learned from so many days


def usable_temperatures(facts: DataFrame) -> DataFrame:
    """``city_id, observation_time, temperature`` without the defaults stored for missing values."""
    rows = facts.select("city_id", "observation_time", not_nan("temperature").alias("temperature"))
    missing = (F.col("temperature") == -273.15) | (F.col("observation_time") == F.lit(EPOCH_NTZ).cast("timestamp_ntz"))
    return rows.filter(F.col("city_id").isNotNull() & F.col("temperature").isNotNull() & ~missing)


def temperature_anomalies(spark: SparkSession, tables: str) -> DataFrame:
    """Per city and day the mean temperature, that of the 30 days before, and the difference.

    Readings are first summed by city and day, so the window over a city holds
    one row per day, however many readings the city has.
    """
    rows = usable_temperatures(read_table(spark, tables, "observation_facts"))
    days = rows.groupBy("city_id", F.to_date("observation_time").alias("day")).agg(*exact_sums("temperature"))
    before = Window.partitionBy("city_id").orderBy(F.unix_date("day")).rangeBetween(-USUAL_DAYS, -1)
    usual = [F.sum(c).over(before) for c in SUMS]
    means = days.withColumn("avg_temperature", mean_2dp_of(*map(F.col, SUMS))).withColumn("usual_temperature", mean_2dp_of(*usual))
    anomaly = F.bround(F.col("avg_temperature") - F.col("usual_temperature"), 2) + F.lit(0.0)
    return means.select("city_id", "day", "avg_temperature", "usual_temperature", anomaly.alias("anomaly"))


def heat_waves(spark: SparkSession, tables: str, threshold: float = HOT, min_days: int = WAVE_DAYS) -> DataFrame:
    """``city_id, first_day, last_day, n_days, peak_temperature`` of every run of at least ``min_days`` hot days.

    A day is hot if one of its readings is above ``threshold``. Readings collapse to
    hot days before the search for runs; in a run, day and place among the city's
    hot days grow alike.
    """
    readings = usable_temperatures(read_table(spark, tables, "observation_facts")).filter(F.col("temperature") > threshold)
    days = readings.groupBy("city_id", F.to_date("observation_time").alias("day")).agg(F.max("temperature").alias("peak"))
    run = F.unix_date("day") - F.row_number().over(Window.partitionBy("city_id").orderBy("day"))
    runs = days.withColumn("run", run).groupBy("city_id", "run")
    waves = runs.agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.count("*").alias("n_days"), F.max("peak").alias("peak_temperature"))
    return waves.filter(F.col("n_days") >= min_days).drop("run")


def forecast_temperatures(facts: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """``city_id, forecast_time, temperature`` for the 168 hours from ``as_of``, learned from earlier readings.

    A forecast is the city's present level plus the usual course of a day. The
    course is how far readings of an hour lie from their city's mean over the
    last month, pooled over all cities, as most cities have only a few readings a
    day. The level averages a city's readings less that course, newer ones
    weighing more. Both are sums per city or hour, merged before any shuffle.
    """
    now = as_ntz_literal(as_of)
    age = F.timestamp_diff("SECOND", F.col("observation_time"), now) / 86400
    past = usable_temperatures(facts).filter(F.col("observation_time") < now).select("city_id", "temperature", age.alias("age"), F.hour("observation_time").alias("hour"))
    # Per city and hour, so that later steps read at most 24 rows a city. Ages count from
    # ``as_of``; where all weights vanish, a city's newest reading gives its level.
    by_hour = past.groupBy("city_id", "hour").agg(
        F.min("age").alias("newest"),
        F.sum(F.when(F.col("age") <= PROFILE_DAYS, F.col("temperature"))).alias("recent_sum"),
        F.count(F.when(F.col("age") <= PROFILE_DAYS, 1)).alias("recent"),
        F.sum(F.exp(-F.col("age") / MEMORY_DAYS)).alias("weight"),
        F.sum(F.exp(-F.col("age") / MEMORY_DAYS) * F.col("temperature")).alias("weighted"),
        F.max_by("temperature", -F.col("age")).alias("last"),
    )
    means = by_hour.groupBy("city_id").agg((F.sum("recent_sum") / F.nullif(F.sum("recent"), F.lit(0))).alias("mean"))
    course = by_hour.filter("recent > 0").join(means, "city_id").groupBy("hour").agg((F.sum(F.col("recent_sum") - F.col("recent") * F.col("mean")) / F.sum("recent")).alias("above"))
    above = F.coalesce("above", F.lit(0.0))
    levels = by_hour.join(course, "hour", "left").groupBy("city_id").agg(
        (F.sum(F.col("weighted") - F.col("weight") * above) / F.nullif(F.sum("weight"), F.lit(0.0))).alias("weighted_level"),
        F.min_by(F.col("last") - above, "newest").alias("last_level"),
    )
    hours = levels.select("city_id", F.coalesce("weighted_level", "last_level").alias("level"), F.explode(F.sequence(F.lit(0), F.lit(FORECAST_HOURS - 1))).alias("ahead"))
    times = hours.withColumn("forecast_time", F.timestamp_add("HOUR", F.col("ahead"), now)).withColumn("hour", F.hour("forecast_time"))
    return times.join(course, "hour", "left").select("city_id", "forecast_time", (F.col("level") + above).alias("temperature"))


def temperature_forecast(spark: SparkSession, tables: str, as_of: str = AS_OF) -> DataFrame:
    """Every city's temperature, hour by hour, for the week from ``as_of``."""
    return forecast_temperatures(read_table(spark, tables, "observation_facts"), as_of)
