"""Answers to many questions at once, from one summary of the analysis rows.

A summary holds exact sums, counts and extremes of groups that are fine enough for
every question. It is computed with partial aggregation before the shuffle; each
answer then merges its groups. The answers equal those of :mod:`stratus.operators.analysis`
and :mod:`stratus.operators.dashboard`, which read the rows for one question alone.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratus.functions.numeric import SUMS, exact_sums, mean_2dp_of, mean_exact_of, not_nan, pct_1dp
from stratus.functions.units import day_or_night
from stratus.operators.analysis import single_leader
from stratus.operators.dashboard import METRICS, box_stats


def _sums(prefix: str, measure: Column | str) -> list[Column]:
    """Aggregates: the parts of a measure's exact sum, as columns that begin with ``prefix``."""
    return [part.alias(f"{prefix}_{name}") for name, part in zip(SUMS, exact_sums(measure), strict=True)]


def _merged(prefix: str) -> list[Column]:
    return [F.sum(f"{prefix}_{name}") for name in SUMS]


def _mean(prefix: str) -> Column:
    """Aggregate over summary rows: a measure's exact mean at two decimals."""
    return mean_2dp_of(*_merged(prefix))


def period_summary(period: DataFrame) -> DataFrame:
    """One row per city, condition, half of the day, and date with rain (null for dry readings)."""
    both = F.when(not_nan("temp_max").isNotNull() & not_nan("temp_min").isNotNull(), F.col("temp_max") - F.col("temp_min"))

    def highest(measure: str) -> Column:
        """The highest value with the lowest id that has it."""
        return F.max(F.when(not_nan(measure).isNotNull(), F.struct(not_nan(measure).alias("value"), (-F.col("observation_id")).alias("id"))))

    return period.groupBy(
        "city_name", "weather_condition", day_or_night(F.col("observation_time")).alias("day_night"), F.when(not_nan("rain") > 0, F.to_date("observation_time")).alias("rainy_day")
    ).agg(
        F.count(F.lit(1)).alias("readings"),
        highest("temperature").alias("hottest"),
        highest("wind_speed").alias("windiest"),
        *(column for measure in ("temperature", "humidity", "wind_speed", "clouds") for column in _sums(measure, measure)),
        *_sums("gap", both),
    )


def period_answers(summary: DataFrame) -> dict[str, DataFrame]:
    """The period questions that aggregates answer, from a :func:`period_summary`."""
    cities = summary.filter(F.col("city_name").isNotNull()).groupBy("city_name")

    def top(measure: str, column: str) -> DataFrame:
        best = summary.filter(F.col(column).isNotNull()).orderBy(F.desc(column)).limit(1)
        return best.select("city_name", F.col(column)["value"].alias(measure))

    conditions = (
        summary.filter(F.col("city_name").isNotNull() & F.col("weather_condition").isNotNull())
        .groupBy("city_name", "weather_condition")
        .agg(F.sum("readings").alias("count"))
        .withColumn("top", F.max("count").over(Window.partitionBy("city_name")))
    )
    halves = summary.filter(F.col("city_name").isNotNull()).groupBy("city_name", "day_night")
    return {
        "distinct_conditions": summary.agg(F.count_distinct("weather_condition").alias("n_conditions")),
        "modal_condition": conditions.filter("count = top").drop("top").orderBy(F.desc("count"), "city_name", "weather_condition"),
        "avg_temperature": cities.agg(_mean("temperature").alias("avg_temperature")),
        "hottest_reading": top("temperature", "hottest"),
        "widest_temperature_spread": single_leader(cities.agg(mean_exact_of(*_merged("gap")).alias("temp_variation"))),
        "windiest_reading": top("wind_speed", "windiest"),
        "city_metrics": cities.agg(_mean("temperature").alias("avg_temperature"), _mean("humidity").alias("avg_humidity"), _mean("wind_speed").alias("avg_wind_speed")),
        "rainy_days": cities.agg(F.count_distinct("rainy_day").alias("rainy_days")).filter("rainy_days > 0"),
        "max_wind_by_city": cities.agg(F.max("windiest.value").alias("max_wind_speed")).orderBy(F.desc_nulls_last("max_wind_speed"), "city_name"),
        "day_night_temperature": halves.agg(_mean("temperature").alias("avg_temperature")),
        "avg_cloud_cover": cities.agg(_mean("clouds").alias("avg_cloud_coverage")).orderBy(F.desc_nulls_last("avg_cloud_coverage"), "city_name"),
    }


def chart_summary(analysis: DataFrame) -> DataFrame:
    """Rows per city and condition, per observation time, and per city and temperature; ``level`` tells which.

    Times and temperatures make almost as many groups as there are readings, so each
    level is grouped by itself and holds no more than its charts need.
    """
    count = F.count(F.lit(1)).alias("readings")
    measures = (column for measure in ("temperature", "humidity", "wind_speed") for column in _sums(measure, measure))
    levels = {
        "city and condition": analysis.groupBy("city_name", "weather_condition").agg(count, F.max(not_nan("wind_speed")).alias("max_wind_speed"), *measures),
        "time": analysis.groupBy("observation_time").agg(*_sums("temperature", "temperature")),
        "city and temperature": analysis.groupBy("city_name", not_nan("temperature").alias("reading")).agg(count),
    }
    named = [rows.withColumn("level", F.lit(level)) for level, rows in levels.items()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), named)


def chart_datasets(summary: DataFrame) -> dict[str, DataFrame]:
    """The dashboard's six chart datasets, from a :func:`chart_summary`."""
    by_condition = summary.filter("level = 'city and condition'")
    cities = by_condition.filter(F.col("city_name").isNotNull()).groupBy("city_name")
    means = cities.agg(*(_mean(m).alias(name) for m, name in zip(("temperature", "humidity", "wind_speed"), METRICS, strict=True)))
    conditions = by_condition.filter(F.col("weather_condition").isNotNull()).groupBy("weather_condition").agg(F.sum("readings").alias("count"))
    share = pct_1dp(F.col("count"), F.sum("count").over(Window.partitionBy()))
    times = summary.filter("level = 'time' AND temperature_n > 0")
    temperatures = summary.filter("level = 'city and temperature' AND city_name IS NOT NULL AND reading IS NOT NULL")
    return {
        "avg_temperature": means.select("city_name", "avg_temperature"),
        "max_wind_by_city": cities.agg(F.max("max_wind_speed").alias("max_wind_speed")).orderBy(F.desc_nulls_last("max_wind_speed"), "city_name"),
        "condition_share": conditions.select("weather_condition", "count", share.alias("pct")).orderBy(F.desc("count"), "weather_condition"),
        "temperature_trend": times.select("observation_time", mean_exact_of(*(F.col(f"temperature_{name}") for name in SUMS)).alias("avg_temperature"), F.col("temperature_n").alias("n_readings")).orderBy("observation_time"),
        "metric_matrix": means.unpivot("city_name", METRICS, "metric", "value").select("metric", "city_name", "value"),
        "temperature_box_stats": box_stats(temperatures.select("city_name", F.col("reading").alias("t"), F.col("readings").alias("w"))),
    }
