"""The period analyses of the analysis page, as DataFrame -> DataFrame functions.

Each takes analysis rows (the 19-column wide table) already filtered to a
period by :func:`filter_period`, and groups cities by ``city_name`` compared
exactly, so namesake ids merge and null names drop out.  Means are exact and
rounded to two decimals with halves to even (:mod:`stratus.functions.numeric`).
All grouping is hash aggregation with partial aggregation before the shuffle,
so one hot city costs one extra partial row per task, not a hot partition.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratus.functions.numeric import mean_2dp, mean_exact, not_nan
from stratus.functions.units import DEFAULT_START, as_ntz_literal, day_or_night, default_end

Bound = str | date | datetime | None


def filter_period(analysis: DataFrame, start: Bound = None, end: Bound = None) -> DataFrame:
    """Rows with ``start <= observation_time <= end`` (zoneless; a bare date
    is its midnight, so an end date excludes the rest of that day).

    Defaults: 2024-01-01 to the day after today.  The range reaches the
    Parquet scan of the fact table as a pushed filter; on rows that carry
    ``obs_month`` (the stored analysis snapshot) it also prunes partitions.
    """
    lo = as_ntz_literal(DEFAULT_START if start is None else start)
    hi = as_ntz_literal(default_end() if end is None else end)
    rows = analysis.filter(F.col("observation_time").between(lo, hi))
    if "obs_month" in analysis.columns:
        # Rows stored by the month of their time: the same bounds on that
        # column let Spark skip every partition outside the period.
        first, last = F.trunc(F.to_date(lo), "month"), F.trunc(F.to_date(hi), "month")
        rows = rows.filter(F.col("obs_month").between(first, last))
    return rows


def _named(analysis: DataFrame) -> DataFrame:
    return analysis.filter(F.col("city_name").isNotNull())


def distinct_conditions(period: DataFrame) -> DataFrame:
    """One row: ``n_conditions``, the exact number of distinct non-null
    conditions (0 for an empty period)."""
    return period.agg(F.count_distinct("weather_condition").cast("bigint").alias("n_conditions"))


def approx_distinct_conditions(period: DataFrame, rsd: float = 0.01) -> DataFrame:
    """One row: ``n_conditions`` estimated with HyperLogLog++ at relative
    standard deviation ``rsd``; mergeable sketches, no exact distinct set."""
    return period.agg(F.approx_count_distinct("weather_condition", rsd).cast("bigint").alias("n_conditions"))


def modal_condition(period: DataFrame) -> DataFrame:
    """Per city, every condition tied for the highest count:
    ``city_name, weather_condition, count``, by count descending.

    The rank runs over the aggregated (city, condition) rows, at most one row
    per condition code in each city's window.
    """
    counts = (
        _named(period)
        .filter(F.col("weather_condition").isNotNull())
        .groupBy("city_name", "weather_condition")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    top = F.max("count").over(Window.partitionBy("city_name"))
    return (
        counts.withColumn("_top", top)
        .filter(F.col("count") == F.col("_top"))
        .select("city_name", "weather_condition", "count")
        .orderBy(F.desc("count"), "city_name", "weather_condition")
    )


def average_temperature(period: DataFrame) -> DataFrame:
    """``city_name, avg_temperature`` at two decimals."""
    return _named(period).groupBy("city_name").agg(mean_2dp("temperature").alias("avg_temperature"))


def _extreme_reading(period: DataFrame, measure: str) -> DataFrame:
    """The row with the largest ``measure``; ties to the lowest observation_id.

    A distributed top-1: each task keeps its best row, one task merges them.
    """
    value = not_nan(measure)
    return (
        period.select("observation_id", "city_name", value.alias(measure))
        .filter(F.col(measure).isNotNull())
        .orderBy(F.desc(measure), F.asc("observation_id"))
        .limit(1)
        .select("city_name", measure)
    )


def hottest_reading(period: DataFrame) -> DataFrame:
    """``city_name, temperature`` of the single hottest reading, or no row."""
    return _extreme_reading(period, "temperature")


def windiest_reading(period: DataFrame) -> DataFrame:
    """``city_name, wind_speed`` of the single windiest reading, or no row."""
    return _extreme_reading(period, "wind_speed")


def widest_temperature_spread(period: DataFrame) -> DataFrame:
    """The one city with the largest mean of ``temp_max - temp_min`` over
    readings having both, unrounded; zero rows when the lead is shared.

    Only the two best cities leave the per-city aggregate (a distributed
    top-2), so the tie test never gathers the city list in one place.
    """
    both = F.when(not_nan("temp_max").isNotNull() & not_nan("temp_min").isNotNull(), F.col("temp_max") - F.col("temp_min"))
    gaps = _named(period).select("city_name", both.alias("gap"))
    return single_leader(gaps.groupBy("city_name").agg(mean_exact("gap").alias("temp_variation")))


def single_leader(per_city: DataFrame) -> DataFrame:
    """The row with the largest ``temp_variation``; none when several share it."""
    top2 = per_city.filter(F.col("temp_variation").isNotNull()).orderBy(F.desc("temp_variation"), "city_name").limit(2)
    lead = F.max("temp_variation").over(Window.partitionBy())
    n_lead = F.count(F.lit(1)).over(Window.partitionBy("temp_variation"))
    return (
        top2.withColumn("_lead", lead)
        .withColumn("_n", n_lead)
        .filter((F.col("temp_variation") == F.col("_lead")) & (F.col("_n") == 1))
        .select("city_name", "temp_variation")
    )


def city_metrics(period: DataFrame) -> DataFrame:
    """``city_name, avg_temperature, avg_humidity, avg_wind_speed``, each at two decimals."""
    return _named(period).groupBy("city_name").agg(
        mean_2dp("temperature").alias("avg_temperature"),
        mean_2dp("humidity").alias("avg_humidity"),
        mean_2dp("wind_speed").alias("avg_wind_speed"),
    )


def rainy_days(period: DataFrame) -> DataFrame:
    """``city_name, rainy_days``: distinct calendar dates with ``rain > 0``.

    Dry cities are absent.  The (city, date) pairs are deduplicated map-side
    before they are counted.
    """
    wet = _named(period).filter(not_nan("rain") > 0).select("city_name", F.to_date("observation_time").alias("day"))
    return wet.groupBy("city_name").agg(F.count_distinct("day").cast("bigint").alias("rainy_days"))


def max_wind_by_city(period: DataFrame) -> DataFrame:
    """``city_name, max_wind_speed``, strongest first, nulls last."""
    return (
        _named(period)
        .groupBy("city_name")
        .agg(F.max(not_nan("wind_speed")).alias("max_wind_speed"))
        .orderBy(F.desc_nulls_last("max_wind_speed"), "city_name")
    )


def day_night_temperature(period: DataFrame) -> DataFrame:
    """``city_name, day_night, avg_temperature``; Day is 06:00:00 to 18:59:59."""
    return (
        _named(period)
        .withColumn("day_night", day_or_night(F.col("observation_time")))
        .groupBy("city_name", "day_night")
        .agg(mean_2dp("temperature").alias("avg_temperature"))
    )


def temperature_spikes(period: DataFrame, threshold: float = 40.0) -> DataFrame:
    """Every reading strictly above ``threshold`` °C, repeats included:
    ``city_name, observation_time, temperature``."""
    return period.filter(not_nan("temperature") > F.lit(float(threshold))).select("city_name", "observation_time", "temperature")


def avg_cloud_cover(period: DataFrame) -> DataFrame:
    """``city_name, avg_cloud_coverage`` at two decimals, cloudiest first."""
    return (
        _named(period)
        .groupBy("city_name")
        .agg(mean_2dp("clouds").alias("avg_cloud_coverage"))
        .orderBy(F.desc_nulls_last("avg_cloud_coverage"), "city_name")
    )


# The twelve questions of the analysis page, in the page's order.
PERIOD_ANALYSES = {
    "distinct_conditions": distinct_conditions,
    "modal_condition": modal_condition,
    "avg_temperature": average_temperature,
    "hottest_reading": hottest_reading,
    "widest_temperature_spread": widest_temperature_spread,
    "windiest_reading": windiest_reading,
    "city_metrics": city_metrics,
    "rainy_days": rainy_days,
    "max_wind_by_city": max_wind_by_city,
    "day_night_temperature": day_night_temperature,
    "temperature_spikes": temperature_spikes,
    "avg_cloud_cover": avg_cloud_cover,
}
