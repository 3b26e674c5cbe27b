"""Analysis jobs over a tables folder: the period questions, the dashboard
datasets, the live views and the table browser.

Every job reads the fact table and both dimensions of ``tables`` and builds
the analysis rows lazily with :func:`stratus.operators.model.denormalize`;
Catalyst pushes the period filter and the column pruning down to the fact
scan, and only results leave the executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.operators import analysis as ops
from stratus.operators import dashboard as dash
from stratus.operators.conditions import current_conditions as current_from_payloads
from stratus.operators.conditions import location_conditions as location_from_payloads
from stratus.operators.model import denormalize
from stratus.sources.tables import read_table

Bound = ops.Bound


def analysis_rows(spark: SparkSession, tables: str) -> DataFrame:
    """The 19-column analysis rows of ``tables``: facts joined to both dimensions."""
    return denormalize(
        read_table(spark, tables, "observation_facts"),
        read_table(spark, tables, "city_dim"),
        read_table(spark, tables, "condition_dim"),
    )


def period_rows(spark: SparkSession, tables: str, start: Bound = None, end: Bound = None) -> DataFrame:
    """Analysis rows in the closed period ``[start, end]``."""
    return ops.filter_period(analysis_rows(spark, tables), start, end)


def filter_period(spark: SparkSession, tables: str, start: Bound = None, end: Bound = None) -> DataFrame:
    """Analysis rows of a period, as every period analysis starts from."""
    return period_rows(spark, tables, start, end)


def distinct_conditions(spark: SparkSession, tables: str, start: Bound = None, end: Bound = None) -> DataFrame:
    """Number of distinct weather conditions in a period."""
    return ops.distinct_conditions(period_rows(spark, tables, start, end))


def approx_distinct_conditions(spark: SparkSession, tables: str, start: Bound = None, end: Bound = None, rsd: float = 0.01) -> DataFrame:
    """Estimated number of distinct conditions in a period (HyperLogLog++)."""
    return ops.approx_distinct_conditions(period_rows(spark, tables, start, end), rsd)


def modal_condition(spark: SparkSession, tables: str, start: Bound = None, end: Bound = None) -> DataFrame:
    """Most frequent condition per city in a period, ties kept."""
    return ops.modal_condition(period_rows(spark, tables, start, end))


def avg_temperature(spark: SparkSession, tables: str, start: Bound = None, end: Bound = None) -> DataFrame:
    """Average temperature per city in a period, two decimals."""
    return ops.average_temperature(period_rows(spark, tables, start, end))


def hottest_reading(spark: SparkSession, tables: str, start: Bound = None, end: Bound = None) -> DataFrame:
    """City and temperature of the hottest reading of a period."""
    return ops.hottest_reading(period_rows(spark, tables, start, end))


def widest_temperature_spread(spark: SparkSession, tables: str, start: Bound = None, end: Bound = None) -> DataFrame:
    """The city with the largest mean max-min gap in a period; none on a tie."""
    return ops.widest_temperature_spread(period_rows(spark, tables, start, end))


def windiest_reading(spark: SparkSession, tables: str, start: Bound = None, end: Bound = None) -> DataFrame:
    """City and wind speed of the windiest reading of a period."""
    return ops.windiest_reading(period_rows(spark, tables, start, end))


def city_metrics(spark: SparkSession, tables: str, start: Bound = None, end: Bound = None) -> DataFrame:
    """Average temperature, humidity and wind speed per city in a period."""
    return ops.city_metrics(period_rows(spark, tables, start, end))


def rainy_days(spark: SparkSession, tables: str, start: Bound = None, end: Bound = None) -> DataFrame:
    """Number of calendar days with rain per city in a period."""
    return ops.rainy_days(period_rows(spark, tables, start, end))


def max_wind_by_city(spark: SparkSession, tables: str, start: Bound = None, end: Bound = None) -> DataFrame:
    """Strongest wind per city in a period, strongest first."""
    return ops.max_wind_by_city(period_rows(spark, tables, start, end))


def day_night_temperature(spark: SparkSession, tables: str, start: Bound = None, end: Bound = None) -> DataFrame:
    """Average day and night temperature per city in a period."""
    return ops.day_night_temperature(period_rows(spark, tables, start, end))


def temperature_spikes(spark: SparkSession, tables: str, start: Bound = None, end: Bound = None, threshold: float = 40.0) -> DataFrame:
    """Readings of a period strictly above ``threshold`` °C."""
    return ops.temperature_spikes(period_rows(spark, tables, start, end), threshold)


def avg_cloud_cover(spark: SparkSession, tables: str, start: Bound = None, end: Bound = None) -> DataFrame:
    """Average cloud cover per city in a period, cloudiest first."""
    return ops.avg_cloud_cover(period_rows(spark, tables, start, end))


def condition_share(spark: SparkSession, tables: str) -> DataFrame:
    """Count and percentage of analysis rows per condition (pie chart)."""
    return dash.condition_share(analysis_rows(spark, tables))


def temperature_trend(spark: SparkSession, tables: str) -> DataFrame:
    """Mean temperature of all cities at each observation time (trend line)."""
    return dash.temperature_trend(analysis_rows(spark, tables))


def metric_matrix(spark: SparkSession, tables: str) -> DataFrame:
    """City means by metric in long form (heat map)."""
    return dash.metric_matrix(analysis_rows(spark, tables))


def metric_matrix_wide(spark: SparkSession, tables: str, cities: list[str] | None = None) -> DataFrame:
    """City means by metric, one column per requested city.

    Without a list, the cities asked for are the distinct requested names of
    the poll list that also name a city of the dimension, as the heat map
    shows the polled cities.
    """
    if cities is None:
        polled = read_table(spark, tables, "poll_locations").select(F.col("city").alias("city_name"))
        named = read_table(spark, tables, "city_dim").select("city_name")
        cities = sorted(r[0] for r in polled.join(named, "city_name", "left_semi").distinct().collect())
    return dash.metric_matrix_wide(analysis_rows(spark, tables), cities)


def temperature_box_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Exact box-plot summary of temperatures per city."""
    return dash.temperature_box_stats(analysis_rows(spark, tables))


def approx_temperature_quartiles(spark: SparkSession, tables: str, accuracy: int = 1000) -> DataFrame:
    """Sketch-based temperature quartiles per city."""
    return dash.approx_temperature_quartiles(analysis_rows(spark, tables), accuracy)


def current_conditions(spark: SparkSession, tables: str) -> DataFrame:
    """Conditions of the newest accepted reply of every city."""
    return current_from_payloads(read_table(spark, tables, "weather_payloads"))


def location_conditions(spark: SparkSession, tables: str) -> DataFrame:
    """Newest reply status and live conditions of every poll location."""
    return location_from_payloads(read_table(spark, tables, "poll_locations"), read_table(spark, tables, "weather_payloads"))


def denormalize_job(spark: SparkSession, tables: str) -> DataFrame:
    """Facts joined to their city and condition: the analysis rows."""
    return analysis_rows(spark, tables)
