"""One summary row per city and day, kept current as replies are loaded.

Reports over years read a row a day instead of every reading. A load changes only
the dates it has facts for: their rows are summed again from the facts of those
dates, late readings included, so a load repeated changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.functions.numeric import SUMS, exact_sums, not_nan, sum_2dp_of
from stratus.functions.units import EPOCH_NTZ
from stratus.plans.ingest import appended_facts, load_batch, new_batch_id
from stratus.plans.store import WeatherStore, month_number
from stratus.session import run_folder
from stratus.sources.tables import read_table

NAME = "daily_summary"
MISSING_TEMPERATURE = -273.15  # what the service stores for a missing one


def summarise_days(facts: DataFrame) -> DataFrame:
    """``city_id, day`` with counts, exact sums at two decimals and extremes of the measures, and whether it rained.

    Facts without a city or at the default for a missing time are left out. Null,
    NaN and the default for a missing temperature are no values.
    """
    temperature = F.when(not_nan("temperature") != MISSING_TEMPERATURE, not_nan("temperature"))
    measures = {"temperature": temperature, "humidity": F.col("humidity"), "wind_speed": not_nan("wind_speed"), "clouds": not_nan("clouds")}
    extremes = {"temperature": ["min", "max"], "wind_speed": ["max"]}
    dated = facts.filter(F.col("city_id").isNotNull() & (F.col("observation_time") != F.lit(EPOCH_NTZ).cast("timestamp_ntz")))

    def sums(name: str, value: Column) -> list[Column]:
        return [part.alias(f"{name}_{part_name}") for part_name, part in zip(SUMS, exact_sums(value), strict=True)]

    days = dated.groupBy("city_id", F.to_date("observation_time").alias("day")).agg(
        F.count("*").alias("n_readings"),
        *(column for name, value in measures.items() for column in sums(name, value)),
        F.min(temperature).alias("temperature_min"),
        F.max(temperature).alias("temperature_max"),
        F.max(measures["wind_speed"]).alias("wind_speed_max"),
        F.coalesce(F.bool_or(not_nan("rain") > 0), F.lit(False)).alias("rainy"),
    )
    columns = []
    for name in measures:
        total = sum_2dp_of(*(F.col(f"{name}_{part}") for part in SUMS)).alias(f"{name}_sum")
        columns += [total, F.coalesce(f"{name}_n", F.lit(0)).alias(f"{name}_count"), *(f"{name}_{end}" for end in extremes.get(name, []))]
    return days.select("city_id", "day", "n_readings", *columns, "rainy")


def _write(store: WeatherStore, days: DataFrame) -> None:
    """Replace the rows of the dates in ``days``; other dates' files stay as they are."""
    spread = days.hint("rebalance", "day").sortWithinPartitions("day", "city_id")
    spread.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(store.path(NAME))


def refresh_days(store: WeatherStore, batch_id: int) -> None:
    """Sum the dates anew that a loaded batch has facts for."""
    loaded = appended_facts(store, batch_id).select(F.to_date("observation_time").alias("changed")).distinct()
    months = [r[0] for r in loaded.select(month_number(F.col("changed"))).distinct().collect()]  # a row a month
    facts = store.facts(months)
    _write(store, summarise_days(facts.join(loaded, F.to_date("observation_time") == F.col("changed"), "left_semi")))


def daily_summary(store: WeatherStore) -> DataFrame:
    """The stored summary."""
    schema = summarise_days(store.facts()).schema
    if not any(child.startswith("day=") for child in store.files.children(store.path(NAME))):
        return store.spark.createDataFrame([], schema)
    return store.spark.read.schema(schema).parquet(store.path(NAME)).select(*schema.fieldNames())


def refresh_daily_summary(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """Load the landed replies of ``tables`` and bring the daily summary up to date; returns it.

    A new store first gets the summary of the whole stored history.
    """
    store = WeatherStore(spark, root or run_folder(spark, NAME), base=tables)
    if not store.files.exists(store.path(NAME)):
        _write(store, summarise_days(store.facts()))
    batch_id = new_batch_id()
    load_batch(store, read_table(spark, tables, "weather_payloads"), batch_id, rebuild_analysis=False)
    refresh_days(store, batch_id)
    return daily_summary(store)
