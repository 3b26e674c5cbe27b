"""Repairing the warehouse: rebuilding it from the raw layer, and storing every reading once.

Both jobs write whole tables as new snapshot versions, so readers see the old or
the new table, and a rerun gives the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.functions.units import EPOCH_NTZ, epoch_to_wall_clock
from stratus.operators.model import denormalize
from stratus.operators.readings import facts_from_raw
from stratus.plans.store import WeatherStore
from stratus.session import run_folder
from stratus.sources.schemas import ANALYSIS_COLUMNS, FACT_COLUMNS, OBSERVATION_FACTS
from stratus.sources.tables import read_table

SWAPPED_UNTIL = "2024-11-15 00:00:00"  # rows observed earlier were landed with their coordinates exchanged


def cities_from_raw(raw: DataFrame, swapped_until: str = SWAPPED_UNTIL) -> DataFrame:
    """The city dimension that the raw rows alone give.

    Names come from a city's newest landed row, coordinates from the newest one
    with an observation time, as only that tells whether they were exchanged.
    """
    swapped = epoch_to_wall_clock(F.col("observation_time")) < F.lit(swapped_until).cast("timestamp_ntz")
    place = F.struct(
        F.when(swapped, F.col("longitude")).otherwise(F.col("latitude")).alias("latitude"),
        F.when(swapped, F.col("latitude")).otherwise(F.col("longitude")).alias("longitude"),
    )
    newest = raw.filter(F.col("city_id").isNotNull()).groupBy("city_id").agg(
        F.max_by(F.struct("city_name", "country"), "ingest_seq").alias("name"),
        F.max_by(place, F.when(F.col("observation_time") != 0, F.col("ingest_seq"))).alias("place"),
    )
    return newest.select("city_id", "name.city_name", "name.country", "place.latitude", "place.longitude")


def conditions_from_raw(raw: DataFrame) -> DataFrame:
    """The condition dimension that the raw rows alone give: the newest landed row of each code."""
    newest = raw.filter(F.col("weather_id").isNotNull()).groupBy("weather_id").agg(
        F.max_by(F.struct(F.col("weather_main").alias("weather_condition"), "weather_description"), "ingest_seq").alias("row")
    )
    return newest.select("weather_id", "row.*")


def rebuild_from_raw(spark: SparkSession, tables: str, root: str | None = None, swapped_until: str = SWAPPED_UNTIL) -> DataFrame:
    """Rebuild dimensions, facts and analysis table from ``raw_readings`` alone, as after a faulty load.

    Writes them as the next snapshot version of the store at ``root``, facts
    without a city or condition included, and returns the analysis rows.
    """
    store = WeatherStore(spark, root or run_folder(spark, "rebuild_from_raw"))
    version = store.claim_version()
    raw = read_table(spark, tables, "raw_readings")
    no_seq = F.lit(None).cast("bigint").alias("source_seq")
    store.write_version(cities_from_raw(raw, swapped_until).select("*", no_seq), "city_dim", version)
    store.write_version(conditions_from_raw(raw).select("*", no_seq), "condition_dim", version)
    store.write_version(facts_from_raw(raw), "whole_facts", version)
    facts = store.read_version("whole_facts", version, OBSERVATION_FACTS)
    store.write_analysis(denormalize(facts, store.cities(), store.conditions()), version, (version, version))
    return store.analysis().select(*ANALYSIS_COLUMNS)


def distinct_readings(facts: DataFrame) -> DataFrame:
    """One row per reading: facts that agree in all but ``observation_id`` keep the lowest one.

    Nulls agree with each other, and so do NaNs. Copies collapse in each task
    before the shuffle.
    """
    values = [c for c in FACT_COLUMNS if c != "observation_id"]
    return facts.groupBy(*values).agg(F.min("observation_id").alias("observation_id")).select(*FACT_COLUMNS)


def deduplicate_facts(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """Write the fact table with every reading stored once as a new version, and return it."""
    store = WeatherStore(spark, root or run_folder(spark, "deduplicate_facts"))
    version = store.claim_version()
    store.write_version(distinct_readings(read_table(spark, tables, "observation_facts")), "whole_facts", version)
    return store.read_version("whole_facts", version, OBSERVATION_FACTS)


def warehouse_quality(spark: SparkSession, tables: str) -> DataFrame:
    """``city_id, defect, n_rows``: stored facts that the analyses lose or misread, by cause.

    Counted are rows whose city or condition is unknown, whose city has no name,
    that hold a default for a missing temperature or time, and repeats of an
    ``observation_id``. A row counts under each of its defects.
    """
    facts = read_table(spark, tables, "observation_facts")
    cities = read_table(spark, tables, "city_dim").select("city_id", F.lit(True).alias("city_known"), "city_name")
    conditions = read_table(spark, tables, "condition_dim").select("weather_id", F.lit(True).alias("condition_known"))
    stored = facts.groupBy("observation_id", "city_id", "weather_id", "temperature", "observation_time").agg(F.count(F.lit(1)).alias("copies"))
    rows = stored.join(cities, "city_id", "left").join(conditions, "weather_id", "left")
    defects = {
        "unknown_city": F.col("city_known").isNull(),
        "unknown_condition": F.col("condition_known").isNull(),
        "unnamed_city": F.col("city_known") & F.col("city_name").isNull(),
        "default_temperature": F.col("temperature") == -273.15,
        "default_time": F.col("observation_time") == F.lit(EPOCH_NTZ).cast("timestamp_ntz"),
    }
    counts = [F.sum(F.when(found, F.col("copies")).otherwise(0)).alias(name) for name, found in defects.items()]
    per_city = rows.groupBy("city_id").agg(*counts, F.sum(F.col("copies") - 1).alias("repeated_row"))
    return per_city.unpivot("city_id", [*defects, "repeated_row"], "defect", "n_rows").filter("n_rows > 0")
