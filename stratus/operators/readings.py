"""Raw landed rows to clean readings and to observation facts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.functions.numeric import not_nan
from stratus.functions.units import EPOCH_NTZ, epoch_to_wall_clock, kelvin_to_celsius
from stratus.sources.schemas import ANALYSIS_COLUMNS, FACT_COLUMNS

TEMPERATURES = ["temperature", "temp_feels_like", "temp_min", "temp_max"]


def _clean_columns(tz: str) -> dict:
    return {
        "observation_id": F.col("ingest_seq"),
        "observation_time": epoch_to_wall_clock(F.col("observation_time"), tz),
        "city_id": F.col("city_id"),
        "city_name": F.col("city_name"),
        "country": F.col("country"),
        "latitude": not_nan("latitude"),
        "longitude": not_nan("longitude"),
        "weather_id": F.col("weather_id"),
        "weather_condition": F.col("weather_main"),
        "weather_description": F.col("weather_description"),
        **{t: kelvin_to_celsius(F.col(t)) for t in TEMPERATURES},
        "humidity": F.col("humidity"),
        "wind_speed": not_nan("wind_speed"),
        "wind_deg": F.col("wind_deg"),
        "rain": not_nan("rain"),
        "clouds": not_nan("clouds"),
    }


def normalize_readings(raw: DataFrame, tz: str = "UTC") -> DataFrame:
    """Raw rows (Kelvin, epoch seconds) to the 19 clean columns.

    One row per distinct ``ingest_seq``, which becomes the unique
    ``observation_id``.  Temperatures are Celsius at two decimals, a stored
    0 K giving null; the time is the wall clock in ``tz``; NaN becomes null.
    """
    cols = _clean_columns(tz)
    return raw.dropDuplicates(["ingest_seq"]).select(*[cols[c].alias(c) for c in ANALYSIS_COLUMNS])


def facts_from_raw(raw: DataFrame, deduplicate: bool = True) -> DataFrame:
    """Raw rows projected to the thirteen fact columns, UTC wall-clock time."""
    cols = _clean_columns("UTC")
    rows = raw.dropDuplicates(["ingest_seq"]) if deduplicate else raw
    return rows.select(*[cols[c].alias(c) for c in FACT_COLUMNS])


def with_fact_date(facts: DataFrame) -> DataFrame:
    """Facts with ``obs_date``, the date of their wall-clock time."""
    return facts.withColumn("obs_date", F.to_date(F.col("observation_time")))


def coerce_observation_time(rows: DataFrame, column: str = "observation_time") -> DataFrame:
    """Rows whose time column is a zoneless timestamp, whatever it was read as.

    Text such as a CSV extract's ``yyyy-MM-dd HH:mm:ss`` is parsed, unparseable
    text giving null; a zoned timestamp becomes its UTC wall-clock time.  The
    result never depends on the session time zone.
    """
    dtype = rows.schema[column].dataType.simpleString()
    c = F.col(column)
    if dtype == "timestamp_ntz":
        return rows
    if dtype == "timestamp":
        return rows.withColumn(column, F.timestamp_add("MICROSECOND", F.unix_micros(c), F.lit(EPOCH_NTZ).cast("timestamp_ntz")))
    return rows.withColumn(column, c.cast("string").try_cast("timestamp_ntz"))
