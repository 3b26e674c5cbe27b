"""Declared schemas of every table and of the reply JSON.  Nothing is inferred."""

from __future__ import annotations

from pyspark.sql import types as T

CORRUPT_COLUMN = "_corrupt_record"


# Body of one current-weather reply, as the service sends it.
REPLY_SCHEMA = T.StructType(
    [
        T.StructField("coord", T.StructType([T.StructField("lon", T.DoubleType()), T.StructField("lat", T.DoubleType())])),
        T.StructField(
            "weather",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("id", T.LongType()),
                        T.StructField("main", T.StringType()),
                        T.StructField("description", T.StringType()),
                        T.StructField("icon", T.StringType()),
                    ]
                )
            ),
        ),
        T.StructField("base", T.StringType()),
        T.StructField(
            "main",
            T.StructType(
                [
                    T.StructField("temp", T.DoubleType()),
                    T.StructField("feels_like", T.DoubleType()),
                    T.StructField("temp_min", T.DoubleType()),
                    T.StructField("temp_max", T.DoubleType()),
                    T.StructField("pressure", T.IntegerType()),
                    T.StructField("humidity", T.IntegerType()),
                    T.StructField("sea_level", T.IntegerType()),
                    T.StructField("grnd_level", T.IntegerType()),
                ]
            ),
        ),
        T.StructField("visibility", T.IntegerType()),
        T.StructField(
            "wind",
            T.StructType(
                [
                    T.StructField("speed", T.DoubleType()),
                    T.StructField("deg", T.IntegerType()),
                    T.StructField("gust", T.DoubleType()),
                ]
            ),
        ),
        T.StructField("rain", T.StructType([T.StructField("1h", T.DoubleType())])),
        T.StructField("clouds", T.StructType([T.StructField("all", T.DoubleType())])),
        T.StructField("dt", T.LongType()),
        T.StructField(
            "sys",
            T.StructType(
                [
                    T.StructField("type", T.IntegerType()),
                    T.StructField("id", T.LongType()),
                    T.StructField("country", T.StringType()),
                    T.StructField("sunrise", T.LongType()),
                    T.StructField("sunset", T.LongType()),
                ]
            ),
        ),
        T.StructField("timezone", T.IntegerType()),
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("cod", T.IntegerType()),
    ]
)

# The same, with a column that receives the text of a body that does not fit it.
REPLY_LIST_SCHEMA = T.StructType([T.StructField("replies", T.ArrayType(REPLY_SCHEMA)), T.StructField(CORRUPT_COLUMN, T.StringType())])

PAYLOADS = T.StructType(
    [
        T.StructField("ingest_seq", T.LongType()),
        T.StructField("location_ord", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

POLL_LOCATIONS = T.StructType(
    [
        T.StructField("location_ord", T.LongType()),
        T.StructField("city", T.StringType()),
        T.StructField("country_code", T.StringType()),
    ]
)

CITY_DIM = T.StructType(
    [
        T.StructField("city_id", T.LongType()),
        T.StructField("city_name", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
    ]
)

CONDITION_DIM = T.StructType(
    [
        T.StructField("weather_id", T.LongType()),
        T.StructField("weather_condition", T.StringType()),
        T.StructField("weather_description", T.StringType()),
    ]
)

# Thirteen fact columns, Celsius, zoneless wall-clock time.
OBSERVATION_FACTS = T.StructType(
    [
        T.StructField("observation_id", T.LongType()),
        T.StructField("city_id", T.LongType()),
        T.StructField("weather_id", T.LongType()),
        T.StructField("temperature", T.DoubleType()),
        T.StructField("temp_feels_like", T.DoubleType()),
        T.StructField("temp_min", T.DoubleType()),
        T.StructField("temp_max", T.DoubleType()),
        T.StructField("humidity", T.IntegerType()),
        T.StructField("wind_speed", T.DoubleType()),
        T.StructField("wind_deg", T.IntegerType()),
        T.StructField("rain", T.DoubleType()),
        T.StructField("clouds", T.DoubleType()),
        T.StructField("observation_time", T.TimestampNTZType()),
    ]
)

# Raw landing layer: ingest_seq and the 32 flat reply fields, Kelvin, epoch seconds.
RAW_READINGS = T.StructType(
    [
        T.StructField("ingest_seq", T.LongType()),
        T.StructField("city_id", T.LongType()),
        T.StructField("city_name", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("weather_id", T.LongType()),
        T.StructField("weather_main", T.StringType()),
        T.StructField("weather_description", T.StringType()),
        T.StructField("weather_icon", T.StringType()),
        T.StructField("base", T.StringType()),
        T.StructField("temperature", T.DoubleType()),
        T.StructField("temp_feels_like", T.DoubleType()),
        T.StructField("temp_min", T.DoubleType()),
        T.StructField("temp_max", T.DoubleType()),
        T.StructField("pressure", T.IntegerType()),
        T.StructField("humidity", T.IntegerType()),
        T.StructField("sea_level", T.IntegerType()),
        T.StructField("grnd_level", T.IntegerType()),
        T.StructField("visibility", T.IntegerType()),
        T.StructField("wind_speed", T.DoubleType()),
        T.StructField("wind_deg", T.IntegerType()),
        T.StructField("wind_gust", T.DoubleType()),
        T.StructField("rain", T.DoubleType()),
        T.StructField("clouds", T.DoubleType()),
        T.StructField("observation_time", T.LongType()),
        T.StructField("sys_type", T.IntegerType()),
        T.StructField("id", T.LongType()),
        T.StructField("sunrise", T.LongType()),
        T.StructField("sunset", T.LongType()),
        T.StructField("timezone", T.IntegerType()),
        T.StructField("observation_id", T.LongType()),
        T.StructField("observation_cod", T.IntegerType()),
    ]
)

# The 19 columns of the wide analysis table, in their order.
ANALYSIS = T.StructType(
    [
        T.StructField("observation_id", T.LongType()),
        T.StructField("observation_time", T.TimestampNTZType()),
        T.StructField("city_id", T.LongType()),
        T.StructField("city_name", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("weather_id", T.LongType()),
        T.StructField("weather_condition", T.StringType()),
        T.StructField("weather_description", T.StringType()),
        T.StructField("temperature", T.DoubleType()),
        T.StructField("temp_feels_like", T.DoubleType()),
        T.StructField("temp_min", T.DoubleType()),
        T.StructField("temp_max", T.DoubleType()),
        T.StructField("humidity", T.IntegerType()),
        T.StructField("wind_speed", T.DoubleType()),
        T.StructField("wind_deg", T.IntegerType()),
        T.StructField("rain", T.DoubleType()),
        T.StructField("clouds", T.DoubleType()),
    ]
)

ANALYSIS_COLUMNS = [f.name for f in ANALYSIS.fields]
FACT_COLUMNS = [f.name for f in OBSERVATION_FACTS.fields]
RAW_COLUMNS = [f.name for f in RAW_READINGS.fields]

TABLE_SCHEMAS = {
    "weather_payloads": PAYLOADS,
    "poll_locations": POLL_LOCATIONS,
    "city_dim": CITY_DIM,
    "condition_dim": CONDITION_DIM,
    "observation_facts": OBSERVATION_FACTS,
    "raw_readings": RAW_READINGS,
}
