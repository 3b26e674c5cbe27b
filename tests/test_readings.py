"""Unit conversion, time handling and rounding."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from stratus.functions.numeric import half_even_div, mean_2dp, pct_1dp
from stratus.functions.units import capitalize, day_or_night, epoch_to_wall_clock, kelvin_to_celsius
from stratus.operators.readings import normalize_readings
from stratus.sources.schemas import RAW_READINGS


def test_epoch_to_wall_clock_in_utc_and_in_a_zone(spark):
    df = spark.createDataFrame([(1729520151,)], "t bigint")
    row = df.select(
        epoch_to_wall_clock(F.col("t")).cast("string").alias("utc"),
        epoch_to_wall_clock(F.col("t"), "Europe/Rome").cast("string").alias("rome"),
    ).first()
    assert (row.utc, row.rome) == ("2024-10-21 14:15:51", "2024-10-21 16:15:51")


def test_wall_clock_does_not_depend_on_session_zone(spark):
    df = spark.createDataFrame([(1729520151,)], "t bigint")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        seen = set()
        for tz in ("UTC", "Asia/Tokyo", "America/Los_Angeles"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            seen.add(df.select(epoch_to_wall_clock(F.col("t")).cast("string")).first()[0])
        assert seen == {"2024-10-21 14:15:51"}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_kelvin_to_celsius(spark):
    df = spark.createDataFrame([(293.15,), (273.15,), (273.145,), (0.0,), (None,), (float("nan"),), (275.125,)], "k double")
    got = [r[0] for r in df.select(kelvin_to_celsius(F.col("k"))).collect()]
    assert got[:2] == [20.0, 0.0]
    assert math.copysign(1.0, got[1]) == 1.0
    assert got[2] == 0.0 and math.copysign(1.0, got[2]) == 1.0
    assert got[3:6] == [None, None, None]
    assert got[6] == 1.98


def test_half_even_division(spark):
    df = spark.createDataFrame([(5, 2), (7, 2), (-5, 2), (-7, 2), (1, 3), (2, 3)], "n bigint, d bigint")
    assert [r[0] for r in df.select(half_even_div(F.col("n"), F.col("d"))).collect()] == [2, 4, -2, -4, 0, 1]


def test_mean_rounds_exact_halves_to_even(spark):
    df = spark.createDataFrame([("a", 0.54), ("a", 0.55), ("b", 0.57), ("b", 0.58), ("c", float("nan")), ("c", None)], "g string, x double")
    got = {r.g: r.m for r in df.groupBy("g").agg(mean_2dp("x").alias("m")).collect()}
    assert got == {"a": 0.54, "b": 0.58, "c": None}


def test_percentage_one_decimal(spark):
    df = spark.createDataFrame([(1, 3), (2, 3), (1, 8)], "c bigint, t bigint")
    assert [r[0] for r in df.select(pct_1dp(F.col("c"), F.col("t"))).collect()] == [33.3, 66.7, 12.5]


def test_day_night_and_capitalize(spark):
    df = spark.createDataFrame(
        [("2024-01-01 05:59:59",), ("2024-01-01 06:00:00",), ("2024-01-01 18:59:59",), ("2024-01-01 19:00:00",)], "t string"
    )
    got = [r[0] for r in df.select(day_or_night(F.col("t").cast("timestamp_ntz"))).collect()]
    assert got == ["Night", "Day", "Day", "Night"]
    words = spark.createDataFrame([("broken CLOUDS",), ("",), (None,)], "s string")
    assert [r[0] for r in words.select(capitalize(F.col("s"))).collect()] == ["Broken clouds", "", None]


def test_normalize_readings(spark):
    base = {f.name: None for f in RAW_READINGS.fields}
    a = dict(base, ingest_seq=5, city_id=1, weather_main="Rain", temperature=0.0, temp_min=273.15, temp_max=300.0,
             temp_feels_like=280.0, observation_time=0, wind_speed=float("nan"), rain=0.0, clouds=0.0)
    b = dict(a, ingest_seq=6, observation_time=1729520151)
    rows = [tuple(r[f.name] for f in RAW_READINGS.fields) for r in (a, a, b)]
    df = spark.createDataFrame(rows, RAW_READINGS)
    out = {r.observation_id: r for r in normalize_readings(df).collect()}
    assert set(out) == {5, 6}
    r = out[5]
    assert (r.temperature, r.temp_min, r.temp_max, r.temp_feels_like) == (None, 0.0, 26.85, 6.85)
    assert r.wind_speed is None and r.weather_condition == "Rain"
    assert str(r.observation_time) == "1970-01-01 00:00:00"
    rome = normalize_readings(df, "Europe/Rome").filter("observation_id = 6").first()
    assert str(rome.observation_time) == "2024-10-21 16:15:51"


def test_coerce_observation_time_from_text_and_zoned(spark):
    from stratus.operators.readings import coerce_observation_time

    text = spark.createDataFrame([("2024-10-21 14:15:51",), ("not a time",), (None,)], "observation_time string")
    got = [str(r[0]) if r[0] else None for r in coerce_observation_time(text).collect()]
    assert got == ["2024-10-21 14:15:51", None, None]
    zoned = spark.createDataFrame([(1729520151,)], "t bigint").select(F.timestamp_seconds("t").alias("observation_time"))
    assert str(coerce_observation_time(zoned).first()[0]) == "2024-10-21 14:15:51"
    assert coerce_observation_time(zoned).schema[0].dataType.simpleString() == "timestamp_ntz"


def test_icon_url(spark):
    from stratus.functions.units import icon_url

    df = spark.createDataFrame([("04d",), (None,)], "icon string")
    # The host below is made up for the test.
    got = [r[0] for r in df.select(icon_url(F.col("icon"), "https://icons.invalid/img/%s@2x.png")).collect()]
    assert got == ["https://icons.invalid/img/04d@2x.png", None]
