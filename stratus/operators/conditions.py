"""Live conditions: the newest accepted reply per city and per poll location."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.functions.units import capitalize, kelvin_to_celsius
from stratus.sources.payloads import first_condition, parse_payloads, parse_reply, reject_reason

CURRENT_COLUMNS = ["city_id", "city", "temperature", "weather_condition", "description", "wind_speed", "humidity", "high", "low", "icon"]


def _live_fields(reply: Column) -> dict:
    main = reply.getField("main")
    cond = first_condition(reply)
    return {
        "city": reply.getField("name"),
        "temperature": kelvin_to_celsius(main.getField("temp")),
        "weather_condition": cond.getField("main"),
        "description": capitalize(cond.getField("description")),
        "wind_speed": reply.getField("wind").getField("speed"),
        "humidity": main.getField("humidity"),
        "high": kelvin_to_celsius(main.getField("temp_max")),
        "low": kelvin_to_celsius(main.getField("temp_min")),
        "icon": cond.getField("icon"),
    }


def current_conditions_from_parsed(parsed: DataFrame) -> DataFrame:
    """Per city id, the accepted reply with the greatest ``dt`` (ties to the
    greatest ``ingest_seq``), as the dashboard's current-weather card.

    The card's fields are computed map-side and the newest reply is chosen
    with ``max_by`` in an aggregate that keeps one candidate per city in each
    task before the shuffle, so a city polled every hour under several
    spellings is no hot spot and only narrow candidates move.  Copies of a
    reply cannot change the newest one, so they need no removal.
    """
    ok = parsed.filter(F.col("accepted") & F.col("reply.id").isNotNull())
    fields = _live_fields(F.col("reply"))
    cards = ok.select(
        F.col("reply.id").alias("city_id"),
        F.struct(*[fields[c].alias(c) for c in CURRENT_COLUMNS[1:]]).alias("card"),
        F.struct(F.col("reply.dt").alias("dt"), F.col("ingest_seq")).alias("newness"),
    )
    newest = cards.groupBy("city_id").agg(F.max_by("card", "newness").alias("card"))
    return newest.select("city_id", *[F.col("card").getField(c).alias(c) for c in CURRENT_COLUMNS[1:]])


def current_conditions(payloads: DataFrame) -> DataFrame:
    """Current conditions per city from landed replies."""
    return current_conditions_from_parsed(parse_payloads(payloads))


def location_conditions(locations: DataFrame, payloads: DataFrame) -> DataFrame:
    """For every poll location, the status of its newest reply (greatest
    ``fetched_at``, ties to the greatest ``ingest_seq``) and, when that reply
    was accepted, its live conditions.

    Only the newest reply of each location is parsed: the choice happens on
    the raw rows with ``max_by``, before any JSON work.
    """
    newest = payloads.groupBy("location_ord").agg(
        F.max_by(F.struct("status", "body"), F.struct("fetched_at", "ingest_seq")).alias("r")
    )
    parsed = newest.select(
        "location_ord",
        F.col("r.status").alias("status"),
        F.col("r.body").alias("body"),
    ).withColumn("reply", parse_reply(F.col("body")))
    accepted = reject_reason(F.col("status"), F.col("body"), F.col("reply")).isNull()
    fields = _live_fields(F.col("reply"))
    replies = parsed.select(
        "location_ord",
        "status",
        accepted.alias("accepted"),
        *[F.when(accepted, fields[c]).alias(c) for c in ["temperature", "high", "low", "weather_condition", "icon", "wind_speed", "humidity"]],
    )
    joined = locations.select("location_ord", "city").join(replies, "location_ord", "left")
    return joined.select(
        "location_ord",
        "city",
        "status",
        F.coalesce(F.col("accepted"), F.lit(False)).alias("accepted"),
        "temperature",
        "high",
        "low",
        "weather_condition",
        "icon",
        "wind_speed",
        "humidity",
    )
