"""Landed HTTP replies: validation, parsing and flattening to raw rows.

Every body is parsed once with ``from_json`` against the declared reply
schema.  A body whose values do not fit the schema (text where a number is
due, truncated JSON, HTML, two objects) gives null,
so a bad reply is rejected on its own and never affects another row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.sources.schemas import CORRUPT_COLUMN, RAW_COLUMNS, REPLY_LIST_SCHEMA
from stratus.functions.units import epoch_to_utc_date

JSON_WHITESPACE = " \t\r\n"

# Reasons a landed reply is quarantined, in the order the checks run.
REASON_STATUS = "http status not 200"
REASON_EMPTY = "empty body"
REASON_CORRUPT = "corrupt or mistyped json"
REASON_NO_MAIN = "missing main"
REASON_NO_WIND = "missing wind"
REASON_NO_DT = "missing dt"


def parse_reply(body: Column) -> Column:
    """The reply body parsed against the declared schema; null unless it is exactly one object that fits.

    The body is parsed as the only element of a list, so that text after the
    first object doesn't go unnoticed.
    """
    options = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT_COLUMN, "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    listed = F.from_json(F.concat(F.lit('{"replies":['), body, F.lit("]}")), REPLY_LIST_SCHEMA, options)
    # Bound as a lambda variable, the parsed list is made once.
    one = F.transform(F.array(listed), lambda x: F.when(x[CORRUPT_COLUMN].isNull() & (F.size(x["replies"]) == 1), F.get(x["replies"], F.lit(0))))
    return F.get(one, F.lit(0))


def reject_reason(status: Column, body: Column, reply: Column) -> Column:
    """Null for an acceptable reply, else the first failed check."""
    text = F.btrim(body, F.lit(JSON_WHITESPACE))
    one_object = text.startswith("{") & text.endswith("}")
    return (
        F.when(status.isNull() | (status != 200), F.lit(REASON_STATUS))
        .when(body.isNull() | (text == ""), F.lit(REASON_EMPTY))
        .when(~one_object | reply.isNull(), F.lit(REASON_CORRUPT))
        .when(reply.getField("main").isNull(), F.lit(REASON_NO_MAIN))
        .when(reply.getField("wind").isNull(), F.lit(REASON_NO_WIND))
        .when(reply.getField("dt").isNull(), F.lit(REASON_NO_DT))
    )


def parse_payloads(payloads: DataFrame) -> DataFrame:
    """Every landed row with its parsed ``reply``, ``reject_reason`` and
    ``accepted``; copies are still present.

    Parsing is map-side.  :func:`validate_payloads` drops copies first;
    callers whose result cannot change with copies (a newest reply per key)
    parse directly and skip that shuffle.
    """
    # The parsed reply is produced by a one-row generator so that it is a new
    # column of its own: filters on it then stay above the parse instead of
    # being rewritten into further from_json calls, and each body is parsed once.
    parsed = payloads.select("*", F.explode(F.array(parse_reply(F.col("body")))).alias("reply"))
    reason = reject_reason(F.col("status"), F.col("body"), F.col("reply"))
    return parsed.withColumn("reject_reason", reason).withColumn("accepted", F.col("reject_reason").isNull())


def one_per_reply(rows: DataFrame) -> DataFrame:
    """One row per ``ingest_seq``: copies of a landed reply share it and are
    identical, so any one is kept.  The aggregate partially deduplicates
    before its shuffle and has no hot key."""
    return rows.dropDuplicates(["ingest_seq"])


def validate_payloads(payloads: DataFrame) -> DataFrame:
    """One row per distinct ``ingest_seq`` with the parsed ``reply``,
    ``accepted`` and ``reject_reason``.

    Copies are dropped on the five landed columns before parsing: measured
    against parsing first and deduplicating the wide parsed rows, this is
    two to three times cheaper, because the aggregate that removes copies
    then carries four values per key instead of thirty.
    """
    return parse_payloads(one_per_reply(payloads))


def accepted_replies(payloads: DataFrame) -> DataFrame:
    """Validated rows that passed every check, one per reply."""
    return validate_payloads(payloads).filter(F.col("accepted"))


def rejected_replies(payloads: DataFrame) -> DataFrame:
    """Quarantine rows: ``ingest_seq, status, body, reject_reason``, one per reply."""
    return validate_payloads(payloads).filter(~F.col("accepted")).select("ingest_seq", "status", "body", "reject_reason")


def validation_report(payloads: DataFrame) -> DataFrame:
    """``ingest_seq, status, accepted, reject_reason`` for every distinct reply."""
    return validate_payloads(payloads).select("ingest_seq", "status", "accepted", "reject_reason")


def first_condition(reply: Column) -> Column:
    """First element of the reply's ``weather`` array; null when absent or empty."""
    return F.try_element_at(reply.getField("weather"), F.lit(1))


def flat_fields(reply: Column) -> list[Column]:
    """The 32 flat reply fields, Kelvin and epoch seconds, with the landing
    layer's defaults: 0 for absent temperatures, gust, rain, clouds and time."""
    main = reply.getField("main")
    wind = reply.getField("wind")
    sys = reply.getField("sys")
    coord = reply.getField("coord")
    cond = first_condition(reply)
    zero = F.lit(0.0)
    return [
        reply.getField("id").alias("city_id"),
        reply.getField("name").alias("city_name"),
        sys.getField("country").alias("country"),
        coord.getField("lat").alias("latitude"),
        coord.getField("lon").alias("longitude"),
        cond.getField("id").alias("weather_id"),
        cond.getField("main").alias("weather_main"),
        cond.getField("description").alias("weather_description"),
        cond.getField("icon").alias("weather_icon"),
        reply.getField("base").alias("base"),
        F.coalesce(main.getField("temp"), zero).alias("temperature"),
        F.coalesce(main.getField("feels_like"), zero).alias("temp_feels_like"),
        F.coalesce(main.getField("temp_min"), zero).alias("temp_min"),
        F.coalesce(main.getField("temp_max"), zero).alias("temp_max"),
        main.getField("pressure").alias("pressure"),
        main.getField("humidity").alias("humidity"),
        main.getField("sea_level").alias("sea_level"),
        main.getField("grnd_level").alias("grnd_level"),
        reply.getField("visibility").alias("visibility"),
        wind.getField("speed").alias("wind_speed"),
        wind.getField("deg").alias("wind_deg"),
        F.coalesce(wind.getField("gust"), zero).alias("wind_gust"),
        F.coalesce(reply.getField("rain").getField("1h"), zero).alias("rain"),
        F.coalesce(reply.getField("clouds").getField("all"), zero).alias("clouds"),
        F.coalesce(reply.getField("dt"), F.lit(0).cast("bigint")).alias("observation_time"),
        sys.getField("type").alias("sys_type"),
        sys.getField("id").alias("id"),
        sys.getField("sunrise").alias("sunrise"),
        sys.getField("sunset").alias("sunset"),
        reply.getField("timezone").alias("timezone"),
        reply.getField("id").alias("observation_id"),
        reply.getField("cod").alias("observation_cod"),
    ]


def flatten_accepted(parsed: DataFrame) -> DataFrame:
    """Accepted parsed rows as raw landing rows: ``ingest_seq`` + 32 fields."""
    return parsed.filter(F.col("accepted")).select(F.col("ingest_seq"), *flat_fields(F.col("reply")))


def flatten_payloads(payloads: DataFrame) -> DataFrame:
    """Each accepted reply as one flat raw row of 33 columns, values unrounded."""
    return flatten_accepted(validate_payloads(payloads)).select(*RAW_COLUMNS)


def with_obs_date(raw: DataFrame) -> DataFrame:
    """Raw rows with ``obs_date``, the UTC date of their epoch-second time."""
    return raw.withColumn("obs_date", epoch_to_utc_date(F.col("observation_time")))
