"""Audits of the ingest: why replies were quarantined, and how city names changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.functions.units import epoch_to_wall_clock
from stratus.sources.payloads import parse_payloads, validate_payloads
from stratus.sources.tables import read_table


def quarantine_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Rejected replies per UTC fetch date and reason:
    ``fetch_date, reject_reason, n_replies``, copies counted once.

    A rise in one reason (rate limits, server errors, corrupt bodies) on one
    day is the first sign of a poller or provider problem.
    """
    rejected = validate_payloads(read_table(spark, tables, "weather_payloads")).filter(~F.col("accepted"))
    day = F.date_from_unix_date(F.floor(F.unix_seconds(F.col("fetched_at")) / 86400).cast("int"))
    return (
        rejected.groupBy(day.alias("fetch_date"), "reject_reason")
        .agg(F.count(F.lit(1)).alias("n_replies"))
        .orderBy("fetch_date", "reject_reason")
    )


def city_name_history(spark: SparkSession, tables: str) -> DataFrame:
    """Every (city_id, city_name) pair of the raw landing layer with its first
    and last observation time (UTC wall clock) and number of readings.

    Shows renames (one id, several names over time) and namesakes (one name,
    several ids); copies of a landed row count once.
    """
    raw = read_table(spark, tables, "raw_readings").dropDuplicates(["ingest_seq"]).filter(F.col("city_id").isNotNull())
    t = epoch_to_wall_clock(F.col("observation_time"))
    return raw.groupBy("city_id", "city_name").agg(
        F.min(t).alias("first_seen"), F.max(t).alias("last_seen"), F.count(F.lit(1)).alias("n_readings")
    )


def stale_locations(spark: SparkSession, tables: str, max_age_hours: float = 6.0) -> DataFrame:
    """Poll locations without an accepted reply in the ``max_age_hours``
    before the newest fetch of the table: ``location_ord, city,
    last_accepted_at, last_status``.

    ``last_accepted_at`` is null for a location that never got an accepted
    reply (a misspelled city, say); ``last_status`` is the status of its
    newest reply.  The newest fetch is one aggregate value; everything else
    is a per-location aggregate joined to the poll list.
    """
    replies = parse_payloads(read_table(spark, tables, "weather_payloads"))
    per_location = replies.groupBy("location_ord").agg(
        F.max(F.when(F.col("accepted"), F.col("fetched_at"))).alias("last_accepted_at"),
        F.max_by("status", F.struct("fetched_at", "ingest_seq")).alias("last_status"),
    )
    newest = read_table(spark, tables, "weather_payloads").agg(F.max("fetched_at")).first()[0]
    locations = read_table(spark, tables, "poll_locations").select("location_ord", "city")
    joined = locations.join(per_location, "location_ord", "left")
    if newest is None:
        return joined.select("location_ord", "city", "last_accepted_at", "last_status")
    cutoff = F.lit(newest) - F.expr(f"make_dt_interval(0, 0, 0, {float(max_age_hours) * 3600})")
    stale = F.col("last_accepted_at").isNull() | (F.col("last_accepted_at") < cutoff)
    return joined.filter(stale).select("location_ord", "city", "last_accepted_at", "last_status")
