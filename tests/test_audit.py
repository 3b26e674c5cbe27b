"""Ingest audits on a small tables folder."""

from __future__ import annotations

import json
from datetime import datetime

from helpers import reply

from stratus.plans import audit
from stratus.sources.schemas import PAYLOADS, POLL_LOCATIONS, RAW_READINGS


def _tables(spark, folder):
    # Replies and locations below are made up for the test.
    locations = [(1, "Fresh", "IT"), (2, "Stale", "IT"), (3, "Mispelt", "IT")]
    spark.createDataFrame(locations, POLL_LOCATIONS).write.parquet(f"{folder}/poll_locations.parquet")
    ok = json.dumps(reply())
    rows = [
        (10, 1, datetime(2024, 12, 1, 12, 10), 200, ok),
        (11, 2, datetime(2024, 12, 1, 2, 10), 200, ok),
        (12, 2, datetime(2024, 12, 1, 11, 10), 429, '{"cod":429}'),
        (13, 3, datetime(2024, 12, 1, 12, 0), 404, '{"cod":"404"}'),
        (13, 3, datetime(2024, 12, 1, 12, 0), 404, '{"cod":"404"}'),
    ]
    spark.createDataFrame(rows, PAYLOADS).write.parquet(f"{folder}/weather_payloads.parquet")
    raw = [tuple([i, 7, name] + [None] * 22 + [t] + [None] * 7) for i, name, t in ((1, "Old", 1000), (2, "New", 2000), (2, "New", 2000), (3, "Old", 3000))]
    spark.createDataFrame(raw, RAW_READINGS).write.parquet(f"{folder}/raw_readings.parquet")
    return folder


def test_stale_locations_and_quarantine_summary(spark, scratch):
    tables = _tables(spark, scratch)
    stale = {r.location_ord: (r.city, r.last_status) for r in audit.stale_locations(spark, tables, max_age_hours=6).collect()}
    assert stale == {2: ("Stale", 429), 3: ("Mispelt", 404)}
    assert audit.stale_locations(spark, tables, max_age_hours=12).filter("location_ord = 2").count() == 0
    summary = [(r.reject_reason, r.n_replies) for r in audit.quarantine_summary(spark, tables).collect()]
    assert summary == [("http status not 200", 2)]
    history = {r.city_name: (r.n_readings, str(r.first_seen)) for r in audit.city_name_history(spark, tables).collect()}
    assert history == {"Old": (2, "1970-01-01 00:16:40"), "New": (1, "1970-01-01 00:33:20")}
