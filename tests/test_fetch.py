"""Polling with an in-process transport; no socket is opened."""

from __future__ import annotations

import json

import pandas as pd

from stratus.sources.fetch import HttpTransport, fetch_payloads
from stratus.sources.payloads import validation_report
from stratus.sources.schemas import POLL_LOCATIONS


def test_fetch_one_reply_per_location(spark):
    def fake_transport(rows: pd.DataFrame) -> pd.DataFrame:
        """Stands in for the service with replies made up for the test: one city
        answers, one is unknown, one fails."""
        statuses, bodies = [], []
        for city in rows["city"]:
            if city == "Milano":
                statuses.append(200)
                bodies.append(json.dumps({"main": {"temp": 290.0}, "wind": {"speed": 1.0}, "dt": 1, "id": 5, "name": "Milano"}))
            elif city == "Nowhere":
                statuses.append(404)
                bodies.append('{"cod":"404","message":"city not found"}')
            else:
                statuses.append(0)
                bodies.append(json.dumps({"error": "TimeoutError"}))
        return pd.DataFrame({"status": statuses, "body": bodies})

    locations = spark.createDataFrame([(1, "Milano", "IT"), (2, "Nowhere", "it"), (3, "Slow", None), (4, None, "IT")], POLL_LOCATIONS)
    fetched = fetch_payloads(locations, fake_transport, run_id=7, partitions=3)
    rows = {r.location_ord: r for r in fetched.collect()}
    assert set(rows) == {1, 2, 3}
    assert rows[1].ingest_seq == (7 << 32) + 1 and rows[1].status == 200
    assert (rows[2].status, rows[3].status) == (404, 0)
    accepted = {r.ingest_seq: r.accepted for r in validation_report(fetched).collect()}
    assert accepted == {(7 << 32) + 1: True, (7 << 32) + 2: False, (7 << 32) + 3: False}


def test_http_transport_hides_its_key():
    # The key below is made up for the test.
    t = HttpTransport("http://weather.invalid/current", api_key="made-up-key")
    assert "made-up-key" not in repr(t)


def test_landed_run_replaces_itself(spark, scratch):
    from stratus.sources.fetch import land_payloads

    locations = spark.createDataFrame([(1, "A", "IT"), (2, "B", "IT")], POLL_LOCATIONS)

    def answer_all(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"status": [200] * len(rows), "body": ["{}"] * len(rows)})

    first = land_payloads(fetch_payloads(locations, answer_all, run_id=3), scratch, run_id=3).count()
    again = land_payloads(fetch_payloads(locations, answer_all, run_id=3), scratch, run_id=3)
    assert first == again.count() == 2
    assert sorted(r.ingest_seq for r in again.collect()) == [(3 << 32) + 1, (3 << 32) + 2]
