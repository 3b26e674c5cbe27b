"""Validation, parsing and flattening of landed replies."""

from __future__ import annotations

import json

from helpers import payloads_df, reply

from stratus.operators.conditions import current_conditions
from stratus.sources.payloads import flatten_payloads, validation_report


def _report(spark, rows):
    return {r.ingest_seq: (r.accepted, r.reject_reason) for r in validation_report(payloads_df(spark, rows)).collect()}


def test_each_bad_row_is_rejected_on_its_own(spark):
    # Every body below is made up for the test; the bad ones are corrupted on purpose.
    good = reply()
    truncated = json.dumps(reply())[:120]
    rows = [
        (1, 200, good),
        (2, 200, truncated),
        (3, 200, reply(main=...)),
        (4, 200, reply(wind=...)),
        (5, 200, reply(dt=...)),
        (6, 404, {"cod": "404", "message": "city not found"}),
        (7, 200, "<html><body>Bad gateway</body></html>"),
        (8, 200, ""),
        (9, 200, None),
        (10, 200, reply(main={"temp": "n/a", "humidity": 10})),
        (11, 200, "[" + json.dumps(reply()) + "]"),
        (12, 200, reply(main=None)),
    ]
    out = _report(spark, rows)
    assert out[1] == (True, None)
    for seq in range(2, 13):
        accepted, reason = out[seq]
        assert accepted is False and reason, seq
    assert out[3][1] == "missing main"
    assert out[4][1] == "missing wind"
    assert out[5][1] == "missing dt"
    assert out[12][1] == "missing main"


def test_optional_parts_do_not_reject(spark):
    rows = [
        (1, 200, reply(weather=...)),
        (2, 200, reply(weather=[])),
        (3, 200, reply(rain=..., clouds=..., id=...)),
        (4, 200, reply(main={"temp": None, "humidity": 5})),
        (5, 200, reply(wind={"deg": 10})),
    ]
    assert all(a for a, _ in _report(spark, rows).values())


def test_copies_count_once(spark):
    rows = [(1, 200, reply()), (1, 200, reply()), (2, 200, reply())]
    assert validation_report(payloads_df(spark, rows)).count() == 2


def test_flatten_defaults_and_names(spark):
    rows = [
        (1, 200, reply()),
        (2, 200, reply(weather=..., rain={"3h": 4.0}, clouds=..., main={"humidity": 7}, wind={"speed": 1.0})),
        (3, 200, reply(weather=[{"id": 500, "main": "Rain", "description": "light rain", "icon": "10d"}, {"id": 701, "main": "Mist", "description": "mist", "icon": "50d"}])),
        (4, 200, reply(main={"temp": None})),
    ]
    flat = {r.ingest_seq: r for r in flatten_payloads(payloads_df(spark, rows)).collect()}
    a = flat[1]
    assert (a.longitude, a.latitude) == (9.0, 45.0)
    assert (a.city_id, a.observation_id, a.id) == (3173435, 3173435, 77)
    assert (a.temperature, a.rain, a.clouds, a.wind_gust) == (293.15, 0.3, 20.0, 4.0)
    b = flat[2]
    assert (b.weather_id, b.weather_main, b.weather_description, b.weather_icon) == (None, None, None, None)
    assert (b.temperature, b.temp_min, b.temp_max, b.temp_feels_like) == (0.0, 0.0, 0.0, 0.0)
    assert (b.rain, b.clouds, b.wind_gust) == (0.0, 0.0, 0.0)
    assert flat[3].weather_main == "Rain"
    assert flat[4].temperature == 0.0


def test_unicode_escapes_and_raw_utf8_decode_alike(spark):
    escaped = json.dumps(reply(name="Cèleto"), ensure_ascii=True)
    raw = json.dumps(reply(name="Cèleto"), ensure_ascii=False)
    assert "\\u00e8" in escaped
    flat = flatten_payloads(payloads_df(spark, [(1, 200, escaped), (2, 200, raw)])).collect()
    assert {r.city_name for r in flat} == {"Cèleto"}


def test_current_conditions_newest_by_dt_not_by_landing(spark):
    newer = reply(dt=2000, main={"temp": 300.15, "temp_max": 301.15, "temp_min": 0, "humidity": 3},
                  weather=[{"id": 803, "main": "Clouds", "description": "BROKEN clouds", "icon": "04d"}])
    stale = reply(dt=1000, main={"temp": 280.15, "humidity": 1})
    rows = [(10, 200, newer), (11, 200, stale), (12, 200, reply(id=...))]
    out = current_conditions(payloads_df(spark, rows)).collect()
    assert len(out) == 1
    r = out[0]
    assert (r.temperature, r.high, r.low, r.humidity) == (27.0, 28.0, None, 3)
    assert r.description == "Broken clouds"
    assert (r.weather_condition, r.icon) == ("Clouds", "04d")


def test_current_conditions_ties_on_dt_go_to_later_landing(spark):
    rows = [(1, 200, reply(name="Old")), (2, 200, reply(name="New"))]
    assert [r.city for r in current_conditions(payloads_df(spark, rows)).collect()] == ["New"]


def test_location_conditions_newest_reply_by_fetch_time(spark):
    from datetime import datetime

    from stratus.operators.conditions import location_conditions
    from stratus.sources.schemas import PAYLOADS, POLL_LOCATIONS

    locations = spark.createDataFrame([(1, "Milano", "IT"), (2, "Nowhere", "IT"), (3, "Silent", None)], POLL_LOCATIONS)

    def t(h):
        return datetime(2024, 12, 1, h, 10)

    # Replies and error bodies below are made up for the test.
    rows = [
        (10, 1, t(1), 200, json.dumps(reply(main={"temp": 283.15, "temp_max": 284.15, "temp_min": 282.15, "humidity": 9}))),
        (11, 1, t(2), 429, '{"cod":429,"message":"rate limit"}'),
        (12, 1, t(0), 200, json.dumps(reply())),
        (13, 2, t(1), 404, '{"cod":"404","message":"city not found"}'),
        (14, 2, t(3), 200, json.dumps(reply(main={"temp": 290.15, "humidity": 1}))),
        (14, 2, t(3), 200, json.dumps(reply(main={"temp": 290.15, "humidity": 1}))),
    ]
    out = {r.location_ord: r for r in location_conditions(locations, spark.createDataFrame(rows, PAYLOADS)).collect()}
    assert (out[1].status, out[1].accepted, out[1].temperature) == (429, False, None)
    assert (out[2].status, out[2].accepted, out[2].temperature, out[2].humidity) == (200, True, 17.0, 1)
    assert (out[3].status, out[3].accepted, out[3].city) == (None, False, "Silent")


def test_a_hot_group_of_copies_collapses_map_side(spark):
    from stratus.operators.conditions import current_conditions

    hot = [(1, 200, reply(name="Hot"))] * 3000
    rest = [(i, 200, reply(id=i, name=f"City{i}")) for i in range(2, 1002)]
    df = payloads_df(spark, hot + rest).repartition(16)
    report = validation_report(df)
    assert report.count() == 1001
    assert report.filter("ingest_seq = 1").count() == 1
    plan = report._jdf.queryExecution().executedPlan().toString()
    assert "partial_first" in plan
    assert current_conditions(df).filter("city = 'Hot'").count() == 1


GOOD_BODY = '{"main":{"temp":280.0},"wind":{"speed":1.0},"dt":1700000000,"id":1}'


def _landed_bodies(spark, bodies):
    rows = [(i, 1, None, 200, b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "ingest_seq long, location_ord long, fetched_at timestamp, status int, body string")


def test_bodies_that_are_not_one_valid_object_are_corrupt(spark):
    # Deliberately malformed replies, made up for this test.
    bad = [
        GOOD_BODY + GOOD_BODY,
        GOOD_BODY + "," + GOOD_BODY,
        GOOD_BODY.replace("280.0", '"NaN"'),
        GOOD_BODY.replace("280.0", '"Infinity"'),
        GOOD_BODY.replace("280.0", "NaN"),
        GOOD_BODY.replace('"', "'"),
    ]
    report = {r.ingest_seq: r.reject_reason for r in validation_report(_landed_bodies(spark, [GOOD_BODY, *bad])).collect()}
    assert report[0] is None
    assert all(report[i] == "corrupt or mistyped json" for i in range(1, len(bad) + 1)), report
