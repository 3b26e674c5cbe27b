"""Properties: results match a brute-force model and do not depend on
partitioning or the session time zone."""

from __future__ import annotations

import json
from collections import defaultdict
from datetime import datetime, timedelta
from decimal import Decimal
from fractions import Fraction

from helpers import analysis_df
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from stratus.operators import analysis as ops
from stratus.operators import dashboard as dash

NAMES = ["Alpha", "alpha", "Beta ", None]
CONDS = ["Clear", "Rain", "Clouds", None]

row = st.fixed_dictionaries(
    {
        "city_name": st.sampled_from(NAMES),
        "weather_condition": st.sampled_from(CONDS),
        "temperature": st.one_of(st.none(), st.just(float("nan")), st.integers(-4000, 4500).map(lambda i: i / 100)),
        "wind_speed": st.one_of(st.none(), st.integers(0, 3000).map(lambda i: i / 100)),
        "observation_time": st.integers(0, 200).map(lambda h: datetime(2024, 3, 1) + timedelta(hours=h)),
    }
)


def half_even_2dp(values):
    vals = [Fraction(str(v)) for v in values if v is not None and v == v]
    if not vals:
        return None
    mean = sum(vals) / len(vals)
    hundredths = Fraction(mean * 100)
    whole = hundredths.numerator // hundredths.denominator
    rest = hundredths - whole
    if rest > Fraction(1, 2) or (rest == Fraction(1, 2) and whole % 2 == 1):
        whole += 1
    return float(Decimal(whole) / 100) + 0.0


def model_avg_temperature(rows):
    by_city = defaultdict(list)
    for r in rows:
        if r["city_name"] is not None:
            by_city[r["city_name"]].append(r["temperature"])
    return {c: half_even_2dp(v) for c, v in by_city.items()}


def model_modal(rows):
    counts = defaultdict(int)
    for r in rows:
        if r["city_name"] is not None and r["weather_condition"] is not None:
            counts[(r["city_name"], r["weather_condition"])] += 1
    top = defaultdict(int)
    for (c, _), n in counts.items():
        top[c] = max(top[c], n)
    return sorted((c, w, n) for (c, w), n in counts.items() if n == top[c])


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, min_size=0, max_size=40))
def test_analyses_match_brute_force(spark, rows):
    df = analysis_df(spark, rows)
    got = {r.city_name: r.avg_temperature for r in ops.average_temperature(df).collect()}
    assert got == model_avg_temperature(rows)
    assert sorted(tuple(r) for r in ops.modal_condition(df).collect()) == model_modal(rows)
    conds = {r["weather_condition"] for r in rows if r["weather_condition"] is not None}
    assert ops.distinct_conditions(df).first().n_conditions == len(conds)
    temps = [(r["temperature"], i + 1, r["city_name"]) for i, r in enumerate(rows) if r["temperature"] is not None and r["temperature"] == r["temperature"]]
    hottest = [tuple(r) for r in ops.hottest_reading(df).collect()]
    if temps:
        best = max(t for t, _, _ in temps)
        first = min(i for t, i, _ in temps if t == best)
        assert hottest == [(next(c for t, i, c in temps if i == first), best)]
    else:
        assert hottest == []


def test_results_do_not_depend_on_partitions_or_time_zone(spark):
    rows = [{"city_name": f"C{i % 7}", "temperature": (i * 37 % 900) / 100 - 3, "wind_speed": (i * 13 % 500) / 100,
             "weather_condition": CONDS[i % 3], "observation_time": datetime(2024, 3, 1) + timedelta(minutes=i * 17)} for i in range(500)]
    base = analysis_df(spark, rows)

    def snapshot(df):
        return (
            sorted(tuple(r) for r in ops.city_metrics(df).collect()),
            sorted(tuple(r) for r in ops.day_night_temperature(df).collect()),
            sorted(tuple(r) for r in ops.rainy_days(df).collect()),
            sorted(tuple(r) for r in dash.temperature_box_stats(df).collect()),
            [tuple(r) for r in ops.widest_temperature_spread(df).collect()],
        )

    expected = snapshot(base)
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for parts, tz in ((1, "UTC"), (13, "Asia/Kolkata"), (64, "Pacific/Auckland")):
            spark.conf.set("spark.sql.session.timeZone", tz)
            assert snapshot(base.repartition(parts)) == expected
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_long_form_reports_hold_the_single_answers(spark, data_dir):
    import os

    from stratus.plans import analysis, reports

    tables = os.path.join(data_dir, "sf0.001")
    long = reports.period_report_rows(spark, tables, "2024-03-01", "2024-06-01").collect()
    assert {r.question for r in long} <= set(ops.PERIOD_ANALYSES)
    city = sorted(json.loads(r.row)["avg_temperature"] for r in long if r.question == "avg_temperature")
    direct = sorted(r.avg_temperature for r in analysis.avg_temperature(spark, tables, "2024-03-01", "2024-06-01").collect())
    assert city == direct
    answers = reports.period_report(spark, tables, "2024-03-01", "2024-06-01")
    assert list(answers) == list(ops.PERIOD_ANALYSES)
    dashboard = reports.dashboard_datasets_rows(spark, tables).collect()
    share = {json.loads(r.row)["weather_condition"]: json.loads(r.row)["count"] for r in dashboard if r.question == "condition_share"}
    assert share == {r.weather_condition: r["count"] for r in analysis.condition_share(spark, tables).collect()}


source_row = st.tuples(
    st.integers(1, 5),
    st.sampled_from(["A", "a", "B ", None]),
    st.sampled_from(["IT", "it", None]),
    st.one_of(st.none(), st.integers(-9000, 9000).map(lambda i: i / 100)),
)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(source_row, min_size=1, max_size=25), st.randoms(use_true_random=False))
def test_upsert_parts_in_any_order_equal_one_merge(spark, rows, rnd):
    from stratus.operators.model import dimension_columns, upsert_latest
    from stratus.sources.schemas import CITY_DIM

    values = ["city_name", "country", "latitude", "longitude"]
    seq_rows = [(i + 1, cid, name, country, lat, 0.0) for i, (cid, name, country, lat) in enumerate(rows)]
    schema = "ingest_seq bigint, city_id bigint, city_name string, country string, latitude double, longitude double"
    target = spark.createDataFrame([(1, "Old", "IT", 1.0, 1.0), (9, "Keep", "FR", 2.0, 2.0)], CITY_DIM)
    whole = upsert_latest(target, spark.createDataFrame(seq_rows, schema), "city_id", values)
    parts = [seq_rows[i::3] for i in range(3)]
    rnd.shuffle(parts)
    state = target
    for part in parts:
        if part:
            state = upsert_latest(state, spark.createDataFrame(part, schema), "city_id", values)
    as_set = lambda df: sorted(tuple(r) for r in dimension_columns(df, "city").collect())
    assert as_set(state) == as_set(whole)
    last = {}
    for seq, cid, name, country, lat, lon in seq_rows:
        last[cid] = (cid, name, country, lat, lon)
    expected = {1: (1, "Old", "IT", 1.0, 1.0), 9: (9, "Keep", "FR", 2.0, 2.0), **last}
    assert as_set(whole) == sorted(expected.values(), key=lambda r: r[0])
