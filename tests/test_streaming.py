"""Streams over a landing folder equal the batch jobs, across micro-batches and restarts."""

from __future__ import annotations

import pytest
from helpers import payloads_df, reply

from stratus.operators.conditions import current_conditions
from stratus.plans.ingest import appended_facts, load_batch
from stratus.plans.store import WeatherStore
from stratus.sources.schemas import CITY_DIM, CONDITION_DIM
from stratus.streaming import ingest as streaming


def _rows():
    # Replies below are made up for the test; "oops" and "n/a" are corrupted on purpose.
    return [
        (1, 200, reply(id=10, name="Ten", dt=2000, main={"temp": 315.0, "humidity": 10})),
        (2, 200, reply(id=10, name="Ten", dt=1000, main={"temp": 280.0, "humidity": 20})),
        (3, 500, "oops"),
        (4, 200, reply(id=20, name="Twenty", dt=1500, weather=[{"id": 500, "main": "Rain", "description": "light rain", "icon": "10d"}])),
        (4, 200, reply(id=20, name="Twenty", dt=1500, weather=[{"id": 500, "main": "Rain", "description": "light rain", "icon": "10d"}])),
        (5, 200, reply(id=20, name="Twenty", dt=1600, main={"temp": "n/a"})),
        (6, 200, reply(id=30, name="Thirty", dt=1700, main={"temp": 313.15, "humidity": 30})),
    ]


def _land(spark, folder, rows, part):
    payloads_df(spark, rows).coalesce(1).write.mode("overwrite").parquet(f"{folder}/part={part}")


def test_ingest_stream_restart_equals_batch(spark, scratch):
    rows = _rows()
    landing = f"{scratch}/landing"
    _land(spark, landing, rows[:3], 0)
    _land(spark, landing, rows[3:5], 1)
    root = f"{scratch}/stream"
    store = WeatherStore(spark, root)
    streaming.run_ingest_stream(store, streaming.payload_stream(spark, landing, "*.parquet", 1), store.path("_checkpoints/ingest"))
    _land(spark, landing, rows[5:], 2)
    _land(spark, landing, rows[:2], 3)
    streaming.run_ingest_stream(store, streaming.payload_stream(spark, landing, "*.parquet", 1), store.path("_checkpoints/ingest"))
    batch = WeatherStore(spark, f"{scratch}/batch")
    load_batch(batch, payloads_df(spark, rows), batch_id=1)
    got = sorted(tuple(r) for r in appended_facts(store).collect())
    assert got == sorted(tuple(r) for r in appended_facts(batch).collect())
    assert [r[0] for r in got] == [1, 2, 4, 6]
    assert sorted(r.ingest_seq for r in store.quarantine().collect()) == [3, 5]
    cities = lambda s: sorted(tuple(r) for r in s.cities().drop("source_seq").collect())
    assert cities(store) == cities(batch)


@pytest.mark.parametrize("name", ["stream_quarantine", "stream_raw_landing", "stream_city_upserts", "stream_condition_upserts"])
def test_ingest_branches_resume_where_they_stopped(spark, scratch, name):
    """Stopped between files and given some rows again, a stream ends as one that read all at once."""
    rows, stream = _rows(), getattr(streaming, name)
    tables = f"{scratch}/tables"
    spark.createDataFrame([(10, "Old", "IT", 1.0, 2.0)], CITY_DIM).write.parquet(f"{tables}/city_dim.parquet")
    spark.createDataFrame([(800, "Old", "old")], CONDITION_DIM).write.parquet(f"{tables}/condition_dim.parquet")
    _land(spark, f"{scratch}/landing", rows[:3], 0)
    stream(spark, tables, root=f"{scratch}/run", source=f"{scratch}/landing", max_files_per_trigger=1)
    _land(spark, f"{scratch}/landing", rows[3:], 1)
    _land(spark, f"{scratch}/landing", rows[:4], 2)
    resumed = stream(spark, tables, root=f"{scratch}/run", source=f"{scratch}/landing", max_files_per_trigger=1)
    _land(spark, f"{scratch}/all", rows, 0)
    at_once = stream(spark, tables, root=f"{scratch}/once", source=f"{scratch}/all")
    assert sorted(map(repr, resumed.collect())) == sorted(map(repr, at_once.collect())) != []


def test_running_views_survive_restart(spark, scratch):
    rows = _rows()
    landing = f"{scratch}/landing"
    _land(spark, landing, rows[:4], 0)
    kw = {"source": landing, "max_files_per_trigger": 1}
    roots = {name: f"{scratch}/{name}" for name in ("cur", "cnt", "met", "spk")}
    streaming.stream_current_conditions(spark, "unused", root=roots["cur"], **kw)
    streaming.stream_condition_counts(spark, "unused", root=roots["cnt"], **kw)
    streaming.stream_city_metrics(spark, "unused", root=roots["met"], **kw)
    streaming.stream_temperature_spikes(spark, "unused", root=roots["spk"], **kw)
    _land(spark, landing, rows[4:], 1)
    cur = streaming.stream_current_conditions(spark, "unused", root=roots["cur"], **kw)
    cnt = streaming.stream_condition_counts(spark, "unused", root=roots["cnt"], **kw)
    met = streaming.stream_city_metrics(spark, "unused", root=roots["met"], **kw)
    spk = streaming.stream_temperature_spikes(spark, "unused", root=roots["spk"], **kw)
    expected = sorted(tuple(r) for r in current_conditions(payloads_df(spark, rows)).collect())
    assert sorted(tuple(r) for r in cur.select(*current_conditions(payloads_df(spark, rows)).columns).collect()) == expected
    assert {r.city: r.temperature for r in cur.collect()} == {"Ten": 41.85, "Twenty": 20.0, "Thirty": 40.0}
    assert {r.weather_condition: r["count"] for r in cnt.collect()} == {"Clear": 3, "Rain": 1}
    assert {r.city_name: r.avg_temperature for r in met.collect()} == {"Ten": 24.35, "Twenty": 20.0, "Thirty": 40.0}
    assert [(r.ingest_seq, r.temperature) for r in spk.collect()] == [(1, 41.85)]


def test_long_running_ingest_starts_drains_and_stops(spark, scratch):
    landing = f"{scratch}/landing"
    _land(spark, landing, _rows()[:4], 0)
    query = streaming.start_ingest_stream(spark, f"{scratch}/live", landing, interval="1 second")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert sorted(r.observation_id for r in appended_facts(WeatherStore(spark, f"{scratch}/live")).collect()) == [1, 2, 4]
