"""Rebuilds, forecasts and the store's old versions."""

from __future__ import annotations

import os
from datetime import datetime, timedelta

from helpers import payloads_df, reply

from stratus.plans.ingest import load_batch
from stratus.plans.repair import rebuild_from_raw
from stratus.plans.store import WeatherStore
from stratus.plans.temperatures import forecast_temperatures
from stratus.sources.schemas import OBSERVATION_FACTS

AS_OF = datetime(2024, 11, 24)


def _errors(spark, facts, forecast):
    """Mean absolute error of a forecast and of repeating each city's newest reading."""
    facts.createOrReplaceTempView("stored")
    forecast.createOrReplaceTempView("forecast")
    return spark.sql("""
        WITH usable AS (SELECT * FROM stored WHERE city_id IS NOT NULL AND temperature IS NOT NULL AND NOT isnan(temperature)
                        AND temperature <> -273.15 AND observation_time <> TIMESTAMP_NTZ '1970-01-01 00:00:00'),
        newest AS (SELECT city_id, max_by(temperature, struct(observation_time, observation_id)) AS last FROM usable
                   WHERE observation_time < TIMESTAMP_NTZ '2024-11-24 00:00:00' GROUP BY city_id)
        SELECT avg(abs(u.temperature - f.temperature)), avg(abs(u.temperature - last)) FROM usable u
        JOIN forecast f ON u.city_id = f.city_id AND date_trunc('HOUR', u.observation_time) = f.forecast_time JOIN newest n ON u.city_id = n.city_id
    """).first()


def test_forecast_beats_the_newest_reading(spark, data_dir):
    facts = spark.read.parquet(os.path.join(data_dir, "sf0.01", "observation_facts.parquet"))
    own, repeated = _errors(spark, facts, forecast_temperatures(facts))
    assert own <= 0.75 * repeated


def test_forecast_covers_every_hour_and_ignores_later_readings(spark):
    def fact(i, city, when, temperature):
        return (i, city, 800, temperature, None, None, None, None, None, None, 0.0, 0.0, when)

    early = [fact(1, 1, AS_OF - timedelta(hours=1), 5.0), fact(2, 2, datetime(1990, 1, 1), 7.0), fact(3, 3, AS_OF - timedelta(days=1), -273.15)]
    late = [fact(4, 1, AS_OF, 30.0), fact(5, 4, AS_OF, 30.0)]
    rows = [sorted(map(tuple, forecast_temperatures(spark.createDataFrame(f, OBSERVATION_FACTS)).collect())) for f in (early, early + late)]
    assert rows[0] == rows[1]
    assert {(c, t) for c, t, _ in rows[0]} == {(c, AS_OF + timedelta(hours=h)) for c in (1, 2) for h in range(168)}
    assert {(c, round(v, 6)) for c, _, v in rows[0]} == {(1, 5.0), (2, 7.0)}


def test_rebuild_replaces_the_tables_of_a_store(spark, scratch, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    once = rebuild_from_raw(spark, tables, root=scratch).count()
    assert rebuild_from_raw(spark, tables, root=scratch).count() == once > 0
    store = WeatherStore(spark, scratch)
    whole = store.read_version("whole_facts", store.latest_version("whole_facts"), OBSERVATION_FACTS)
    assert whole.count() == spark.read.parquet(f"{tables}/raw_readings.parquet").select("ingest_seq").distinct().count()


def test_superseded_versions_go_and_a_replay_stays_right(spark, scratch):
    # Replies are made up for the test.
    batches = [payloads_df(spark, [(i, 200, reply(id=i, name=f"City {i}", dt=1729520151 + i))]) for i in range(1, 5)]
    store = WeatherStore(spark, scratch, keep_hours=0)
    for epoch, batch in enumerate(batches):
        load_batch(store, batch, batch_id=epoch)
    assert store.versions("analysis") == store.versions("city_dim") == [3, 4]
    load_batch(store, batches[3], batch_id=3)
    assert sorted(r.city_id for r in store.cities().collect()) == [1, 2, 3, 4]
    assert store.analysis().count() == 4
