"""Stray values in single replies, and tables stored as folders of part files."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from stratus.functions.units import kelvin_to_celsius
from stratus.plans.ingest import load_batch
from stratus.plans.store import WeatherStore
from stratus.streaming.ingest import stream_quarantine


def test_one_far_time_and_one_hot_reading_do_not_stop_a_batch(spark, scratch):
    # Made-up replies: one has its time in milliseconds, one an impossible temperature.
    body = '{"main":{"temp":%s},"wind":{"speed":1.0},"dt":%d,"id":%d,"name":"A","weather":[{"id":800}]}'
    rows = [(1, 1, None, 200, body % ("280.0", 1700000000, 1)), (2, 1, None, 200, body % ("280.0", 1700000000000, 2)), (3, 1, None, 200, body % ("1e20", 1700000000, 3))]
    batch = spark.createDataFrame(rows, "ingest_seq long, location_ord long, fetched_at timestamp, status int, body string")
    store = WeatherStore(spark, f"{scratch}/store")
    load_batch(store, batch, batch_id=1, rebuild_analysis=False)
    load_batch(store, batch, batch_id=2, rebuild_analysis=False)
    assert store.appended_facts().count() == 3


def test_temperatures_beyond_the_exact_range(spark):
    got = spark.createDataFrame([(1e20,), (273.15,)], "k double").select(kelvin_to_celsius(F.col("k"))).collect()
    assert [r[0] for r in got] == [1e20, 0.0]


def test_streams_read_a_table_of_part_files(spark, scratch, data_dir):
    single = os.path.join(data_dir, "sf0.001")
    spark.read.parquet(f"{single}/weather_payloads.parquet").repartition(3).write.parquet(f"{scratch}/weather_payloads.parquet")
    expected = stream_quarantine(spark, single).count()
    assert expected > 0
    assert stream_quarantine(spark, scratch).count() == expected
