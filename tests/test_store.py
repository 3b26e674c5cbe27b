"""The batch ingest into a store: idempotence, replay and splitting."""

from __future__ import annotations

from datetime import UTC, datetime
from functools import reduce

from helpers import payloads_df, reply
from pyspark.sql import DataFrame

from stratus.operators.model import upsert_cities
from stratus.plans.ingest import appended_facts, load_batch, merge_dimension, rebuild_analysis_table
from stratus.plans.store import MONTHS, WeatherStore
from stratus.sources.payloads import flatten_payloads


def _batch(spark):
    # Replies below are made up for the test, including a deliberately bad one.
    rows = [
        (1, 200, reply(id=10, name="Ten", dt=1729520151)),
        (2, 200, reply(id=10, name="Ten renamed", dt=1729523751)),
        (2, 200, reply(id=10, name="Ten renamed", dt=1729523751)),
        (3, 200, reply(id=20, name="Twenty", dt=1729527351, weather=[])),
        (4, 404, {"cod": "404", "message": "city not found"}),
        (5, 200, reply(main=...)),
    ]
    return payloads_df(spark, rows)


def _facts(df):
    return sorted(tuple(r) for r in df.collect())


def test_load_rerun_and_replay_change_nothing(spark, scratch):
    store = WeatherStore(spark, scratch)
    first = _facts(load_batch(store, _batch(spark), batch_id=1))
    assert [f[0] for f in first] == [1, 2, 3]
    assert _facts(load_batch(store, _batch(spark), batch_id=2)) == []
    assert _facts(load_batch(store, _batch(spark), batch_id=1)) == first
    assert _facts(appended_facts(store)) == first
    assert sorted(r.ingest_seq for r in store.quarantine().collect()) == [4, 5]
    cities = {r.city_id: r.city_name for r in store.cities().collect()}
    assert cities == {10: "Ten renamed", 20: "Twenty"}
    analysis = store.analysis().collect()
    assert {r.city_name for r in analysis} == {"Ten renamed"}
    assert store.raw().count() == 3


def test_two_batches_equal_one(spark, scratch):
    one = WeatherStore(spark, scratch + "/one")
    load_batch(one, _batch(spark), batch_id=1)
    two = WeatherStore(spark, scratch + "/two")
    batch = _batch(spark)
    load_batch(two, batch.filter("ingest_seq >= 2"), batch_id=1)
    load_batch(two, batch.filter("ingest_seq < 2"), batch_id=2)
    assert _facts(appended_facts(one)) == _facts(appended_facts(two))
    state = lambda s: sorted(tuple(r) for r in s.cities().drop("source_seq").collect())
    assert state(one) == state(two)


def test_append_and_upsert_jobs_rerun_idempotently(spark, scratch, data_dir):
    import os

    from stratus.plans.ingest import append_observations, upsert_cities_job

    tables = os.path.join(data_dir, "sf0.001")
    first = append_observations(spark, tables, root=scratch)
    n = first.count()
    assert n == spark.read.parquet(f"{tables}/raw_readings.parquet").select("ingest_seq").distinct().count()
    assert append_observations(spark, tables, root=scratch).count() == 0
    store = WeatherStore(spark, scratch, base=tables)
    assert store.facts().count() == spark.read.parquet(f"{tables}/observation_facts.parquet").count() + n
    once = sorted(tuple(r) for r in upsert_cities_job(spark, tables, root=scratch + "/dims").collect())
    twice = sorted(tuple(r) for r in upsert_cities_job(spark, tables, root=scratch + "/dims").collect())
    assert once == twice


def test_period_reads_of_the_snapshot_prune_partitions(spark, scratch):
    from stratus.operators.analysis import filter_period

    store = WeatherStore(spark, scratch)
    before = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        load_batch(store, _batch(spark), batch_id=1)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", before)
    period = filter_period(store.analysis(with_date=True), "2024-10-21", "2024-10-22")
    plan = period._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(obs_month" in plan
    assert period.count() == 2
    assert filter_period(store.analysis(with_date=True), "2024-10-22", "2024-10-23").count() == 0
    assert filter_period(store.analysis(with_date=True), "2024-11-01", "2024-12-01").count() == 0
    assert store.analysis().columns[-1] == "clouds"


def _month_versions(store):
    table = store.read_version("analysis", store.latest_version("analysis"), MONTHS)
    return {r.month.removeprefix("obs_month="): r.data_version for r in table.collect()}


def test_a_load_rewrites_only_months_that_change(spark, scratch):
    # Made-up replies: city 10 has readings in three months, city 20 in one.
    def load(batch_id, *rows):
        load_batch(store, payloads_df(spark, [(seq, 200, reply(id=city, name=name, dt=int(datetime(2024, month, 5, tzinfo=UTC).timestamp()))) for seq, city, name, month in rows]), batch_id)

    store = WeatherStore(spark, scratch)
    load(1, (1, 10, "Ten", 3), (2, 10, "Ten", 4), (3, 10, "Ten", 6), (4, 20, "Twenty", 5))
    first = _month_versions(store)
    assert set(first) == {"2024-03-01", "2024-04-01", "2024-05-01", "2024-06-01"} and len(set(first.values())) == 1
    load(2, (5, 10, "Ten", 4))
    second = _month_versions(store)
    assert {m for m in second if second[m] != first[m]} == {"2024-04-01"}
    load(3, (6, 10, "Ten renamed", 6))
    third = _month_versions(store)
    assert {m for m in third if third[m] != second[m]} == {"2024-03-01", "2024-04-01", "2024-06-01"}
    expected = rebuild_analysis_table(WeatherStore(spark, scratch)).collect()
    load(4, (7, 30, "Thirty", 7))
    assert sorted(map(tuple, store.analysis().filter("city_id != 30").collect())) == sorted(map(tuple, expected))
    assert {r.city_name for r in expected} == {"Ten renamed", "Twenty"} and len(expected) == 6


def test_two_runs_on_one_store_lose_nothing(spark, scratch):
    """A run commits a version while another builds one from the same state."""
    one, two = WeatherStore(spark, scratch), WeatherStore(spark, scratch)
    rows = {i: flatten_payloads(payloads_df(spark, [(i, 200, reply(id=i, name=f"City {i}"))])) for i in (1, 2)}
    assert len({store.claim_version() for store in (one, two, one, two)}) == 4
    calls = []

    def write(before, version):
        merged = upsert_cities(one.cities(None if before is None else before + 1), rows[1])
        if not calls:
            merge_dimension(two, "city_dim", rows[2])
        calls.append(before)
        one.write_version(merged, "city_dim", version)

    one.commit("city_dim", write)
    assert len(calls) == 2
    assert sorted(r.city_id for r in one.cities().collect()) == [1, 2]


def test_a_load_leaves_one_file_for_each_date(spark, scratch):
    store = WeatherStore(spark, scratch)
    days = [payloads_df(spark, [(i, 200, reply(dt=1729520151 + 3600 * i))]) for i in range(60)]
    load_batch(store, reduce(DataFrame.union, days).repartition(8), batch_id=1, rebuild_analysis=False)
    files = store.layer_parts("observation_facts")[0].select("obs_date", "_metadata.file_path").distinct().collect()
    assert len(files) == len({r.obs_date for r in files}) == 4
