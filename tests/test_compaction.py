"""Merging small files: same rows for readers, no work twice, replayed loads add nothing."""

from __future__ import annotations


import pytest
from helpers import payloads_df, reply

from stratus.plans.compaction import compact_layer, compact_layers
from stratus.plans.ingest import load_batch
from stratus.plans.store import WeatherStore


def _load(store, number, days=(0,)):
    """A load of one made-up reply for each of some days."""
    rows = [(100 * number + day, 200, reply(dt=1729520151 + 86400 * day + 60 * number)) for day in days]
    load_batch(store, payloads_df(store.spark, rows), batch_id=number, rebuild_analysis=False)


def _state(store):
    return [sorted(map(repr, df.collect())) for df in (store.facts(), store.raw())]


def test_merging_keeps_rows_and_runs_once(spark, scratch):
    store = WeatherStore(spark, scratch)
    for number in range(3):
        _load(store, number, days=(0, 1) if number == 0 else (0,))
    rows, seen_before = _state(store), store.facts()
    report = sorted((r.layer, r.day.day, r.row_count, r.files_before, r.files_after) for r in compact_layers(store).collect())
    assert report == [(layer, *day) for layer in ("observation_facts", "raw_readings") for day in ((21, 3, 3, 1), (22, 1, 1, 1))]
    assert _state(store) == rows
    assert sorted(map(repr, seen_before.collect())) == rows[0]  # a reader that began before the merge
    versions = store.versions("observation_facts_days")
    assert {(r.files_before, r.files_after) for r in compact_layers(store).collect()} == {(1, 1)}
    assert store.versions("observation_facts_days") == versions
    _load(store, 1)
    assert _state(store) == rows  # the load was merged before it was repeated


def test_loads_after_a_merge_are_merged_later(spark, scratch):
    store = WeatherStore(spark, scratch)
    for number in range(2):
        _load(store, number)
    compact_layer(store, "observation_facts")
    _load(store, 2, days=(0, 3))
    assert store.facts().count() == 4
    got = {r.day.day: (r.row_count, r.files_before, r.files_after) for r in compact_layer(store, "observation_facts").collect()}
    assert got == {21: (3, 2, 1), 24: (1, 1, 1)}
    _load(store, 3, days=(3,))
    assert {r.day.day: r.files_after for r in compact_layer(store, "observation_facts").collect()} == {21: 1, 24: 1}
    assert store.facts().count() == 5


@pytest.mark.parametrize("parts", [1, 3])
def test_a_large_date_keeps_as_many_files_as_its_size_needs(spark, scratch, parts):
    store = WeatherStore(spark, scratch)
    for number in range(6):
        _load(store, number)
    size = sum(r.file_size for r in store.layer_parts("observation_facts")[0].select("_metadata.file_path", "_metadata.file_size").distinct().collect())
    report = compact_layer(store, "observation_facts", -(-size // parts)).first()
    assert (report.row_count, report.files_before) == (6, 6) and 1 <= report.files_after <= parts


def test_a_store_without_loads_has_nothing_to_merge(spark, scratch):
    assert compact_layers(WeatherStore(spark, scratch)).collect() == []
