"""Physical plans: pushdown, pruning, broadcast of the condition dimension,
and no Python evaluation in the analysis or ingest plans."""

from __future__ import annotations

import os

import pytest

from stratus.plans import analysis
from stratus.plans.ingest import flatten_payloads_job


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tables(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_period_filter_reaches_the_fact_scan(spark, tables):
    plan = _plan(analysis.avg_temperature(spark, tables, "2024-03-01", "2024-04-01"))
    assert "PushedFilters: [IsNotNull(observation_time), GreaterThanOrEqual(observation_time,2024-03-01T00:00)" in plan
    assert "ReadSchema: struct<city_id:bigint,weather_id:bigint,temperature:double,observation_time:timestamp_ntz>" in plan


def test_conditions_are_broadcast(spark, tables):
    plan = _plan(analysis.denormalize_job(spark, tables))
    assert "BroadcastHashJoin" in plan


@pytest.mark.parametrize("name", ["city_metrics", "modal_condition", "temperature_box_stats", "current_conditions", "location_conditions"])
def test_no_python_evaluation(spark, tables, name):
    plan = _plan(getattr(analysis, name)(spark, tables))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in plan


def test_flatten_has_no_python(spark, tables):
    plan = _plan(flatten_payloads_job(spark, tables))
    assert "Python" not in plan
