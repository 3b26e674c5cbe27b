"""The reports' shared summaries give the same answers as the single analyses."""

from __future__ import annotations

import os

import pytest

from stratus.operators import analysis as ops
from stratus.operators import dashboard as dash
from stratus.plans.analysis import analysis_rows
from stratus.plans.reports import dashboard_datasets, period_report


def _rows(df):
    return sorted((repr(tuple(r)) for r in df.collect()))


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_period_report_equals_the_single_answers(spark, data_dir, tables):
    folder = os.path.join(data_dir, tables)
    period = ops.filter_period(analysis_rows(spark, folder), "2024-02-01", "2024-11-01")
    report = period_report(spark, folder, "2024-02-01", "2024-11-01")
    assert list(report) == list(ops.PERIOD_ANALYSES)
    for name, analysis in ops.PERIOD_ANALYSES.items():
        expected = analysis(period)
        assert report[name].schema.simpleString() == expected.schema.simpleString(), name
        assert _rows(report[name]) == _rows(expected), name


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_dashboard_equals_the_single_charts(spark, data_dir, tables):
    folder = os.path.join(data_dir, tables)
    rows = analysis_rows(spark, folder)
    charts = dashboard_datasets(spark, folder)
    single = {"avg_temperature": ops.average_temperature, "max_wind_by_city": ops.max_wind_by_city}
    single |= {name: getattr(dash, name) for name in ("condition_share", "temperature_trend", "metric_matrix", "temperature_box_stats")}
    assert set(charts) == set(single)
    for name, chart in single.items():
        expected = chart(rows)
        assert charts[name].schema.simpleString() == expected.schema.simpleString(), name
        assert _rows(charts[name]) == _rows(expected), name


def test_an_empty_period_has_answers_too(spark, data_dir):
    report = period_report(spark, os.path.join(data_dir, "sf0.001"), "1980-01-01", "1980-01-02")
    assert {name: df.count() for name, df in report.items()} == {name: int(name == "distinct_conditions") for name in ops.PERIOD_ANALYSES}
