"""The dashboard's summary groups readings by time without carrying the columns of its other charts."""

from __future__ import annotations

from helpers import analysis_df

from stratus.operators.summaries import chart_summary


def test_no_reading_is_multiplied_before_it_is_grouped(spark):
    summary = chart_summary(analysis_df(spark, [{"temperature": float(i)} for i in range(3)]))
    assert "Expand" not in summary._jdf.queryExecution().executedPlan().toString()
    assert {(r.level, r["count"]) for r in summary.groupBy("level").count().collect()} == {("city and condition", 1), ("time", 1), ("city and temperature", 3)}
