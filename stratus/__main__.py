"""Run one job from the command line.

    python -m stratus <job> <tables folder> [--out FOLDER] [--format parquet|csv|show]
                                           [--start DATE] [--end DATE] [--run-date DATE]

The job's result is written to ``--out`` (Parquet by default) or shown.
"""

from __future__ import annotations

import argparse
import inspect

from stratus.plans import analysis, archive, audit, daily_summary, ingest, repair, reports, stations, temperatures
from stratus.session import build_session
from stratus.streaming import ingest as streaming

JOBS = {
    **{name: getattr(analysis, name) for name in (
        "filter_period", "distinct_conditions", "approx_distinct_conditions", "modal_condition", "avg_temperature",
        "hottest_reading", "widest_temperature_spread", "windiest_reading", "city_metrics", "rainy_days",
        "max_wind_by_city", "day_night_temperature", "temperature_spikes", "avg_cloud_cover", "condition_share",
        "temperature_trend", "metric_matrix", "metric_matrix_wide", "temperature_box_stats",
        "approx_temperature_quartiles", "current_conditions", "location_conditions",
    )},
    "denormalize": analysis.denormalize_job,
    "validate_payloads": ingest.validate_payloads_job,
    "flatten_payloads": ingest.flatten_payloads_job,
    "normalize_readings": ingest.normalize_readings_job,
    "append_observations": ingest.append_observations,
    "upsert_cities": ingest.upsert_cities_job,
    "upsert_conditions": ingest.upsert_conditions_job,
    "rebuild_analysis": ingest.rebuild_analysis,
    "hourly_ingest_batch": ingest.hourly_ingest_batch,
    **{name: getattr(streaming, name) for name in (
        "hourly_ingest_stream", "stream_quarantine", "stream_raw_landing", "stream_city_upserts", "stream_condition_upserts",
        "stream_current_conditions", "stream_temperature_spikes", "stream_condition_counts", "stream_city_metrics",
    )},
    "refresh_daily_summary": daily_summary.refresh_daily_summary,
    "rebuild_from_raw": repair.rebuild_from_raw,
    "deduplicate_facts": repair.deduplicate_facts,
    "warehouse_quality": repair.warehouse_quality,
    "clean_poll_list": stations.clean_poll_list,
    "neighbour_check": stations.neighbour_check,
    "heat_waves": temperatures.heat_waves,
    "temperature_anomalies": temperatures.temperature_anomalies,
    "temperature_forecast": temperatures.temperature_forecast,
    "archive_backfill": archive.archive_history,
    "daily_archive": archive.daily_archive,
    "archive_analysis_day": archive.archive_analysis_day,
    "archive_raw_day": archive.archive_raw_day,
    "period_report": reports.period_report_rows,
    "dashboard_datasets": reports.dashboard_datasets_rows,
    "table_browser": reports.table_browser,
    "table_row_counts": reports.table_row_counts,
    "export_csv": reports.export_csv,
    "quarantine_summary": audit.quarantine_summary,
    "city_name_history": audit.city_name_history,
    "stale_locations": audit.stale_locations,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m stratus", description="Run one weather job over a tables folder.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("tables", help="folder holding <table>.parquet for the weather tables")
    parser.add_argument("--out", help="where to write the result, or what the job stores (default: show the result)")
    parser.add_argument("--format", choices=["parquet", "csv", "show"], default=None)
    parser.add_argument("--start")
    parser.add_argument("--end")
    parser.add_argument("--run-date")
    parser.add_argument("--master", help="default: the one given to spark-submit")
    args = parser.parse_args(argv)

    spark = build_session(args.master)
    job = JOBS[args.job]
    accepted = inspect.signature(job).parameters
    given = (("start", args.start), ("end", args.end), ("run_date", args.run_date), ("first_day", args.start), ("last_day", args.end))
    kwargs = {k: v for k, v in given if v and k in accepted}
    stores = [k for k in ("out", "root") if k in accepted and args.out]  # the job itself writes there
    kwargs |= dict.fromkeys(stores, args.out)
    result = job(spark, args.tables, **kwargs)
    fmt = args.format or ("parquet" if args.out else "show")
    if fmt == "show" or not args.out or stores:
        result.show(50, truncate=False)
    elif fmt == "csv":
        reports.write_csv(result, args.out)
    else:
        result.write.mode("overwrite").parquet(args.out)


if __name__ == "__main__":
    main()
