"""The command-line runner writes a job's result."""

from __future__ import annotations

import inspect
import os

from stratus.__main__ import JOBS, main


def test_cli_writes_parquet(spark, scratch, data_dir):
    out = os.path.join(scratch, "metrics")
    main(["city_metrics", os.path.join(data_dir, "sf0.001"), "--start", "2024-03-01", "--end", "2024-04-01", "--out", out])
    df = spark.read.parquet(out)
    assert df.columns == ["city_name", "avg_temperature", "avg_humidity", "avg_wind_speed"]
    assert df.count() > 0


def test_cli_backfills_a_range(spark, scratch, data_dir, capsys):
    main(["archive_backfill", os.path.join(data_dir, "sf0.001"), "--start", "2024-11-01", "--end", "2024-11-02", "--out", scratch])
    assert spark.read.parquet(f"{scratch}/raw_data/rd_2024-11-02").count() > 0
    assert "2024-11-02" in capsys.readouterr().out


def test_every_job_takes_a_session_and_a_folder():
    for job in JOBS.values():
        assert list(inspect.signature(job).parameters)[:2] == ["spark", "tables"]
