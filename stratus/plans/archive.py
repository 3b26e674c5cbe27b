"""Daily Parquet archives of analysis rows and raw landed rows, and backfills.

A day's archive is the folder ``analysis_data/ad_<yyyy-MM-dd>`` or
``raw_data/rd_<yyyy-MM-dd>`` under the archive root, written with Spark's
overwrite so a rerun replaces it and an empty day leaves an empty archive.
Day selection is a range predicate on the time column, which reaches the
Parquet scan as a pushed filter; nothing is shuffled.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratus.functions.units import as_date
from stratus.plans.analysis import analysis_rows
from stratus.plans.store import Files
from stratus.session import run_folder
from stratus.sources.schemas import ANALYSIS, RAW_READINGS
from stratus.sources.tables import read_table

RENAMES_AT_ONCE = 16

COUNTS = T.StructType(
    [T.StructField("archive", T.StringType()), T.StructField("day", T.DateType()), T.StructField("row_count", T.LongType())]
)


def analysis_folder(root: str, day: date) -> str:
    return f"{root.rstrip('/')}/analysis_data/ad_{day.isoformat()}"


def raw_folder(root: str, day: date) -> str:
    return f"{root.rstrip('/')}/raw_data/rd_{day.isoformat()}"


def analysis_of_day(analysis: DataFrame, day: date) -> DataFrame:
    """Analysis rows whose wall-clock time falls on ``day``."""
    lo = F.lit(f"{day.isoformat()} 00:00:00").cast("timestamp_ntz")
    hi = F.lit(f"{(day + timedelta(days=1)).isoformat()} 00:00:00").cast("timestamp_ntz")
    return analysis.filter((F.col("observation_time") >= lo) & (F.col("observation_time") < hi))


def raw_of_day(raw: DataFrame, day: date) -> DataFrame:
    """Raw rows whose epoch-second time falls on ``day`` in UTC (0 is 1970-01-01)."""
    start = (day - date(1970, 1, 1)).days * 86400
    return raw.filter(F.col("observation_time").between(start, start + 86399))


def _write_read(spark: SparkSession, rows: DataFrame, folder: str, schema: T.StructType) -> DataFrame:
    rows.write.mode("overwrite").parquet(folder)
    return spark.read.schema(schema).parquet(folder)


def _root(spark: SparkSession, out: str | None) -> str:
    return out or run_folder(spark, "archive")


def archive_analysis_day(spark: SparkSession, tables: str, run_date=None, out: str | None = None) -> DataFrame:
    """Write the analysis rows of the day before ``run_date`` (default today)
    to its ``ad_<day>`` folder and return what the folder holds."""
    day = as_date(run_date) - timedelta(days=1)
    root = _root(spark, out)
    return _write_read(spark, analysis_of_day(analysis_rows(spark, tables), day), analysis_folder(root, day), ANALYSIS)


def archive_raw_day(spark: SparkSession, tables: str, run_date=None, out: str | None = None) -> DataFrame:
    """Write the raw rows of the day before ``run_date`` to its ``rd_<day>``
    folder and return what the folder holds."""
    day = as_date(run_date) - timedelta(days=1)
    root = _root(spark, out)
    return _write_read(spark, raw_of_day(read_table(spark, tables, "raw_readings"), day), raw_folder(root, day), RAW_READINGS)


def daily_archive(spark: SparkSession, tables: str, run_date=None, out: str | None = None) -> DataFrame:
    """Both archives of the day before ``run_date``, each attempted even when
    the other fails; returns ``archive, day, row_count``."""
    day = as_date(run_date) - timedelta(days=1)
    root = _root(spark, out)
    results, errors = [], []
    for kind, job in (("analysis", archive_analysis_day), ("raw", archive_raw_day)):
        try:
            written = job(spark, tables, run_date=day + timedelta(days=1), out=root)
            results.append(written.agg(F.lit(kind).alias("archive"), F.lit(day).alias("day"), F.count(F.lit(1)).alias("row_count")))
        except Exception as exc:  # each archive succeeds or fails on its own
            errors.append((kind, exc))
    if errors:
        raise RuntimeError(f"archives failed: {[k for k, _ in errors]}") from errors[0][1]
    return results[0].unionByName(results[1])


def archive_backfill(spark: SparkSession, tables: str, first_day, last_day, out: str | None = None) -> DataFrame:
    """Both archives for every day of ``[first_day, last_day]``; returns ``archive, day, row_count``.

    All days of a kind are written by one job into a staging folder beside the
    archives, a folder for each day, and each of those is then renamed to its
    archive. So the number of jobs doesn't depend on the range. Earlier archives
    of the days are kept under ``replaced/``.
    """
    first, last = as_date(first_day), as_date(last_day)
    if first > last:
        raise ValueError("first_day must not be after last_day")
    root = _root(spark, out).rstrip("/")
    run = uuid.uuid4().hex
    files, stage = Files(spark), f"{root}/_staging/{run}"
    analysis, raw = analysis_rows(spark, tables), read_table(spark, tables, "raw_readings")
    lo, hi = (F.lit(f"{day.isoformat()} 00:00:00").cast("timestamp_ntz") for day in (first, last + timedelta(days=1)))
    start, end = ((day - date(1970, 1, 1)).days * 86400 for day in (first, last + timedelta(days=1)))
    in_range = {
        "analysis": (analysis.filter((F.col("observation_time") >= lo) & (F.col("observation_time") < hi)), F.to_date("observation_time"), analysis_folder),
        "raw": (raw.filter(F.col("observation_time").between(start, end - 1)), F.date_from_unix_date(F.floor(F.col("observation_time") / 86400).cast("int")), raw_folder),
    }
    days = [first + timedelta(days=i) for i in range((last - first).days + 1)]
    counts = []
    for kind, (rows, day_of, folder) in in_range.items():
        staged, empty = f"{stage}/{kind}", f"{stage}/{kind}_empty"
        dated = rows.withColumn("day", day_of)
        # Rows of a day go to one task, or to a few if they are many, so that a day has few files.
        dated.hint("rebalance", "day").write.option("partitionOverwriteMode", "static").partitionBy("day").parquet(staged)
        spark.createDataFrame([], rows.schema).write.parquet(empty)
        with_rows = {name.removeprefix("day=") for name in files.children(staged) if name.startswith("day=")}
        if with_rows:
            stored = spark.read.schema(dated.schema).parquet(staged)
            per_day = {r["day"]: r["n"] for r in stored.groupBy("day").agg(F.count(F.lit(1)).alias("n")).collect()}
        else:
            per_day = {}

        def place(day: date, staged=staged, empty=empty, folder=folder, kind=kind, with_rows=with_rows) -> None:
            new, archive = f"{staged}/day={day.isoformat()}", folder(root, day)
            if day.isoformat() not in with_rows:
                files.copy(empty, new)
            files.mark_complete(new)
            if files.exists(archive):
                files.rename(archive, f"{root}/replaced/{run}/{kind}_{day.isoformat()}")
            files.rename(new, archive)

        with ThreadPoolExecutor(max_workers=RENAMES_AT_ONCE) as pool:
            list(pool.map(place, days))
        counts.extend((kind, day, per_day.get(day, 0)) for day in days)
    files.delete(stage)
    return spark.createDataFrame(counts, COUNTS)


def archive_history(spark: SparkSession, tables: str, first_day="2024-01-01", out: str | None = None, last_day=None) -> DataFrame:
    """Backfill both archives from ``first_day``, by default the first day of the
    service, to ``last_day``: by default the latest day of the fact table or the raw
    rows, or yesterday if a stray time lies beyond it."""
    if last_day is not None:
        return archive_backfill(spark, tables, first_day, last_day, out)
    yesterday = (date.today() - timedelta(days=1) - date(1970, 1, 1)).days
    facts = read_table(spark, tables, "observation_facts").agg(F.max(F.unix_date(F.to_date("observation_time")))).first()[0]
    raw = read_table(spark, tables, "raw_readings").agg(F.max(F.floor(F.col("observation_time") / 86400))).first()[0]
    latest = max((d for d in (facts, raw) if d is not None), default=None)
    if latest is None or date(1970, 1, 1) + timedelta(days=min(latest, yesterday)) < as_date(first_day):
        return spark.createDataFrame([], COUNTS)
    return archive_backfill(spark, tables, first_day, date(1970, 1, 1) + timedelta(days=min(latest, yesterday)), out)
