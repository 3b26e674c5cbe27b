"""Daily archives, backfills and CSV round trips over a small tables folder."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from stratus.plans import archive, reports
from stratus.sources.schemas import CITY_DIM, CONDITION_DIM, OBSERVATION_FACTS, POLL_LOCATIONS, RAW_READINGS


def _tables(spark, folder, facts_rows, raw_times=()):
    spark.createDataFrame(facts_rows, OBSERVATION_FACTS).write.parquet(f"{folder}/observation_facts.parquet")
    # City names below are made up for the test and include CSV-hostile text.
    cities = [(1, " Spaced, \"quoted\" ", "IT", 45.0, 9.0), (2, "line\nbreak", None, None, None)]
    spark.createDataFrame(cities, CITY_DIM).write.parquet(f"{folder}/city_dim.parquet")
    spark.createDataFrame([(800, "Clear", "clear sky"), (500, "Rain", None)], CONDITION_DIM).write.parquet(f"{folder}/condition_dim.parquet")
    raw = [tuple([i + 1] + [None] * 24 + [t] + [None] * 7) for i, t in enumerate(raw_times)]
    spark.createDataFrame(raw, RAW_READINGS).write.parquet(f"{folder}/raw_readings.parquet")
    spark.createDataFrame([], POLL_LOCATIONS).write.parquet(f"{folder}/poll_locations.parquet")
    return folder


def _fact(i, city, when, temp=1.5):
    return (i, city, 800, temp, temp, temp, temp, 50, 2.0, 10, 0.0, 5.0, when)


def test_daily_archive_overwrites_and_empties(spark, scratch):
    facts = [_fact(1, 1, datetime(2024, 3, 1, 0, 0, 0)), _fact(2, 1, datetime(2024, 3, 1, 23, 59, 59)),
             _fact(2, 1, datetime(2024, 3, 1, 23, 59, 59)), _fact(3, 2, datetime(2024, 3, 2, 0, 0, 0)), _fact(4, 9, datetime(2024, 3, 1, 5, 0, 0))]
    tables = _tables(spark, f"{scratch}/t", facts, raw_times=[1709251200, 1709337599, 1709337600, 0])
    out = f"{scratch}/archive"
    counts = {r.archive: r.row_count for r in archive.daily_archive(spark, tables, "2024-03-02", out).collect()}
    assert counts == {"analysis": 3, "raw": 2}
    again = {r.archive: r.row_count for r in archive.daily_archive(spark, tables, date(2024, 3, 2), out).collect()}
    assert again == counts
    assert spark.read.parquet(f"{out}/analysis_data/ad_2024-03-01").count() == 3
    assert archive.archive_raw_day(spark, tables, "1970-01-02", out).count() == 1
    empty_tables = _tables(spark, f"{scratch}/t2", [_fact(9, 1, datetime(2024, 5, 1))])
    assert archive.archive_analysis_day(spark, empty_tables, "2024-03-02", out).count() == 0
    assert spark.read.parquet(f"{out}/analysis_data/ad_2024-03-01").count() == 0


def test_backfill_matches_daily_archives(spark, scratch):
    facts = [_fact(1, 1, datetime(2024, 3, 1, 10)), _fact(2, 1, datetime(2024, 3, 3, 10)), _fact(3, 1, datetime(2024, 3, 3, 11))]
    tables = _tables(spark, f"{scratch}/t", facts, raw_times=[1709460000])
    out = f"{scratch}/bf"
    got = sorted((r.archive, r.day.isoformat(), r.row_count) for r in archive.archive_backfill(spark, tables, "2024-03-01", "2024-03-03", out).collect())
    assert got == [("analysis", "2024-03-01", 1), ("analysis", "2024-03-02", 0), ("analysis", "2024-03-03", 2),
                   ("raw", "2024-03-01", 0), ("raw", "2024-03-02", 0), ("raw", "2024-03-03", 1)]
    for day, n in (("2024-03-01", 1), ("2024-03-02", 0), ("2024-03-03", 2)):
        assert spark.read.parquet(f"{out}/analysis_data/ad_{day}").count() == n
    recent = sorted((r.archive, r.row_count) for r in archive.archive_history(spark, tables, "2024-03-03", out=out).collect())
    assert recent == [("analysis", 2), ("raw", 1)]


def test_csv_round_trip_keeps_text_nulls_and_numbers(spark, scratch):
    facts = [_fact(1, 1, datetime(2024, 3, 1, 1, 2, 3), temp=0.1 + 0.2), _fact(2, 2, datetime(2024, 3, 1), temp=float("nan"))]
    tables = _tables(spark, f"{scratch}/t", facts)
    back = reports.export_csv(spark, tables, prefix="weather", out=f"{scratch}/csv", now=datetime(2024, 3, 4, 5, 6, 7))
    expected = sorted(map(repr, reports.analysis_rows(spark, tables).collect()))
    assert sorted(map(repr, back.collect())) == expected
    sub = reports.export_csv(spark, tables, columns=["city_name", "observation_id"], out=f"{scratch}/csv2")
    assert sub.columns == ["city_name", "observation_id"]
    import os
    assert os.path.isdir(f"{scratch}/csv/weather_20240304_050607.csv")
    counts = {r.table_name: r.row_count for r in reports.table_browser(spark, tables, out=f"{scratch}/browser").collect()}
    assert counts == {"city_dim": 2, "condition_dim": 2, "observation_facts": 2, "analysis": 2}


def test_csv_tells_empty_text_from_null(spark, scratch):
    two = spark.createDataFrame([("", 1), (None, 2), ("a", None)], "t string, n int")
    one = spark.createDataFrame([("",), (None,), ("a",)], "t string")
    numbers = spark.createDataFrame([(1,), (None,)], "n int")
    for i, df in enumerate((two, one, numbers)):
        reports.write_csv(df, f"{scratch}/{i}")
        back = reports.read_csv(spark, f"{scratch}/{i}", df.schema)
        assert sorted(map(repr, back.collect())) == sorted(map(repr, df.collect()))


def test_backfill_runs_as_many_jobs_for_a_month_as_for_a_day(spark, scratch):
    tables = _tables(spark, f"{scratch}/tables", [_fact(i, 1, datetime(2024, 3, i)) for i in range(1, 29)], raw_times=[1709460000])
    jobs = {}
    for name, last in (("day", "2024-03-01"), ("month", "2024-03-31")):
        spark.sparkContext.setJobGroup(name, name)
        archive.archive_backfill(spark, tables, "2024-03-01", last, f"{scratch}/{name}")
        jobs[name] = len(spark.sparkContext.statusTracker().getJobIdsForGroup(name))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < jobs["month"] <= jobs["day"] + 2


def test_backfill_replaces_archives_and_ends_before_stray_times(spark, scratch):
    # A made-up raw reading has its time in milliseconds.
    tables = _tables(spark, f"{scratch}/tables", [_fact(1, 1, datetime(2024, 3, 1))], raw_times=[1709251200, 1729520151000])
    out = f"{scratch}/archive"
    for _ in range(2):
        for r in archive.archive_backfill(spark, tables, "2024-03-01", "2024-03-02", out).collect():
            folder = (archive.analysis_folder if r.archive == "analysis" else archive.raw_folder)(out, r.day)
            assert spark.read.parquet(folder).count() == r.row_count == (r.day.day == 1)
    start = date.today() - timedelta(days=3)
    assert {r.day for r in archive.archive_history(spark, tables, start.isoformat(), out).collect()} == {start + timedelta(days=i) for i in range(3)}
