"""The period analyses and the dashboard datasets on hand-written rows."""

from __future__ import annotations

from datetime import datetime

from helpers import analysis_df

from stratus.operators import analysis as ops
from stratus.operators import dashboard as dash


def T(s: str) -> datetime:
    return datetime.fromisoformat(s)


def test_period_end_date_means_midnight(spark):
    df = analysis_df(spark, [{"observation_time": T("2024-10-21 00:00:00")}, {"observation_time": T("2024-10-21 00:00:01")},
                             {"observation_time": T("2024-10-20 00:00:00")}, {"observation_time": T("2024-10-19 23:59:59")}])
    got = sorted(r.observation_id for r in ops.filter_period(df, "2024-10-20", "2024-10-21").collect())
    assert got == [1, 3]


def test_default_period_keeps_this_year_and_drops_epoch_rows(spark):
    df = analysis_df(spark, [{"observation_time": T("1970-01-01 00:00:00")}, {"observation_time": T("2024-01-01 00:00:00")}])
    assert [r.observation_id for r in ops.filter_period(df).collect()] == [2]


def test_distinct_conditions_and_empty_period(spark):
    df = analysis_df(spark, [{"weather_condition": "Clear"}, {"weather_condition": "clear"}, {"weather_condition": None}])
    assert ops.distinct_conditions(df).first().n_conditions == 2
    empty = df.filter("false")
    assert ops.distinct_conditions(empty).collect()[0].n_conditions == 0
    assert ops.approx_distinct_conditions(empty).collect()[0].n_conditions == 0
    assert ops.average_temperature(empty).count() == 0


def test_modal_condition_keeps_ties_and_orders_by_count(spark):
    rows = [{"city_name": "A", "weather_condition": c} for c in ["Clear", "Rain", "Clear", "Rain", "Mist"]]
    rows += [{"city_name": "B", "weather_condition": "Snow"}] * 3 + [{"city_name": None, "weather_condition": "Snow"}]
    out = [tuple(r) for r in ops.modal_condition(analysis_df(spark, rows)).collect()]
    assert out[0] == ("B", "Snow", 3)
    assert sorted(out[1:]) == [("A", "Clear", 2), ("A", "Rain", 2)]


def test_names_merge_and_nulls_drop(spark):
    rows = [{"city_id": 1, "city_name": "Twin", "temperature": 10.0}, {"city_id": 2, "city_name": "Twin", "temperature": 20.0},
            {"city_id": 3, "city_name": None, "temperature": 99.0}, {"city_id": 4, "city_name": "twin", "temperature": -273.15}]
    got = {r.city_name: r.avg_temperature for r in ops.average_temperature(analysis_df(spark, rows)).collect()}
    assert got == {"Twin": 15.0, "twin": -273.15}


def test_hottest_and_windiest_ties_and_nulls(spark):
    rows = [{"city_name": "A", "temperature": 30.0, "wind_speed": None}, {"city_name": "B", "temperature": 30.0, "wind_speed": None},
            {"city_name": "C", "temperature": float("nan"), "wind_speed": float("nan")}]
    df = analysis_df(spark, rows)
    assert [tuple(r) for r in ops.hottest_reading(df).collect()] == [("A", 30.0)]
    assert ops.windiest_reading(df).count() == 0


def test_widest_spread_tie_gives_nothing(spark):
    tie = [{"city_name": "A", "temp_min": 1.0, "temp_max": 3.0}, {"city_name": "B", "temp_min": 5.0, "temp_max": 7.0},
           {"city_name": "C", "temp_min": 0.0, "temp_max": 1.0}]
    assert ops.widest_temperature_spread(analysis_df(spark, tie)).count() == 0
    lead = tie + [{"city_name": "C", "temp_min": 0.0, "temp_max": 9.0}]
    assert [tuple(r) for r in ops.widest_temperature_spread(analysis_df(spark, lead)).collect()] == [("C", 5.0)]


def test_rainy_days_count_dates_and_skip_dry_cities(spark):
    rows = [{"city_name": "Wet", "rain": 0.2, "observation_time": T("2024-05-01 01:00:00")},
            {"city_name": "Wet", "rain": 1.0, "observation_time": T("2024-05-01 23:00:00")},
            {"city_name": "Wet", "rain": 0.1, "observation_time": T("2024-05-03 12:00:00")},
            {"city_name": "Dry", "rain": 0.0}]
    assert [tuple(r) for r in ops.rainy_days(analysis_df(spark, rows)).collect()] == [("Wet", 2)]


def test_spikes_are_strictly_above_threshold(spark):
    rows = [{"temperature": 40.0}, {"temperature": 40.01}, {"temperature": float("nan")}, {"temperature": None}, {"temperature": 40.01}]
    assert [r.temperature for r in ops.temperature_spikes(analysis_df(spark, rows)).collect()] == [40.01, 40.01]


def test_day_night_boundaries(spark):
    rows = [{"observation_time": T("2024-05-01 05:59:59"), "temperature": 1.0}, {"observation_time": T("2024-05-01 06:00:00"), "temperature": 2.0},
            {"observation_time": T("2024-05-01 18:59:59"), "temperature": 4.0}, {"observation_time": T("2024-05-01 19:00:00"), "temperature": 5.0}]
    got = {r.day_night: r.avg_temperature for r in ops.day_night_temperature(analysis_df(spark, rows)).collect()}
    assert got == {"Day": 3.0, "Night": 3.0}


def test_sorted_outputs(spark):
    rows = [{"city_name": "A", "wind_speed": 1.0, "clouds": 10.0}, {"city_name": "B", "wind_speed": None, "clouds": 90.0},
            {"city_name": "C", "wind_speed": 7.0, "clouds": 50.0}]
    df = analysis_df(spark, rows)
    assert [r.city_name for r in ops.max_wind_by_city(df).collect()] == ["C", "A", "B"]
    assert [r.city_name for r in ops.avg_cloud_cover(df).collect()] == ["B", "C", "A"]


def test_box_stats_quartiles_whiskers_outliers(spark):
    rows = [{"city_name": "Q", "temperature": t} for t in (1.0, 2.0, 4.0, 9.0)]
    rows += [{"city_name": "O", "temperature": t} for t in (10.0, 10.0, 11.0, 12.0, 12.0, 100.0, -50.0)]
    got = {r.city_name: r for r in dash.temperature_box_stats(analysis_df(spark, rows)).collect()}
    q = got["Q"]
    assert (q.n_readings, q.q1, q.median, q.q3, q.whisker_low, q.whisker_high, q.n_outliers) == (4, 1.75, 3.0, 5.25, 1.0, 9.0, 0)
    o = got["O"]
    assert (o.n_readings, o.median, o.whisker_low, o.whisker_high, o.n_outliers) == (7, 11.0, 10.0, 12.0, 2)


def test_approx_quartiles_within_rank_error(spark):
    temps = [float(i) / 10 for i in range(2000)]
    df = analysis_df(spark, [{"city_name": "Z", "temperature": t} for t in temps])
    r = dash.approx_temperature_quartiles(df).first()
    n = len(temps)
    for p, v in ((0.25, r.q1), (0.5, r.median), (0.75, r.q3)):
        rank = sorted(temps).index(v) + 1
        assert abs(rank - p * n) <= 0.01 * n + 1
    assert r.n_readings == n and r.q1 <= r.median <= r.q3


def test_condition_share_and_trend(spark):
    rows = [{"weather_condition": "Clear"}] * 2 + [{"weather_condition": "Rain"}] + [{"weather_condition": None}]
    share = [tuple(r) for r in dash.condition_share(analysis_df(spark, rows)).collect()]
    assert share == [("Clear", 2, 66.7), ("Rain", 1, 33.3)]
    t = [{"observation_time": T("2024-01-01 00:00:00"), "temperature": 1.0}, {"observation_time": T("2024-01-01 00:00:00"), "temperature": 2.0},
         {"observation_time": T("2024-01-02 00:00:00"), "temperature": None}]
    trend = [tuple(r) for r in dash.temperature_trend(analysis_df(spark, t)).collect()]
    assert trend == [(T("2024-01-01 00:00:00"), 1.5, 2)]


def test_metric_matrix_long_and_wide(spark):
    rows = [{"city_name": "A", "temperature": 1.0, "humidity": 10, "wind_speed": None}, {"city_name": "B", "temperature": 3.0, "humidity": 30, "wind_speed": 2.0}]
    df = analysis_df(spark, rows)
    long = {(r.metric, r.city_name): r.value for r in dash.metric_matrix(df).collect()}
    assert long[("avg_wind_speed", "A")] is None and long[("avg_temperature", "B")] == 3.0
    assert len(long) == 6
    wide = {r.metric: r.asDict() for r in dash.metric_matrix_wide(df, ["A", "B", "Missing"]).collect()}
    assert wide["avg_humidity"]["B"] == 30.0 and wide["avg_humidity"]["Missing"] is None


def test_means_keep_small_values_and_survive_infinite_ones(spark):
    rows = analysis_df(spark, [{"temp_max": 0.000049, "temp_min": 0.0, "wind_speed": float("inf")}, {"temp_max": 0.000049, "temp_min": 0.0, "wind_speed": 2.0}])
    assert ops.widest_temperature_spread(rows).first().temp_variation == 0.000049
    assert ops.city_metrics(rows).first().avg_wind_speed == 2.0


def test_period_bounds_keep_fractional_seconds(spark):
    rows = analysis_df(spark, [{}])
    assert ops.filter_period(rows, datetime(2024, 6, 1, 12, 0, 0, 500000), "2024-07-01").count() == 0


def test_wide_matrix_has_every_metric_without_readings(spark):
    wide = dash.metric_matrix_wide(analysis_df(spark, [{}]), ["Nowhere"])
    assert [tuple(r) for r in wide.collect()] == [(m, None) for m in sorted(dash.METRICS)]


def test_approximate_conditions_stay_within_five_percent(spark):
    rows = analysis_df(spark, [{"weather_condition": str(i)} for i in range(3000)])
    assert abs(ops.approx_distinct_conditions(rows).first()[0] - 3000) <= 150
