"""Chart datasets of the dashboard page, over all analysis rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratus.functions.numeric import mean_2dp, mean_exact, not_nan, pct_1dp

METRICS = ["avg_temperature", "avg_humidity", "avg_wind_speed"]


def condition_share(analysis: DataFrame) -> DataFrame:
    """Pie chart: ``weather_condition, count, pct`` (one decimal), most frequent first.

    The total is a window over the aggregated rows, one per condition, so it
    never gathers more than the condition list in one task.
    """
    counts = (
        analysis.filter(F.col("weather_condition").isNotNull())
        .groupBy("weather_condition")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    total = F.sum("count").over(Window.partitionBy())
    return (
        counts.withColumn("pct", pct_1dp(F.col("count"), total))
        .select("weather_condition", "count", "pct")
        .orderBy(F.desc("count"), "weather_condition")
    )


def temperature_trend(analysis: DataFrame) -> DataFrame:
    """Line chart: ``observation_time, avg_temperature, n_readings``, all cities
    pooled, exact unrounded mean, in time order."""
    temps = analysis.select("observation_time", not_nan("temperature").alias("temperature")).filter(F.col("temperature").isNotNull())
    return (
        temps.groupBy("observation_time")
        .agg(mean_exact("temperature").alias("avg_temperature"), F.count(F.lit(1)).alias("n_readings"))
        .orderBy("observation_time")
    )


def _city_means(analysis: DataFrame) -> DataFrame:
    return (
        analysis.filter(F.col("city_name").isNotNull())
        .groupBy("city_name")
        .agg(
            mean_2dp("temperature").alias("avg_temperature"),
            mean_2dp("humidity").alias("avg_humidity"),
            mean_2dp("wind_speed").alias("avg_wind_speed"),
        )
    )


def metric_matrix(analysis: DataFrame) -> DataFrame:
    """Heat map, long form: ``metric, city_name, value`` for the three city means."""
    return _city_means(analysis).unpivot("city_name", METRICS, "metric", "value").select("metric", "city_name", "value")


def metric_matrix_wide(analysis: DataFrame, cities: list[str]) -> DataFrame:
    """Heat map, wide form: one row per metric, one column per requested city.

    The city list is an argument, as a chart asks for the cities it shows;
    a city without readings gives a null column. There is a row for every metric
    even if no requested city has readings.
    """
    long = metric_matrix(analysis.filter(F.col("city_name").isin(list(cities))))
    wide = long.groupBy("metric").pivot("city_name", list(cities)).agg(F.first("value"))
    metrics = analysis.sparkSession.createDataFrame([(m,) for m in METRICS], "metric string")
    return metrics.join(wide, "metric", "left").orderBy("metric")


def temperature_box_stats(analysis: DataFrame) -> DataFrame:
    """Box plot per city: ``n_readings, q1, median, q3, whisker_low,
    whisker_high, n_outliers``.

    Quartiles interpolate linearly at position p(n-1).  Readings are first
    collapsed to a (city, temperature, count) histogram with partial
    aggregation, so a hot city contributes one row per distinct temperature
    rather than per reading; the exact percentile then weighs each value by
    its count, and the whisker pass runs over the same histogram.
    """
    temps = analysis.filter(F.col("city_name").isNotNull()).select("city_name", not_nan("temperature").alias("t")).filter(F.col("t").isNotNull())
    return box_stats(temps.groupBy("city_name", "t").agg(F.count(F.lit(1)).alias("w")))


def box_stats(hist: DataFrame) -> DataFrame:
    """:func:`temperature_box_stats` from ``city_name, t, w``: how often a city has each temperature."""
    per_city = Window.partitionBy("city_name")
    quart = F.percentile(F.col("t"), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), F.col("w")).over(per_city)
    staged = hist.withColumn("_q", quart).select(
        "city_name",
        "t",
        "w",
        F.col("_q")[0].alias("q1"),
        F.col("_q")[1].alias("median"),
        F.col("_q")[2].alias("q3"),
    )
    iqr = F.col("q3") - F.col("q1")
    lo = F.col("q1") - iqr * 1.5
    hi = F.col("q3") + iqr * 1.5
    return staged.groupBy("city_name").agg(
        F.sum("w").cast("bigint").alias("n_readings"),
        F.first("q1").alias("q1"),
        F.first("median").alias("median"),
        F.first("q3").alias("q3"),
        F.min(F.when(F.col("t") >= lo, F.col("t"))).alias("whisker_low"),
        F.max(F.when(F.col("t") <= hi, F.col("t"))).alias("whisker_high"),
        F.sum(F.when((F.col("t") < lo) | (F.col("t") > hi), F.col("w")).otherwise(0)).cast("bigint").alias("n_outliers"),
    )


def approx_temperature_quartiles(analysis: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Per city: ``n_readings`` exactly and quartiles from a mergeable
    quantile sketch with rank error about ``1/accuracy`` of n.

    No per-city value set is buffered, so this holds for any number of
    distinct readings.
    """
    temps = analysis.filter(F.col("city_name").isNotNull()).select("city_name", not_nan("temperature").alias("t")).filter(F.col("t").isNotNull())
    q = F.percentile_approx("t", [0.25, 0.5, 0.75], accuracy)
    return temps.groupBy("city_name").agg(F.count(F.lit(1)).alias("n_readings"), q.alias("_q")).select(
        "city_name",
        "n_readings",
        F.col("_q")[0].alias("q1"),
        F.col("_q")[1].alias("median"),
        F.col("_q")[2].alias("q3"),
    )
