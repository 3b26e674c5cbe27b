"""Exact means over values of any size."""

from __future__ import annotations

import math
import random
from fractions import Fraction

import pytest
from helpers import payloads_df, reply
from pyspark.sql import functions as F

from stratus.functions.numeric import exact_sums, mean_2dp, mean_exact, sum_2dp_of
from stratus.operators.analysis import city_metrics
from stratus.streaming.ingest import stream_city_metrics


def _mean(spark, values, mean=mean_2dp, partitions=1):
    return spark.createDataFrame([(v,) for v in values], "v double").repartition(partitions).agg(mean("v")).first()[0]


@pytest.mark.parametrize(
    ("values", "expected"),
    [
        ([1.0, 2_000_000.0], 1_000_000.5),
        ([1.0, 1.01], 1.0),  # a half goes to the even side
        ([1_000_000.01, 1_000_000.02], 1_000_000.02),
        ([-1_234_567.89, 1_234_567.88], 0.0),
        ([999_999_999_999.99, -999_999_999_999.97, None, float("nan")], 0.01),
        ([1e300, 1e300], 1e300),
        ([1e18, -1e18, 3.0], 1.0),
        ([float("inf"), 1.0, 2.0], 1.5),
        ([None, float("nan")], None),
    ],
)
def test_values_of_any_size_count(spark, values, expected):
    assert _mean(spark, values) == expected


def test_exact_means_do_not_depend_on_partitions(spark):
    rng = random.Random(5)
    values = [round(rng.uniform(-1, 1) * 10 ** rng.randint(0, 12), 2) for _ in range(400)]
    exact = sum(map(Fraction, map(str, values))) / len(values)
    assert {_mean(spark, values, mean_exact, n) for n in (1, 3, 8)} == {float(exact)}
    total = spark.createDataFrame([(v,) for v in values], "v double").agg(*exact_sums("v")).select(sum_2dp_of(*map(F.col, ["millions", "whole", "rest", "huge", "n"]))).first()[0]
    assert math.isclose(total, float(exact * len(values)), rel_tol=1e-15)


def test_streamed_means_equal_those_of_a_batch(spark, scratch):
    rows = [(1, 200, reply(wind={"speed": 0.00504})), (2, 200, reply(wind={"speed": 0.00506})), (3, 200, reply(wind={"speed": 3e6}, name="Roma"))]
    payloads_df(spark, rows).write.parquet(f"{scratch}/landing")
    streamed = stream_city_metrics(spark, "unused", root=f"{scratch}/metrics", source=f"{scratch}/landing")
    batch = city_metrics(spark.createDataFrame([("Milano", 20.0, 40, 0.00504), ("Milano", 20.0, 40, 0.00506), ("Roma", 20.0, 40, 3e6)], "city_name string, temperature double, humidity int, wind_speed double"))
    assert sorted(map(tuple, streamed.collect())) == sorted(map(tuple, batch.collect())) == [("Milano", 20.0, 40.0, 0.01), ("Roma", 20.0, 40.0, 3e6)]
