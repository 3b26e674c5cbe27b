"""The neighbour check against all pairs of readings, and how much it shuffles."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta
from fractions import Fraction

import pytest

from stratus.plans.stations import neighbour_check
from stratus.sources.schemas import CITY_DIM, OBSERVATION_FACTS


def _store(spark, folder, cities, readings):
    """Made-up cities (id, latitude, longitude) and readings (city, time, temperature) as tables in ``folder``."""
    spark.createDataFrame([(i, f"c{i}", "IT", lat, lon) for i, lat, lon in cities], CITY_DIM).write.parquet(f"{folder}/city_dim.parquet")
    rows = [{"observation_id": n, "city_id": c, "observation_time": t, "temperature": v, "rain": 0.0, "clouds": 0.0} for n, (c, t, v) in enumerate(readings)]
    spark.createDataFrame([tuple(row.get(f.name) for f in OBSERVATION_FACTS) for row in rows], OBSERVATION_FACTS).write.parquet(f"{folder}/observation_facts.parquet")
    return str(folder)


def _km(a, b):
    (lat, lon), (lat2, lon2) = (map(math.radians, p) for p in (a, b))
    part = math.sin((lat - lat2) / 2) ** 2 + math.cos(lat) * math.cos(lat2) * math.sin((lon - lon2) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(part)))


def _exchanged_rows(plan):
    """Rows written by all shuffles of an executed plan."""
    name = plan.getClass().getSimpleName()
    if name == "AdaptiveSparkPlanExec":
        return _exchanged_rows(plan.executedPlan())
    if name.endswith("QueryStageExec"):
        return _exchanged_rows(plan.plan())
    own = plan.metrics().apply("shuffleRecordsWritten").value() if name == "ShuffleExchangeExec" else 0
    return own + sum(_exchanged_rows(plan.children().apply(i)) for i in range(plan.children().size()))


@pytest.mark.parametrize("radius", [0.0, 100.0, 3000.0, 30_000.0])
def test_neighbour_check_equals_all_pairs(spark, tmp_path, radius):
    rng = random.Random(4)
    around = [(45.0, 9.0), (89.9, 0.0), (-10.0, 179.9), (-10.0, -179.9), (45.0, 10.5)]
    places = {i: (min(90.0, lat + rng.uniform(-0.6, 0.6)), lon + rng.uniform(-0.05, 0.05)) for i, (lat, lon) in enumerate(around * 6)}
    places[30] = places[0]
    starts = [datetime(1969, 12, 31, 20), datetime(2024, 3, 10)]  # the second day lacks an hour in some time zones
    values = [20.5, -3.25, 0.123456789012, 2_000_000.25, 11.0]
    readings = [(rng.randrange(32), rng.choice(starts) + timedelta(minutes=rng.randrange(60 * 12)), rng.choice(values)) for _ in range(600)]
    readings = [r for r in readings if r[1] != datetime(1970, 1, 1)]
    expected = {}
    for city, time, value in readings:
        for other, time2, value2 in readings:
            if city != other and city in places and other in places and time.replace(minute=0) == time2.replace(minute=0) and _km(places[city], places[other]) <= radius:
                near, differences = expected.setdefault(city, (set(), []))
                near.add(other)
                differences.append(Fraction(str(value)) - Fraction(str(value2)))
    got = neighbour_check(spark, _store(spark, tmp_path, [(i, *p) for i, p in places.items()], readings), radius).collect()
    assert {r.city_id: tuple(r)[1:] for r in got} == {c: (len(near), len(d), float(round(sum(d) / len(d), 2))) for c, (near, d) in expected.items()}


def test_shuffled_rows_grow_with_the_readings_not_with_the_neighbours(spark, tmp_path):
    cities = [(i, 45.0 + i / 1000, 9.0) for i in range(100)]
    readings = [(i, datetime(2024, 6, 1, hour), 20.0) for i in range(100) for hour in range(20)]
    tables = _store(spark, tmp_path, cities, readings)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for tables too large to broadcast
    try:
        plan = neighbour_check(spark, tables)._jdf.queryExecution().executedPlan()
        assert len(plan.executeCollect()) == 100
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert _exchanged_rows(plan) < 10 * len(readings)
