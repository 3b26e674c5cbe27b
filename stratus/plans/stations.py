"""Which entries of the poll list mean which city, and which stations disagree with their neighbours."""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from stratus.functions.numeric import SUMS, exact_sums, mean_2dp_of, not_nan
from stratus.plans.temperatures import usable_temperatures
from stratus.session import run_folder
from stratus.sources.payloads import parse_payloads
from stratus.sources.schemas import POLL_LOCATIONS
from stratus.sources.tables import read_table

EARTH_RADIUS_KM = 6371.0
NEIGHBOUR_KM = 100.0
CELL_RADII = 4
PERIOD_HOURS = 240
CITIES_AT_ONCE = 250
PAIR_SUMS = pa.schema([("city_id", "int64"), *((name, "float64" if name == "huge" else "int64") for name in SUMS)])


def poll_verdicts(locations: DataFrame, payloads: DataFrame) -> DataFrame:
    """Poll entries with the ``city_id`` that the service answers for them and a ``verdict``.

    Of the entries answered with the same city the lowest ``location_ord`` is to
    ``keep`` and the others are ``duplicate``. Without an answer an entry is
    ``not_found`` if all its replies say so (404), else ``undecided``.
    """
    answered = parse_payloads(payloads).filter(F.col("accepted") & F.col("reply.id").isNotNull())
    cities = answered.groupBy("location_ord").agg(F.max_by("reply.id", F.struct("fetched_at", "ingest_seq")).alias("city_id"))
    found = payloads.groupBy("location_ord").agg(F.bool_and(F.col("status") == 404).alias("never_found"))
    entries = locations.join(cities, "location_ord", "left").join(found, "location_ord", "left")
    first = entries.groupBy("city_id").agg(F.min("location_ord").alias("first"))  # the null group joins nothing
    verdict = (
        F.when(F.col("city_id").isNotNull(), F.when(F.col("location_ord") == F.col("first"), "keep").otherwise("duplicate"))
        .when(F.col("never_found"), "not_found")
        .otherwise("undecided")
    )
    return entries.join(first, "city_id", "left").select(*POLL_LOCATIONS.fieldNames(), "city_id", verdict.alias("verdict"))


def clean_poll_list(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Write the poll list without duplicates and cities that the service never finds; returns all entries with their verdict."""
    root = out or run_folder(spark, "clean_poll_list")
    verdicts = poll_verdicts(read_table(spark, tables, "poll_locations"), read_table(spark, tables, "weather_payloads"))
    verdicts.write.mode("overwrite").parquet(f"{root}/verdicts")
    verdicts = spark.read.schema(verdicts.schema).parquet(f"{root}/verdicts")
    kept = verdicts.filter(F.col("verdict").isin("keep", "undecided"))
    kept.select(*POLL_LOCATIONS.fieldNames()).write.mode("overwrite").parquet(f"{root}/poll_locations.parquet")
    return verdicts


def placed(cities: DataFrame, radius_km: float = NEIGHBOUR_KM) -> DataFrame:
    """(city_id, x, y, z, cell, home): each city as a point on a unit sphere, once for every cell in which it can have neighbours.

    Cells are cubes a few radii wide, so most cities lie in one or two. In its ``home`` cell a
    city meets all its neighbours. No two distant cities are compared, and neither
    poles nor the date line need care.
    """
    lat, lon = F.radians("latitude"), F.radians("longitude")
    axes = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    reach = math.sqrt(_most_apart(radius_km))
    width = CELL_RADII * reach or 1e-9
    points = cities.filter(not_nan("latitude").isNotNull() & not_nan("longitude").isNotNull()).select("city_id", *(axis.alias(name) for name, axis in axes.items()))

    def cell(shift: float = 0.0) -> list[Column]:
        return [F.floor((F.col(name) + shift) / width) for name in axes]

    homes = points.select(F.concat_ws(" ", *cell()).alias("cell")).distinct()
    around = points.withColumn("home", F.concat_ws(" ", *cell()))
    for name, low, high in zip(axes, cell(-reach), cell(reach), strict=True):
        around = around.withColumn(f"cell_{name}", F.explode(F.sequence(low, high)))
    around = around.withColumn("cell", F.concat_ws(" ", *(f"cell_{name}" for name in axes)))
    return around.join(homes, "cell", "left_semi").select("city_id", *axes, "cell", (F.col("home") == F.col("cell")).alias("home"))


def _most_apart(radius_km: float) -> float:
    """The square of the straight distance between two points ``radius_km`` apart; a little more, so that rounding loses no pair."""
    return (2 * math.sin(min(radius_km / EARTH_RADIUS_KM, math.pi) / 2)) ** 2 * (1 + 1e-12)


def count_neighbours(hours: DataFrame, cities: DataFrame, radius_km: float = NEIGHBOUR_KM) -> DataFrame:
    """(city_id, n_neighbours): how many cities nearby have a reading in the same hour as the city, from (city_id, hour) rows.

    A city's hours are kept as bits, 64 to a number, so a whole history is small enough to meet those of all cities around.
    """
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.pmod("hour", F.lit(64)).cast("int"))
    numbers = hours.groupBy("city_id", F.floor(F.col("hour") / 64).alias("number")).agg(F.bit_or(bit).alias("bits"))
    histories = numbers.groupBy("city_id").agg(F.map_from_entries(F.collect_list(F.struct("number", "bits"))).alias("history"))
    here = histories.join(placed(cities, radius_km), "city_id")
    there = here.select("cell", *(F.col(name).alias(f"their_{name}") for name in ("city_id", "x", "y", "z", "history")))
    apart = sum(((F.col(name) - F.col(f"their_{name}")) * (F.col(name) - F.col(f"their_{name}")) for name in "xyz"), F.lit(0.0))
    met = F.exists(F.map_entries("history"), lambda e: e["value"].bitwiseAND(F.col("their_history")[e["key"]]) != 0)
    near = here.filter("home").join(there, "cell").filter((F.col("city_id") != F.col("their_city_id")) & (apart <= _most_apart(radius_km)))
    return near.filter(met).groupBy("city_id").agg(F.count("*").alias("n_neighbours"))


def _differences(most_apart: float) -> Callable[[pa.Table], pa.Table]:
    """A function that sums up, for the home cities of one cell and period, all pairs with readings of neighbours in the same hour."""

    def sum_pairs(cities: pa.Table) -> pa.Table:
        ids, home = cities["city_id"].to_numpy(), np.flatnonzero(cities["home"].to_numpy())
        points = np.stack([cities[name].to_numpy() for name in "xyz"], axis=1)
        readings = {name: cities[name].combine_chunks().flatten() for name in ("hour", *SUMS)}
        row = np.repeat(np.arange(len(ids)), cities["hour"].combine_chunks().value_lengths().to_numpy())
        hours, hour = np.unique(readings["hour"].to_numpy(), return_inverse=True)

        def grid(values: pa.Array) -> np.ndarray:
            """A row for each city, a column for each hour."""
            cells = np.zeros((len(ids), len(hours)), "float64" if pa.types.is_floating(values.type) else "int64")
            cells[row, hour] = values.fill_null(0).to_numpy(zero_copy_only=False)
            return cells

        parts = {name: grid(readings[name]) for name in SUMS if name == "n" or readings[name].null_count < len(row)}
        if "huge" in parts:
            parts["has_huge"] = grid(readings["huge"].is_valid().cast("int64"))
        # Doubles add whole numbers exactly, and much faster, as long as the sums stay below 2^53.
        addends = {name: part.astype("float64") if np.abs(part).sum(axis=0, dtype="float64").max() < 2**53 else part for name, part in parts.items()}
        home = home[np.lexsort(np.floor(points[home].T / math.sqrt(most_apart or 1)))]  # cities side by side share neighbours
        out = []
        for some in np.array_split(home, len(home) // CITIES_AT_ONCE + 1):
            apart = sum((points[some, None, axis] - points[None, :, axis]) ** 2 for axis in range(3))
            near = (apart <= most_apart) & (ids[some, None] != ids[None, :])
            others = np.flatnonzero(near.any(axis=0))
            near = near[:, others]
            around = {name: (near.astype(part.dtype) @ part[others]).astype(parts[name].dtype) for name, part in addends.items()}
            n, their_n = parts["n"][some], around["n"]
            sums = {name: (parts[name][some] * their_n - n * around[name]).sum(axis=1) for name in parts if name in SUMS}
            sums["n"] = (n * their_n).sum(axis=1)
            if "huge" in parts:
                without = (parts["has_huge"][some] * their_n + n * around["has_huge"]).sum(axis=1) == 0
                sums["huge"] = pa.array(sums["huge"], mask=without)
            columns = [sums.get(name, pa.nulls(len(some))) for name in SUMS]
            out.append(pa.table([ids[some], *columns], names=["city_id", *SUMS]).cast(PAIR_SUMS))
        return pa.concat_tables(out)

    return sum_pairs


def neighbour_check(spark: SparkSession, tables: str, radius_km: float = NEIGHBOUR_KM) -> DataFrame:
    """How far each city's temperatures lie from those of nearby cities in the same hour, on average.

    A pair is a reading of the city and one of a neighbour in the same hour.
    Readings are summed by city and hour first; from two hours' sums and counts
    follow those of all their pairs, which are never formed. The cities of a cell and
    period come together in one task, so what is shuffled grows with the readings
    and not with the number of neighbours.
    """
    hour = F.unix_date(F.to_date("observation_time")) * 24 + F.hour("observation_time")
    readings = usable_temperatures(read_table(spark, tables, "observation_facts")).select("city_id", hour.alias("hour"), "temperature")
    cities = read_table(spark, tables, "city_dim")
    period = F.floor(F.col("hour") / PERIOD_HOURS).alias("period")
    hours = readings.select("city_id", period, F.pmod("hour", F.lit(PERIOD_HOURS)).cast("smallint").alias("hour"), "temperature")
    by_hour = hours.repartition("city_id", "period").groupBy("city_id", "period", "hour").agg(*exact_sums("temperature"))
    by_period = by_hour.groupBy("city_id", "period").agg(F.collect_list(F.struct("hour", *SUMS)).alias("hours"))
    lists = by_period.select("city_id", "period", *(F.col("hours")[name].alias(name) for name in ("hour", *SUMS)))  # a list for each number takes least room
    pairs = lists.join(placed(cities, radius_km), "city_id").groupBy("cell", "period").applyInArrow(_differences(_most_apart(radius_km)), from_arrow_schema(PAIR_SUMS))
    totals = pairs.groupBy("city_id").agg(*(F.sum(name).alias(name) for name in SUMS)).filter("n > 0")
    counted = totals.join(count_neighbours(readings, cities, radius_km), "city_id")
    return counted.select("city_id", "n_neighbours", F.col("n").alias("n_pairs"), mean_2dp_of(*map(F.col, SUMS)).alias("avg_difference"))
