"""Merging the small files that loads leave in the appended layers.

Every load adds a file to each date it has rows for, so a date of hourly loads has a
few dozen, and scans of long periods spend their time opening files. A merge writes
the rows of such dates into as few files as their size allows, in folders of their
own, and then commits one list of the folders that hold each date. Readers take the
newest list, so they see a date's old files or its new ones. Replaced files stay
where they are until your own retention rule removes them.

Merge between loads: a load that began before a merge and ends after it writes to a
folder that readers no longer look into.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.plans.store import DAYS, LAYERS, WeatherStore

MAX_FILE_SIZE = 128 * 1024 * 1024


def layer_days(store: WeatherStore, name: str) -> DataFrame | None:
    """``obs_date, files, bytes, row_count`` of a layer. Only file footers are read."""
    parts = [p.select("obs_date", "_metadata.file_path", "_metadata.file_size") for p in store.layer_parts(name)]
    if not parts:
        return None
    files = reduce(DataFrame.unionByName, parts).groupBy("obs_date", "file_path").agg(F.max("file_size").alias("bytes"), F.count("*").alias("rows"))
    return files.groupBy("obs_date").agg(F.count("*").alias("files"), F.sum("bytes").alias("bytes"), F.sum("rows").alias("row_count"))


def compact_layer(store: WeatherStore, name: str, max_file_size: int = MAX_FILE_SIZE) -> DataFrame:
    """Merge the files of every date of a layer that has more than its size needs.

    Returns ``layer, day, row_count, files_before, files_after`` for every date.
    Dates with no more files than needed are not rewritten, so a second run
    changes nothing. Rows keep their ids, so a load repeated later finds them.
    """
    schema = "layer string, day date, row_count bigint, files_before bigint, files_after bigint"
    days = layer_days(store, name)
    if days is None:
        return store.spark.createDataFrame([], schema)
    version = store.claim_version()
    report = store.path(f"_merges/{version}")
    days.withColumn("parts", F.greatest(F.ceil(F.col("bytes") / max_file_size), F.lit(1)).cast("int")).write.parquet(report)
    before = store.spark.read.parquet(report)
    crowded = before.filter("files > parts")
    if not crowded.isEmpty():
        store.commit(f"{name}_days", lambda _, number: _merge(store, name, crowded.select("obs_date", "parts"), number), version)
    after = layer_days(store, name).select("obs_date", F.col("files").alias("files_after"), "row_count")
    joined = before.select(F.col("obs_date").alias("day"), F.col("files").alias("files_before")).join(after, F.col("day").eqNullSafe(F.col("obs_date")))
    return joined.select(F.lit(name).alias("layer"), "day", "row_count", "files_before", "files_after")


def _merge(store: WeatherStore, name: str, crowded: DataFrame, version: int) -> None:
    """Write the rows of the crowded dates anew, a file for each part of a date, and list the folders of all dates."""
    key, columns = LAYERS[name].fieldNames()[0], LAYERS[name].fieldNames()
    rows = reduce(DataFrame.unionByName, [p.select("obs_date", *columns) for p in store.layer_parts(name)])
    dated = rows.join(crowded.withColumnRenamed("obs_date", "day"), F.col("obs_date").eqNullSafe(F.col("day"))).drop("day")
    parted = dated.withColumn("part", F.pmod(F.xxhash64(key), F.col("parts")).cast("int")).drop("parts")
    data = f"{name}/v={version}"
    spread = parted.repartition("obs_date", "part").sortWithinPartitions("obs_date", "part", key)
    spread.write.option("partitionOverwriteMode", "static").partitionBy("obs_date", "part").parquet(store.path(data))

    merged = {c for c in store.files.children(store.path(data)) if c.startswith("obs_date=")}
    folders = [(day, f"{data}/{day}") for day in merged]
    earlier = store.latest_version(f"{name}_days")
    if earlier is not None:
        folders += [tuple(r) for r in store.read_version(f"{name}_days", earlier, DAYS).collect() if r["obs_date"] not in merged]
    loads = store.loads_path(name)
    small = [c for c in store.files.children(loads) if c.startswith("obs_date=") and c not in merged]
    folders += [(day, f"{loads.removeprefix(f'{store.root}/')}/{day}") for day in small]
    store.write_version(store.spark.createDataFrame(folders, DAYS).coalesce(1), f"{name}_days", version)


def compact_layers(store: WeatherStore, max_file_size: int = MAX_FILE_SIZE) -> DataFrame:
    """:func:`compact_layer` for the facts and the raw rows."""
    return reduce(DataFrame.unionByName, [compact_layer(store, name, max_file_size) for name in LAYERS])
