"""The weather store: base tables plus appended layers and versioned snapshots.

Layout under ``root`` (any Hadoop-compatible URI):

* ``raw_readings/g=<g>/obs_date=<d>/batch_id=<b>/`` and the same for
  ``observation_facts``: appended rows.  Each batch overwrites only its own
  partitions, so a replayed batch replaces its output instead of doubling it.
  ``g`` counts the merges of small files (:mod:`stratus.plans.compaction`);
  ``<layer>_days/v=<n>/`` names the folders that hold the rows of each date
  up to merge ``n``, and later loads go to ``g=<n>``.
* ``quarantine/batch_id=<b>/``: rejected replies with their reason.
* ``city_dim/v=<n>/``, ``condition_dim/v=<n>/``: whole snapshots.
* ``analysis/v=<n>/``: which folder ``analysis_months/v=<k>/obs_month=<m>/``
  holds each month of the analysis table, so that a new version rewrites only
  the months that changed.

Readers take the newest version whose ``_SUCCESS`` marker exists, so they see an
old or a new snapshot, never a partial one.

The base tables (the folder the store starts from) are read in place and
never copied: facts and raw rows are the base rows plus the appended layers,
and version 0 of each dimension is the base dimension.

Several runs can write snapshots at a time: a run claims a version number by
creating a file that only one run can create, and builds its version again if
another run has committed one meanwhile.  Batches of loads need ids of their own,
so a store takes one stream, whose ids are its micro-batch numbers.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratus.sources.schemas import (
    ANALYSIS,
    CITY_DIM,
    CONDITION_DIM,
    FACT_COLUMNS,
    OBSERVATION_FACTS,
    RAW_COLUMNS,
    RAW_READINGS,
)
from stratus.sources.tables import read_table

LAYER_PARTS = [T.StructField("obs_date", T.DateType()), T.StructField("batch_id", T.LongType())]
LAYERS = {"observation_facts": OBSERVATION_FACTS, "raw_readings": RAW_READINGS}
KEPT_VERSIONS = 2  # a replayed micro-batch needs the version before its own
SEQ_FIELD = T.StructField("source_seq", T.LongType())
SNAPSHOTS = ("city_dim", "condition_dim", "analysis", "whole_facts")

# Which version's folder holds a month, and the dimension versions it was last joined with.
MONTHS = T.StructType([T.StructField("month", T.StringType())] + [T.StructField(c, T.LongType()) for c in ("data_version", "city_version", "condition_version")])
# A folder below the root that holds rows of a date from before the last merge.
DAYS = T.StructType([T.StructField("obs_date", T.StringType()), T.StructField("folder", T.StringType())])


class Files:
    """Listing, markers and renames through the Hadoop file system of the session."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _fs(self, path: str):
        p = self._jvm.org.apache.hadoop.fs.Path(path)
        return p, p.getFileSystem(self._conf)

    def exists(self, path: str) -> bool:
        p, fs = self._fs(path)
        return bool(fs.exists(p))

    def is_folder(self, path: str) -> bool:
        p, fs = self._fs(path)
        return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())

    def children(self, path: str) -> list[str]:
        p, fs = self._fs(path)
        if not fs.exists(p):
            return []
        return [s.getPath().getName() for s in fs.listStatus(p)]

    def rename(self, path: str, to: str) -> None:
        """Move a file or folder to a path that doesn't exist yet, making the folders above it."""
        source, fs = self._fs(path)
        target, _ = self._fs(to)
        fs.mkdirs(target.getParent())
        if not fs.rename(source, target):
            raise OSError(f"could not rename {path} to {to}")

    def create_new(self, path: str) -> bool:
        """Create an empty file; false if it exists, so that of several runs only one succeeds."""
        p, fs = self._fs(path)
        try:
            fs.create(p, False).close()
        except Py4JJavaError:
            if fs.exists(p):
                return False
            raise
        return True

    def copy(self, path: str, to: str) -> None:
        source, fs = self._fs(path)
        target, _ = self._fs(to)
        self._jvm.org.apache.hadoop.fs.FileUtil.copy(fs, source, fs, target, False, self._conf)

    def mark_complete(self, folder: str) -> None:
        """Add the marker that Spark leaves in a folder it has written."""
        marker, fs = self._fs(f"{folder}/_SUCCESS")
        fs.create(marker, True).close()

    def delete(self, path: str) -> None:
        p, fs = self._fs(path)
        if fs.exists(p):
            fs.delete(p, True)


class WeatherStore:
    """Tables of one weather service deployment.

    Snapshot versions that this object wrote are deleted once two newer ones
    exist and they are ``keep_hours`` old, so that their readers can finish.
    Versions left by earlier runs are never deleted here.
    """

    def __init__(self, spark: SparkSession, root: str, base: str | None = None, keep_hours: float = 3.0):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base = base
        self.files = Files(spark)
        self.keep_hours = keep_hours
        self._made: dict[tuple[str, int], float] = {}
        self._months_made: dict[tuple[int, str], float] = {}

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    # ---- appended layers -------------------------------------------------
    def loads_path(self, name: str) -> str:
        """Folder that takes new loads of a layer."""
        return self.path(f"{name}/g={self.latest_version(f'{name}_days') or 0}")

    def layer_parts(self, name: str) -> list[DataFrame]:
        """The rows of a layer with ``obs_date`` and ``batch_id``: those loaded since its last merge, and those before.

        ``batch_id`` is null in merged files. A part is one file scan.
        """
        version, folders = self.latest_version(f"{name}_days"), []
        if version is not None:
            folders = [r["folder"] for r in self.read_version(f"{name}_days", version, DAYS).select("folder").collect()]  # a row a date
        if any(c.startswith("obs_date=") for c in self.files.children(self.loads_path(name))):
            folders.append(self.loads_path(name).removeprefix(f"{self.root}/"))
        parts = []
        for kind, keys in (("g", LAYER_PARTS), ("v", [LAYER_PARTS[0], T.StructField("part", T.IntegerType())])):
            paths = [self.path(f) for f in folders if f.startswith(f"{name}/{kind}=")]
            if paths:
                schema = T.StructType([*LAYERS[name].fields, T.StructField(kind, T.LongType()), *keys])
                rows = self.spark.read.schema(schema).option("basePath", self.path(name)).parquet(*paths)
                parts.append(rows if kind == "g" else rows.withColumn("batch_id", F.lit(None).cast("bigint")))
        return parts

    def _layer(self, name: str) -> DataFrame | None:
        columns = [*LAYERS[name].fieldNames(), "obs_date", "batch_id"]
        parts = [p.select(*columns) for p in self.layer_parts(name)]
        return reduce(DataFrame.unionByName, parts) if parts else None

    def appended_facts(self) -> DataFrame | None:
        return self._layer("observation_facts")

    def appended_raw(self) -> DataFrame | None:
        return self._layer("raw_readings")

    def facts(self, months: list[int] | None = None) -> DataFrame:
        """All fact rows: base facts plus every appended batch; with ``months``
        (numbers as :func:`month_number` gives) only those of these months."""
        parts = []
        if self.base:
            parts.append(_in_months(read_table(self.spark, self.base, "observation_facts"), "observation_time", months))
        layer = self.appended_facts()
        if layer is not None:
            parts.append(_in_months(layer, "obs_date", months).select(*FACT_COLUMNS))
        return _union(self.spark, parts, OBSERVATION_FACTS)

    def raw(self) -> DataFrame:
        """All raw landed rows: base rows plus every appended batch."""
        parts = []
        if self.base:
            parts.append(read_table(self.spark, self.base, "raw_readings"))
        layer = self.appended_raw()
        if layer is not None:
            parts.append(layer.select(*RAW_COLUMNS))
        return _union(self.spark, parts, RAW_READINGS)

    def write_layer(self, rows: DataFrame, name: str) -> None:
        """Overwrite this batch's partitions of an appended layer (rows carry
        ``obs_date`` and ``batch_id``).

        Rows of a date go to one task, or to a few if they are many, so that a
        date gets few files. Within a file they lie in the order of their ids, so
        that a search for ids reads few row groups.
        """
        key = LAYERS[name].fieldNames()[0]
        (
            rows.hint("rebalance", "obs_date")
            .sortWithinPartitions("obs_date", "batch_id", key)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("obs_date", "batch_id")
            .parquet(self.loads_path(name))
        )

    # ---- quarantine ------------------------------------------------------
    QUARANTINE = T.StructType(
        [
            T.StructField("ingest_seq", T.LongType()),
            T.StructField("status", T.IntegerType()),
            T.StructField("body", T.StringType()),
            T.StructField("reject_reason", T.StringType()),
            T.StructField("batch_id", T.LongType()),
        ]
    )

    def quarantine(self) -> DataFrame | None:
        path = self.path("quarantine")
        if not any(c.startswith("batch_id=") for c in self.files.children(path)):
            return None
        return self.spark.read.schema(self.QUARANTINE).parquet(path)

    def write_quarantine(self, rows: DataFrame) -> None:
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(self.path("quarantine"))

    # ---- versioned snapshots ---------------------------------------------
    def versions(self, name: str) -> list[int]:
        """Committed versions of a snapshot table, ascending."""
        out = []
        for child in self.files.children(self.path(name)):
            if child.startswith("v=") and self.files.exists(f"{self.path(name)}/{child}/_SUCCESS"):
                out.append(int(child[2:]))
        return sorted(out)

    def latest_version(self, name: str, below: int | None = None) -> int | None:
        vs = [v for v in self.versions(name) if below is None or v < below]
        return vs[-1] if vs else None

    def write_version(self, df: DataFrame, name: str, version: int, partition_by: str | None = None) -> None:
        """Write a whole snapshot; it becomes visible when its marker lands.

        Static overwrite replaces the whole version folder (a replay rewrites
        it) and leaves the ``_SUCCESS`` marker readers wait for, whatever the
        session's overwrite mode.
        """
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
        if partition_by:
            writer = writer.partitionBy(partition_by)
        writer.parquet(f"{self.path(name)}/v={version}")
        self._made[name, version] = time.monotonic()
        old = [v for v in self.versions(name)[:-KEPT_VERSIONS] if (name, v) in self._made and time.monotonic() - self._made[name, v] >= self.keep_hours * 3600]
        for v in old:
            self.files.delete(f"{self.path(name)}/v={v}")
            del self._made[name, v]

    def read_version(self, name: str, version: int, schema: T.StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.path(name)}/v={version}")

    def _dimension(self, name: str, schema: T.StructType, below: int | None) -> DataFrame:
        v = self.latest_version(name, below)
        if v is not None:
            return self.read_version(name, v, T.StructType(schema.fields + [SEQ_FIELD]))
        if self.base:
            return read_table(self.spark, self.base, name).withColumn("source_seq", F.lit(None).cast("bigint"))
        return self.spark.createDataFrame([], T.StructType(schema.fields + [SEQ_FIELD]))

    def cities(self, below: int | None = None) -> DataFrame:
        """Newest committed city dimension (with ``source_seq``), optionally
        the newest one older than version ``below``."""
        return self._dimension("city_dim", CITY_DIM, below)

    def conditions(self, below: int | None = None) -> DataFrame:
        """Newest committed condition dimension (with ``source_seq``)."""
        return self._dimension("condition_dim", CONDITION_DIM, below)

    def analysis(self, with_date: bool = False) -> DataFrame:
        """Newest committed analysis table (19 columns).

        The table is partitioned by ``obs_month``, the first day of the
        month of ``observation_time`` (a dozen folders a year, each large);
        with ``with_date`` that column is kept, and
        :func:`stratus.operators.analysis.filter_period` then prunes the
        table to the period's months.
        """
        schema = T.StructType(ANALYSIS.fields + [T.StructField("obs_month", T.DateType())])
        version = self.latest_version("analysis")
        months = [] if version is None else self.read_version("analysis", version, MONTHS).collect()
        folders = [self.path(f"analysis_months/v={m['data_version']}/{m['month']}") for m in months]
        if folders:
            reader = self.spark.read.schema(T.StructType([*schema.fields, T.StructField("v", T.LongType())]))
            rows = reader.option("basePath", self.path("analysis_months")).parquet(*folders).drop("v")
        else:
            rows = self.spark.createDataFrame([], schema)
        return rows if with_date else rows.select(*ANALYSIS.fieldNames())

    def dimension_versions(self) -> tuple[int | None, int | None]:
        """The newest versions of the city and the condition dimension."""
        return self.latest_version("city_dim"), self.latest_version("condition_dim")

    def write_analysis(self, rows: DataFrame, version: int, dimensions: tuple[int | None, int | None], before: int | None = None, replaced: list[str] | None = None) -> None:
        """Write analysis rows, joined to the given dimension versions, as a new version of the table.

        With ``before``, an earlier version, its months stay as they are but for
        those in ``replaced`` (names of month folders), whose rows are given.
        """
        dated = rows.withColumn("obs_month", F.trunc(F.to_date("observation_time"), "month"))
        data = f"{self.path('analysis_months')}/v={version}"
        spread = dated.hint("rebalance", "obs_month").sortWithinPartitions("obs_month", "observation_time")
        spread.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("obs_month").parquet(data)
        months = [(name, version, *dimensions) for name in self.files.children(data) if name.startswith("obs_month=")]
        if before is not None:
            months += [(m["month"], m["data_version"], *dimensions) for m in self.read_version("analysis", before, MONTHS).collect() if m["month"] not in replaced]
        self.write_version(self.spark.createDataFrame(months, MONTHS).coalesce(1), "analysis", version)
        for name, made in [*self._months_made.items()]:
            if time.monotonic() - made >= self.keep_hours * 3600 and name not in {(v, month) for month, v, *_ in months}:
                self.files.delete(f"{self.path('analysis_months')}/v={name[0]}/{name[1]}")
                del self._months_made[name]
        self._months_made |= {(version, name): time.monotonic() for name, v, *_ in months if v == version}

    def next_version(self) -> int:
        """One above every snapshot version of the store, committed or claimed."""
        vs = [v for name in SNAPSHOTS for v in self.versions(name)] + [int(c) for c in self.files.children(self.path("_claims"))]
        return max(vs, default=0) + 1

    def claim_version(self) -> int:
        """A version number that no other run gets, even one that asks at the same time."""
        version = self.next_version()
        while not self.files.create_new(self.path(f"_claims/{version}")):
            version += 1
        return version

    def commit(self, name: str, write: Callable[[int | None, int], None], version: int | None = None) -> int:
        """Build a new version of snapshot ``name`` from the newest one; returns its number.

        ``write`` gets the number of the newest version, if any, and the new one's.
        If another run has committed a version meanwhile, it is called again with
        that one, so that neither run's changes are lost. ``version`` is a claimed
        number, used unless a higher one is there.
        """
        own: set[int] = set()
        while True:
            known = set(self.versions(name)) - own
            if version is None or version < max(known, default=0):
                version = self.claim_version()
            write(max(known, default=None), version)
            own.add(version)
            if set(self.versions(name)) - own <= known:
                return version
            version = None


def month_number(day: Column) -> Column:
    """Months since year 0, which also holds months that Python's dates don't reach."""
    return F.year(day) * 12 + F.month(day) - 1


def _in_months(rows: DataFrame, column: str, months: list[int] | None) -> DataFrame:
    """Rows whose date or time lies in one of ``months``, as ranges that reach the scan."""
    if months is None:
        return rows

    def first_day(month: int) -> Column:
        return F.make_date(F.lit(month // 12), F.lit(month % 12 + 1), F.lit(1)).cast(rows.schema[column].dataType)

    starts = [m for m in months if m - 1 not in months]
    ends = [m for m in months if m + 1 not in months]
    ranges = [(F.col(column) >= first_day(a)) & (F.col(column) < first_day(b + 1)) for a, b in zip(sorted(starts), sorted(ends), strict=True)]
    return rows.filter(reduce(Column.__or__, ranges, F.lit(False)))


def _union(spark: SparkSession, parts: list[DataFrame], schema: T.StructType) -> DataFrame:
    if not parts:
        return spark.createDataFrame([], schema)
    cols = [f.name for f in schema.fields]
    return reduce(lambda a, b: a.unionByName(b), [p.select(*cols) for p in parts])
