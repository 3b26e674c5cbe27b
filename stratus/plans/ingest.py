"""The hourly ingest: quarantine, raw landing, dimension upserts, fact append,
analysis rebuild; plus each step as its own job over a tables folder.

Every job here is idempotent: a batch overwrites only its own partitions or
its own snapshot version, and rows whose key the store already holds are
removed with an anti-join restricted to the batch's key range and dates, so
the existing tables are pruned to the few partitions and row groups a batch
can touch instead of being scanned whole.
"""

from __future__ import annotations

import time
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratus.operators.model import denormalize, dimension_columns, upsert_cities, upsert_conditions
from stratus.operators.readings import facts_from_raw, normalize_readings, with_fact_date
from stratus.plans.store import MONTHS, WeatherStore, month_number
from stratus.session import run_folder
from stratus.sources.payloads import flat_fields, flatten_payloads, validate_payloads, with_obs_date
from stratus.sources.schemas import FACT_COLUMNS, RAW_COLUMNS, RAW_READINGS
from stratus.sources.tables import read_table

STAGED = T.StructType(
    [
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("reject_reason", T.StringType()),
        T.StructField("accepted", T.BooleanType()),
    ]
    + RAW_READINGS.fields
)


def stage_payloads(payloads: DataFrame, path: str) -> DataFrame:
    """Validate and flatten a batch once, write it to ``path`` and read it back.

    Rejected rows keep their body for the quarantine; accepted rows carry
    their 33 raw values.  The written copy cuts the lineage, so the JSON is
    parsed once however many tables the batch feeds.
    """
    v = validate_payloads(payloads)
    staged = v.select(
        "status",
        F.when(~F.col("accepted"), F.col("body")).alias("body"),
        "reject_reason",
        "accepted",
        F.col("ingest_seq"),
        *flat_fields(F.col("reply")),
    )
    staged.write.mode("overwrite").parquet(path)
    return payloads.sparkSession.read.schema(STAGED).parquet(path)


def _existing_keys(
    base: DataFrame | None,
    layer: DataFrame | None,
    key: str,
    lo: int,
    hi: int,
    days: tuple[int, int],
    batch_id: int,
) -> DataFrame | None:
    """Keys already stored in ``[lo, hi]``, other batches only; the bounds
    reach the Parquet scans as pushed filters and the days prune partitions."""
    parts = []
    if base is not None:
        parts.append(base.filter(F.col(key).between(lo, hi)).select(key))
    if layer is not None:
        parts.append(
            layer.filter(F.unix_date("obs_date").between(*days) & ~F.col("batch_id").eqNullSafe(batch_id) & F.col(key).between(lo, hi)).select(key)
        )
    if not parts:
        return None
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _anti(rows: DataFrame, keys: DataFrame | None, key: str) -> DataFrame:
    return rows if keys is None else rows.join(keys, key, "left_anti")


def batch_bounds(accepted: DataFrame) -> tuple[int, int, tuple[int, int]] | None:
    """Smallest and greatest ``ingest_seq`` of a batch, and
    its first and last UTC day as numbers: a stray reply can lie beyond the years
    that Python's dates hold."""
    stats = with_obs_date(accepted).agg(
        F.min("ingest_seq").alias("lo"), F.max("ingest_seq").alias("hi"), F.min(F.unix_date("obs_date")).alias("first"), F.max(F.unix_date("obs_date")).alias("last")
    ).first()
    if stats["lo"] is None:
        return None
    return stats["lo"], stats["hi"], (stats["first"], stats["last"])


def not_landed(rows: DataFrame, stored: DataFrame, key: str) -> DataFrame:
    """``rows`` whose key ``stored`` lacks; only the rows' key range of it is read."""
    lo, hi = rows.agg(F.min(key), F.max(key)).first()
    return rows if lo is None else _anti(rows, stored.filter(F.col(key).between(lo, hi)).select(key), key)


def quarantine_batch(store: WeatherStore, staged: DataFrame, batch_id: int) -> None:
    """Write the batch's rejects not already quarantined by another batch."""
    rejects = staged.filter(~F.col("accepted")).select("ingest_seq", "status", "body", "reject_reason")
    q = store.quarantine()
    if q is not None:
        rejects = not_landed(rejects, q.filter(F.col("batch_id") != batch_id), "ingest_seq")
    store.write_quarantine(rejects.withColumn("batch_id", F.lit(batch_id).cast("bigint")))


def land_raw_batch(store: WeatherStore, accepted: DataFrame, batch_id: int, bounds) -> None:
    """Append the batch's raw rows (by name, Kelvin and epoch seconds kept)
    that the store does not hold yet."""
    lo, hi, days = bounds
    base = read_table(store.spark, store.base, "raw_readings") if store.base else None
    keys = _existing_keys(base, store.appended_raw(), "ingest_seq", lo, hi, days, batch_id)
    new_raw = _anti(with_obs_date(accepted), keys, "ingest_seq")
    store.write_layer(new_raw.withColumn("batch_id", F.lit(batch_id).cast("bigint")), "raw_readings")


def merge_dimension(store: WeatherStore, name: str, rows: DataFrame, version: int | None = None) -> int:
    """Merge raw rows into a dimension as its next version; returns the version."""

    def write(before: int | None, version: int) -> None:
        below = None if before is None else before + 1
        merged = upsert_cities(store.cities(below), rows) if name == "city_dim" else upsert_conditions(store.conditions(below), rows)
        store.write_version(merged, name, version)

    return store.commit(name, write, version)


def append_facts_batch(store: WeatherStore, accepted: DataFrame, batch_id: int, bounds) -> None:
    """Append the batch's facts whose ``observation_id`` the store does not hold."""
    lo, hi, days = bounds
    base = read_table(store.spark, store.base, "observation_facts") if store.base else None
    keys = _existing_keys(base, store.appended_facts(), "observation_id", lo, hi, days, batch_id)
    facts = with_fact_date(facts_from_raw(accepted, deduplicate=False))
    store.write_layer(_anti(facts, keys, "observation_id").withColumn("batch_id", F.lit(batch_id).cast("bigint")), "observation_facts")


def load_batch(store: WeatherStore, payloads: DataFrame, batch_id: int, rebuild_analysis: bool = True) -> DataFrame:
    """Load one batch of landed replies into ``store``; returns the facts it appended.

    Order: quarantine, raw landing, both dimensions, facts, analysis, so the
    analysis join never drops a fact whose city arrived in the same batch.
    Replaying the same ``batch_id`` (as a restarted stream does) rewrites the
    same partitions, and merges the same rows into the dimensions, which changes nothing.
    """
    version = store.claim_version()
    staging = store.path(f"_staging/batch_id={batch_id}")
    staged = stage_payloads(payloads, staging)
    accepted = staged.filter(F.col("accepted")).select(*RAW_COLUMNS)
    bounds = batch_bounds(accepted)
    # Quarantine, raw landing and the two dimension versions are independent
    # writes; they are submitted together so the cluster runs them side by side.
    steps = [lambda: quarantine_batch(store, staged, batch_id)]
    if bounds is not None:
        steps += [
            lambda: land_raw_batch(store, accepted, batch_id, bounds),
            lambda: merge_dimension(store, "city_dim", accepted, version),
            lambda: merge_dimension(store, "condition_dim", accepted, version),
        ]
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        for done in [pool.submit(step) for step in steps]:
            done.result()
    if bounds is not None:
        append_facts_batch(store, accepted, batch_id, bounds)
    if rebuild_analysis:
        refresh_analysis_table(store, batch_id, version)
    store.files.delete(staging)
    return appended_facts(store, batch_id)


def appended_facts(store: WeatherStore, batch_id: int | None = None) -> DataFrame:
    """Facts appended to ``store`` (by one batch, or by all batches)."""
    layer = store.appended_facts()
    if layer is None:
        return store.spark.createDataFrame([], store.facts().schema)
    if batch_id is not None:
        layer = layer.filter(F.col("batch_id") == batch_id)
    return layer.select(*FACT_COLUMNS)


def _analysis_of(store: WeatherStore, facts: DataFrame, dimensions: tuple[int | None, int | None]) -> DataFrame:
    """Facts joined to the given versions of both dimensions."""
    cities, conditions = (None if v is None else v + 1 for v in dimensions)
    return denormalize(facts, dimension_columns(store.cities(cities), "city"), dimension_columns(store.conditions(conditions), "condition"))


def rebuild_analysis_table(store: WeatherStore) -> DataFrame:
    """Replace the analysis table with all facts joined to the current
    dimensions, as a new version; returns the table."""

    def write(before: int | None, version: int) -> None:
        dimensions = store.dimension_versions()
        store.write_analysis(_analysis_of(store, store.facts(), dimensions), version, dimensions)

    store.commit("analysis", write)
    return store.analysis()


def changed_months(store: WeatherStore, batch_id: int, before: int, dimensions: tuple[int | None, int | None]) -> DataFrame | None:
    """(number, name) of the months whose analysis rows differ from version ``before`` once a batch is loaded.

    These are the months of the batch's facts, and those with facts of a city or
    condition whose row is new or has changed up to the given ``dimensions``. None
    if the dimensions of ``before`` are gone.
    """
    joined = store.read_version("analysis", before, MONTHS).select("city_version", "condition_version").first()
    found = [appended_facts(store, batch_id).select("observation_time")]
    if joined is None:
        return None
    for kind, key, read, old, new in (("city", "city_id", store.cities, joined[0], dimensions[0]), ("condition", "weather_id", store.conditions, joined[1], dimensions[1])):
        if new == old:
            continue
        if old is not None and old not in store.versions(f"{kind}_dim"):
            return None
        changed = dimension_columns(read(new + 1), kind).subtract(dimension_columns(read((old or 0) + 1), kind)).select(key)
        if not changed.isEmpty():
            found.append(store.facts().join(changed, key, "left_semi").select("observation_time"))
    month = F.trunc(F.to_date("observation_time"), "month")
    return reduce(DataFrame.unionByName, found).select(month_number(month).alias("number"), F.concat(F.lit("obs_month="), month.cast("string")).alias("name")).distinct()


def refresh_analysis_table(store: WeatherStore, batch_id: int, version: int | None = None) -> None:
    """Bring the analysis table up to date with a loaded batch, rewriting only the months that change."""

    def write(before: int | None, version: int) -> None:
        dimensions = store.dimension_versions()
        months = None if before is None else changed_months(store, batch_id, before, dimensions)
        if months is None:
            store.write_analysis(_analysis_of(store, store.facts(), dimensions), version, dimensions)
            return
        changed = months.collect()  # a row a month
        facts = store.facts([m["number"] for m in changed])
        store.write_analysis(_analysis_of(store, facts, dimensions), version, dimensions, before, [m["name"] for m in changed])

    store.commit("analysis", write, version)


def new_batch_id() -> int:
    """A batch id for a one-off batch run: epoch milliseconds."""
    return time.time_ns() // 1_000_000


# ---- jobs over a tables folder ------------------------------------------


def _store(spark: SparkSession, tables: str, job: str, root: str | None) -> WeatherStore:
    return WeatherStore(spark, root or run_folder(spark, job), base=tables)


def hourly_ingest_batch(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """Load ``weather_payloads`` of ``tables`` into a store (``root``, or a new
    run folder under the shared root) and return the appended facts."""
    store = _store(spark, tables, "hourly_ingest_batch", root)
    return load_batch(store, read_table(spark, tables, "weather_payloads"), new_batch_id())


def validate_payloads_job(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """Split landed replies into accepted and rejected, quarantine the rejects
    under ``root``, and return ``ingest_seq, status, accepted, reject_reason``."""
    store = _store(spark, tables, "validate_payloads", root)
    batch_id = new_batch_id()
    staged = stage_payloads(read_table(spark, tables, "weather_payloads"), store.path(f"validated/batch_id={batch_id}"))
    rejects = staged.filter(~F.col("accepted")).select("ingest_seq", "status", "body", "reject_reason")
    store.write_quarantine(rejects.withColumn("batch_id", F.lit(batch_id).cast("bigint")))
    return staged.select("ingest_seq", "status", "accepted", "reject_reason")


def flatten_payloads_job(spark: SparkSession, tables: str) -> DataFrame:
    """Accepted replies of ``tables`` as 33-column raw rows."""
    return flatten_payloads(read_table(spark, tables, "weather_payloads"))


def normalize_readings_job(spark: SparkSession, tables: str, tz: str = "UTC") -> DataFrame:
    """Raw rows of ``tables`` as clean 19-column readings in time zone ``tz``."""
    return normalize_readings(read_table(spark, tables, "raw_readings"), tz)


def append_observations(spark: SparkSession, tables: str, root: str | None = None, batch_id: int | None = None) -> DataFrame:
    """Append the raw rows of ``tables`` to the fact table of a store whose
    base is ``tables``; rows whose id the store holds are skipped.  Returns
    the appended rows."""
    store = _store(spark, tables, "append_observations", root)
    batch_id = new_batch_id() if batch_id is None else batch_id
    raw = read_table(spark, tables, "raw_readings").dropDuplicates(["ingest_seq"])
    facts = with_fact_date(facts_from_raw(raw, deduplicate=False))
    stats = facts.agg(F.min("observation_id"), F.max("observation_id"), F.min(F.unix_date("obs_date")), F.max(F.unix_date("obs_date"))).first()
    if stats[0] is not None:
        keys = _existing_keys(
            read_table(spark, tables, "observation_facts"), store.appended_facts(), "observation_id", stats[0], stats[1], (stats[2], stats[3]), batch_id
        )
        new = _anti(facts, keys, "observation_id")
        store.write_layer(new.withColumn("batch_id", F.lit(batch_id).cast("bigint")), "observation_facts")
    return appended_facts(store, batch_id)


def _upsert_job(spark: SparkSession, tables: str, root: str | None, name: str) -> DataFrame:
    store = _store(spark, tables, f"upsert_{name}", root)
    raw = read_table(spark, tables, "raw_readings")
    merge_dimension(store, name, raw)
    dim = store.cities() if name == "city_dim" else store.conditions()
    return dimension_columns(dim, "city" if name == "city_dim" else "condition")


def upsert_cities_job(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """Merge raw rows of ``tables`` into its city dimension as a new version."""
    return _upsert_job(spark, tables, root, "city_dim")


def upsert_conditions_job(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """Merge raw rows of ``tables`` into its condition dimension as a new version."""
    return _upsert_job(spark, tables, root, "condition_dim")


def rebuild_analysis(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """Replace the analysis table of a store over ``tables`` with a new snapshot."""
    store = _store(spark, tables, "rebuild_analysis", root)
    return rebuild_analysis_table(store)
