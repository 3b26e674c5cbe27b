"""Structured Streaming forms of the ingest and of the live views.

Landed replies are read as a file stream with a declared schema and no
watermark, so late and stale replies are kept.  Progress lives in a
checkpoint folder; a restarted query resumes from it.

Three kinds of sink are used:

* ``foreachBatch`` into the weather store for the ingest branches.  Each
  micro-batch overwrites only its own partitions (``batch_id = epoch``) and
  builds snapshot version ``epoch + 1`` from the newest version below it, so a
  micro-batch replayed after a failure replaces its output instead of
  doubling it.  Keys landed by earlier micro-batches are removed with a
  pruned anti-join, so no per-key state is kept in memory.
* Running counts and means add each micro-batch's sums to the last snapshot.
* Stateful streaming aggregation for current conditions.  The state, a row per
  city, is in the checkpoint's state
  store (RocksDB when the session is built with :func:`stratus.session.build_session`);
  each micro-batch merges the updated groups into a new snapshot version.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.functions.numeric import SUMS, exact_parts, mean_2dp_of
from stratus.functions.units import epoch_to_wall_clock, kelvin_to_celsius
from stratus.operators.conditions import CURRENT_COLUMNS, current_conditions_from_parsed
from stratus.operators.model import SEQ, dimension_columns, upsert_latest
from stratus.plans.ingest import (
    appended_facts,
    batch_bounds,
    land_raw_batch,
    load_batch,
    not_landed,
    quarantine_batch,
    stage_payloads,
)
from stratus.plans.store import Files, WeatherStore
from stratus.session import run_folder
from stratus.sources.payloads import one_per_reply, parse_payloads
from stratus.sources.schemas import PAYLOADS, RAW_COLUMNS

PAYLOAD_FILE = "weather_payloads.parquet"


def payload_stream(spark: SparkSession, source: str, file_glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed replies in folder ``source`` as a stream with the declared schema.

    ``file_glob`` names the table's file in a folder that holds other tables
    too; if the table is itself a folder of part files, the stream reads that
    folder. ``max_files_per_trigger`` bounds a micro-batch.
    """
    if file_glob and Files(spark).is_folder(f"{source.rstrip('/')}/{file_glob}"):
        source, file_glob = f"{source.rstrip('/')}/{file_glob}", None
    reader = spark.readStream.schema(PAYLOADS)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def _run(writer, checkpoint: str, available_now: bool = True, interval: str = "1 hour"):
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def _source(tables: str, source: str | None) -> tuple[str, str | None]:
    return (source, None) if source else (tables, PAYLOAD_FILE)


def _stage(store: WeatherStore, batch: DataFrame, batch_id: int) -> DataFrame:
    return stage_payloads(batch, store.path(f"_staging/batch_id={batch_id}"))


def _unstage(store: WeatherStore, batch_id: int) -> None:
    store.files.delete(store.path(f"_staging/batch_id={batch_id}"))


# ---- ingest branches ------------------------------------------------------


def run_ingest_stream(store: WeatherStore, stream: DataFrame, checkpoint: str, available_now: bool = True, interval: str = "1 hour"):
    """Run the hourly ingest over ``stream`` into ``store``, one load per micro-batch."""

    def load(batch: DataFrame, epoch: int) -> None:
        load_batch(store, batch, batch_id=epoch)

    return _run(stream.writeStream.foreachBatch(load), checkpoint, available_now, interval)


def start_ingest_stream(
    spark: SparkSession, root: str, source: str, base: str | None = None, interval: str = "1 hour", max_files_per_trigger: int | None = None
):
    """Start the ingest as a long-running query over landing folder ``source``
    into the store at ``root``, one micro-batch per ``interval``; returns the
    running ``StreamingQuery`` (stop it with ``query.stop()``; a restart with
    the same ``root`` resumes from its checkpoint)."""
    store = WeatherStore(spark, root, base=base)
    stream = payload_stream(spark, source, None, max_files_per_trigger)
    return run_ingest_stream(store, stream, store.path("_checkpoints/ingest"), available_now=False, interval=interval)


def hourly_ingest_stream(
    spark: SparkSession, tables: str, root: str | None = None, source: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The hourly ingest as a stream over landed replies (``source``, or the
    ``weather_payloads`` table of ``tables``); returns the appended facts."""
    store = WeatherStore(spark, root or run_folder(spark, "hourly_ingest_stream"), base=tables)
    folder, glob = _source(tables, source)
    run_ingest_stream(store, payload_stream(spark, folder, glob, max_files_per_trigger), store.path("_checkpoints/ingest"))
    return appended_facts(store)


def stream_quarantine(
    spark: SparkSession, tables: str, root: str | None = None, source: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Route rejected replies with their reason to the quarantine folder of a
    store, continuously; returns the quarantine."""
    store = WeatherStore(spark, root or run_folder(spark, "stream_quarantine"), base=tables)

    def land(batch: DataFrame, epoch: int) -> None:
        quarantine_batch(store, _stage(store, batch, epoch), epoch)
        _unstage(store, epoch)

    folder, glob = _source(tables, source)
    _run(payload_stream(spark, folder, glob, max_files_per_trigger).writeStream.foreachBatch(land), store.path("_checkpoints/quarantine"))
    q = store.quarantine()
    return q.select("ingest_seq", "status", "body", "reject_reason") if q is not None else spark.createDataFrame([], "ingest_seq bigint, status int, body string, reject_reason string")


def stream_raw_landing(
    spark: SparkSession, tables: str, root: str | None = None, source: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Land accepted replies as raw rows partitioned by observation date,
    continuously; returns the rows this stream landed with ``obs_date``."""
    store = WeatherStore(spark, root or run_folder(spark, "stream_raw_landing"))

    def land(batch: DataFrame, epoch: int) -> None:
        accepted = _stage(store, batch, epoch).filter(F.col("accepted")).select(*RAW_COLUMNS)
        bounds = batch_bounds(accepted)
        if bounds is not None:
            land_raw_batch(store, accepted, epoch, bounds)
        _unstage(store, epoch)

    folder, glob = _source(tables, source)
    _run(payload_stream(spark, folder, glob, max_files_per_trigger).writeStream.foreachBatch(land), store.path("_checkpoints/raw"))
    layer = store.appended_raw()
    if layer is None:
        return spark.createDataFrame([], store.raw().schema).withColumn("obs_date", F.lit(None).cast("date"))
    return layer.select(*RAW_COLUMNS, "obs_date")


def _dimension_stream(spark: SparkSession, tables: str, root: str | None, source: str | None, max_files: int | None, kind: str) -> DataFrame:
    store = WeatherStore(spark, root or run_folder(spark, f"stream_{kind}_upserts"), base=tables)
    name = "city_dim" if kind == "city" else "condition_dim"

    def merge(batch: DataFrame, epoch: int) -> None:
        accepted = _stage(store, batch, epoch).filter(F.col("accepted")).select(*RAW_COLUMNS)
        version = epoch + 1
        if kind == "city":
            merged = upsert_latest(store.cities(below=version), accepted, "city_id", ["city_name", "country", "latitude", "longitude"])
        else:
            source_rows = accepted.withColumnRenamed("weather_main", "weather_condition")
            merged = upsert_latest(store.conditions(below=version), source_rows, "weather_id", ["weather_condition", "weather_description"])
        store.write_version(merged, name, version)
        _unstage(store, epoch)

    folder, glob = _source(tables, source)
    _run(payload_stream(spark, folder, glob, max_files).writeStream.foreachBatch(merge), store.path(f"_checkpoints/{name}"))
    return dimension_columns(store.cities() if kind == "city" else store.conditions(), kind)


def stream_city_upserts(spark: SparkSession, tables: str, root: str | None = None, source: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the city dimension current from streamed replies; returns its newest version."""
    return _dimension_stream(spark, tables, root, source, max_files_per_trigger, "city")


def stream_condition_upserts(
    spark: SparkSession, tables: str, root: str | None = None, source: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Keep the condition dimension current from streamed replies; returns its newest version."""
    return _dimension_stream(spark, tables, root, source, max_files_per_trigger, "condition")


def stream_temperature_spikes(
    spark: SparkSession,
    tables: str,
    threshold: float = 40.0,
    root: str | None = None,
    source: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Emit one alert per accepted reply strictly above ``threshold`` °C, each
    once across restarts; returns all alerts."""
    store = WeatherStore(spark, root or run_folder(spark, "stream_temperature_spikes"))
    path = store.path("alerts")

    def alert(batch: DataFrame, epoch: int) -> None:
        staged = _stage(store, batch, epoch).filter(F.col("accepted"))
        rows = staged.select(
            "ingest_seq",
            "city_id",
            "city_name",
            epoch_to_wall_clock(F.col("observation_time")).alias("observation_time"),
            kelvin_to_celsius(F.col("temperature")).alias("temperature"),
        ).filter(F.col("temperature") > F.lit(float(threshold)))
        if any(c.startswith("batch_id=") for c in store.files.children(path)):
            rows = not_landed(rows, spark.read.parquet(path).filter(F.col("batch_id") != epoch), "ingest_seq")
        rows.withColumn("batch_id", F.lit(epoch).cast("bigint")).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).partitionBy("batch_id").parquet(path)
        _unstage(store, epoch)

    folder, glob = _source(tables, source)
    _run(payload_stream(spark, folder, glob, max_files_per_trigger).writeStream.foreachBatch(alert), store.path("_checkpoints/alerts"))
    schema = "ingest_seq bigint, city_id bigint, city_name string, observation_time timestamp_ntz, temperature double"
    if not any(c.startswith("batch_id=") for c in store.files.children(path)):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema + ", batch_id bigint").parquet(path).drop("batch_id")


# ---- running views ---------------------------------------------------------


def _snapshot_sink(store: WeatherStore, name: str, key: str):
    """A foreachBatch sink merging the updated groups of a streaming
    aggregation into snapshot version ``epoch + 1``."""

    def merge(updates: DataFrame, epoch: int) -> None:
        version = epoch + 1
        prev_v = store.latest_version(name, below=version)
        values = [c for c in updates.columns if c != key]
        source_rows = updates.withColumn("_order", F.lit(epoch).cast("bigint"))
        if prev_v is None:
            target = updates.sparkSession.createDataFrame([], source_rows.drop("_order").schema)
        else:
            target = updates.sparkSession.read.parquet(f"{store.path(name)}/v={prev_v}")
        store.write_version(upsert_latest(target, source_rows, key, values, order_by="_order"), name, version)

    return merge


def _latest_snapshot(store: WeatherStore, name: str) -> DataFrame | None:
    v = store.latest_version(name)
    return None if v is None else store.spark.read.parquet(f"{store.path(name)}/v={v}").drop(SEQ)


def _add_replies(store: WeatherStore, name: str, key: str, values: dict[str, Column]):
    """A foreachBatch sink adding every accepted reply once to the sums in snapshot ``name``.

    ``values`` are the measures summed by ``key``. Replies are told from earlier
    micro-batches' by the ids those left in a folder of their own, read within
    the new ids' range. So no state grows in memory, and a replayed micro-batch
    gives the same sums.
    """
    ids = store.path(f"{name}_ids")

    def add(batch: DataFrame, epoch: int) -> None:
        replies = parse_payloads(batch).filter(F.col("accepted"))
        rows = one_per_reply(replies.select("ingest_seq", *[c.alias(n) for n, c in values.items()]))
        work = store.path(f"_staging/{name}={epoch}")
        rows.write.mode("overwrite").parquet(work)
        rows = store.spark.read.schema(rows.schema).parquet(work)
        if any(c.startswith("batch_id=") for c in store.files.children(ids)):
            rows = not_landed(rows, store.spark.read.schema("ingest_seq bigint, batch_id bigint").parquet(ids).filter(F.col("batch_id") < epoch), "ingest_seq")
        sums = rows.filter(F.col(key).isNotNull()).groupBy(key).agg(*[F.sum(c).alias(c) for c in values if c != key])
        before = store.latest_version(name, below=epoch + 1)
        if before is not None:
            sums = sums.unionByName(store.read_version(name, before, sums.schema)).groupBy(key).agg(*[F.sum(c).alias(c) for c in values if c != key])
        rows.select("ingest_seq", F.lit(epoch).cast("bigint").alias("batch_id")).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(ids)
        store.write_version(sums, name, epoch + 1)
        store.files.delete(work)

    return add


def stream_current_conditions(
    spark: SparkSession, tables: str, root: str | None = None, source: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Newest conditions per city maintained as replies stream in.

    A streaming ``max_by`` per city id over ``(dt, ingest_seq)``: a stale
    reply landing late never replaces a newer one, and the per-city state
    survives restarts in the checkpoint.
    """
    store = WeatherStore(spark, root or run_folder(spark, "stream_current_conditions"))
    stream = payload_stream(spark, *_source(tables, source), max_files_per_trigger)
    # Copies cannot change a per-city maximum, so no per-reply state is kept:
    # the state is one row per city.
    current = current_conditions_from_parsed(parse_payloads(stream))
    writer = current.writeStream.outputMode("update").foreachBatch(_snapshot_sink(store, "current_conditions", "city_id"))
    _run(writer, store.path("_checkpoints/current"))
    out = _latest_snapshot(store, "current_conditions")
    if out is None:
        return spark.createDataFrame([], "city_id bigint, city string, temperature double, weather_condition string, description string, wind_speed double, humidity int, high double, low double, icon string")
    return out.select(*CURRENT_COLUMNS)


def stream_condition_counts(
    spark: SparkSession, tables: str, root: str | None = None, source: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Running count of accepted replies per first weather condition."""
    store = WeatherStore(spark, root or run_folder(spark, "stream_condition_counts"))
    condition = F.try_element_at(F.col("reply.weather"), F.lit(1)).getField("main")
    add = _add_replies(store, "condition_counts", "weather_condition", {"weather_condition": condition, "count": F.lit(1).cast("bigint")})
    _run(payload_stream(spark, *_source(tables, source), max_files_per_trigger).writeStream.foreachBatch(add), store.path("_checkpoints/counts"))
    out = _latest_snapshot(store, "condition_counts")
    return out.select("weather_condition", "count") if out is not None else spark.createDataFrame([], "weather_condition string, count bigint")


def stream_city_metrics(
    spark: SparkSession, tables: str, root: str | None = None, source: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Running exact per-name means of temperature, humidity and wind speed.

    The snapshot holds the exact sums of the measures; the rounded means are
    computed when it is read.
    """
    store = WeatherStore(spark, root or run_folder(spark, "stream_city_metrics"))
    measures = {"t": kelvin_to_celsius(F.col("reply.main.temp")), "h": F.col("reply.main.humidity"), "w": F.col("reply.wind.speed")}
    values = {"city_name": F.col("reply.name")}
    for c, measure in measures.items():
        values |= {f"{c}_{name}": part for name, part in zip(SUMS, exact_parts(measure), strict=True)}
    add = _add_replies(store, "city_metrics", "city_name", values)
    _run(payload_stream(spark, *_source(tables, source), max_files_per_trigger).writeStream.foreachBatch(add), store.path("_checkpoints/metrics"))
    snap = _latest_snapshot(store, "city_metrics")
    if snap is None:
        return spark.createDataFrame([], "city_name string, avg_temperature double, avg_humidity double, avg_wind_speed double")

    def mean(c: str):
        return mean_2dp_of(*[F.col(f"{c}_{name}") for name in SUMS])

    return snap.select("city_name", mean("t").alias("avg_temperature"), mean("h").alias("avg_humidity"), mean("w").alias("avg_wind_speed"))
