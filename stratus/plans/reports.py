"""Page-level jobs: the period report, the dashboard datasets, the table
browser with CSV exports, and row counts."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratus.operators import analysis as ops
from stratus.operators.summaries import chart_datasets, chart_summary, period_answers, period_summary
from stratus.plans.analysis import analysis_rows
from stratus.session import run_folder
from stratus.sources.schemas import ANALYSIS, ANALYSIS_COLUMNS, CITY_DIM, CONDITION_DIM, OBSERVATION_FACTS
from stratus.sources.tables import read_table

# Options that make Spark's CSV round-trip exactly: text keeps its spaces,
# quotes are doubled, embedded line breaks are quoted, null is an empty field.
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "multiLine": "true",
}

# What the reader puts in place of a quoted empty field, to tell empty text from null.
EMPTY_TEXT = "\0"


def _materialise(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` and read it back: later steps share one
    computed copy and survive lost executors without recomputing the scan."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _long_form(name: str, df: DataFrame) -> DataFrame:
    return df.select(F.lit(name).alias("question"), F.to_json(F.struct(*df.columns)).alias("row"))


def period_report(
    spark: SparkSession, tables: str, start=None, end=None, threshold: float = 40.0, work: str | None = None
) -> dict[str, DataFrame]:
    """The twelve period questions, each as a lazy DataFrame.

    The period rows are scanned once for a small summary that answers eleven
    questions. The spikes are single readings, found by a filter that reaches the scan.
    """
    path = f"{work or run_folder(spark, 'period_report')}/summary"
    period = ops.filter_period(analysis_rows(spark, tables), start, end)
    answers = period_answers(_materialise(period_summary(period), path))
    answers["temperature_spikes"] = ops.temperature_spikes(period, threshold)
    return {name: answers[name] for name in ops.PERIOD_ANALYSES}


def period_report_rows(spark: SparkSession, tables: str, start=None, end=None, threshold: float = 40.0) -> DataFrame:
    """The period report in long form: ``question, row`` with each answer
    row as JSON, in one DataFrame."""
    answers = period_report(spark, tables, start, end, threshold)
    out = None
    for name, df in answers.items():
        part = _long_form(name, df)
        out = part if out is None else out.unionByName(part)
    return out


def dashboard_datasets(spark: SparkSession, tables: str, work: str | None = None) -> dict[str, DataFrame]:
    """The six chart datasets of the dashboard over all analysis rows:
    average temperature and strongest wind per city, condition share,
    temperature trend, metric matrix and box statistics. All six read one
    written summary of the rows."""
    path = f"{work or run_folder(spark, 'dashboard_datasets')}/summary"
    return chart_datasets(_materialise(chart_summary(analysis_rows(spark, tables)), path))


def dashboard_datasets_rows(spark: SparkSession, tables: str) -> DataFrame:
    """The dashboard datasets in long form: ``question, row`` (JSON)."""
    out = None
    for name, df in dashboard_datasets(spark, tables).items():
        part = _long_form(name, df)
        out = part if out is None else out.unionByName(part)
    return out


def _stored_tables(spark: SparkSession, tables: str) -> dict[str, DataFrame]:
    return {
        "city_dim": read_table(spark, tables, "city_dim"),
        "condition_dim": read_table(spark, tables, "condition_dim"),
        "observation_facts": read_table(spark, tables, "observation_facts"),
        "analysis": analysis_rows(spark, tables),
    }


def _counts(frames: dict[str, DataFrame]) -> DataFrame:
    out = None
    for name, df in frames.items():
        part = df.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"))
        out = part if out is None else out.unionByName(part)
    return out


def table_row_counts(spark: SparkSession, tables: str) -> DataFrame:
    """``table_name, row_count`` of cities, conditions, facts and analysis rows."""
    return _counts(_stored_tables(spark, tables))


def write_csv(df: DataFrame, folder: str) -> None:
    """Write ``df`` as UTF-8 CSV with a header into ``folder`` (one part file
    per task, each with its header line; no index column).

    Null is an empty field and empty text a quoted one. In a table of one
    column null is written as ``\\N``, as readers skip empty lines.
    """
    df.write.mode("overwrite").options(**_csv_options(df.columns)).csv(folder)


def _csv_options(columns: list[str]) -> dict[str, str]:
    return CSV_OPTIONS if len(columns) > 1 else {**CSV_OPTIONS, "nullValue": "\\N"}


def read_csv(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """Read CSV written by :func:`write_csv` with the table's types."""
    rows = spark.read.schema(schema).options(**_csv_options(schema.fieldNames())).option("emptyValue", EMPTY_TEXT).csv(folder)
    texts = {f.name for f in schema.fields if isinstance(f.dataType, T.StringType)}
    return rows.select(*[F.when(F.col(c) == EMPTY_TEXT, "").otherwise(F.col(c)).alias(c) if c in texts else c for c in rows.columns])


def table_browser(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Export the four stored tables as CSV under ``out`` and return their row counts."""
    root = out or run_folder(spark, "table_browser")
    frames = _stored_tables(spark, tables)
    schemas = {"city_dim": CITY_DIM, "condition_dim": CONDITION_DIM, "observation_facts": OBSERVATION_FACTS, "analysis": ANALYSIS}
    for name, df in frames.items():
        write_csv(df, f"{root}/{name}")
    return _counts({name: read_csv(spark, f"{root}/{name}", schemas[name]) for name in frames})


def export_csv(
    spark: SparkSession,
    tables: str,
    columns: list[str] | None = None,
    prefix: str = "weather_analysis",
    out: str | None = None,
    now: datetime | None = None,
) -> DataFrame:
    """Export analysis rows (optionally ``columns``, in that order) to
    ``<prefix>_<yyyyMMdd_HHmmss>.csv`` under ``out``; return the rows read back."""
    cols = list(columns) if columns else list(ANALYSIS_COLUMNS)
    unknown = [c for c in cols if c not in ANALYSIS_COLUMNS]
    if unknown:
        raise ValueError(f"not analysis columns: {unknown}")
    stamp = (now or datetime.now()).strftime("%Y%m%d_%H%M%S")
    folder = f"{out or run_folder(spark, 'export_csv')}/{prefix}_{stamp}.csv"
    write_csv(analysis_rows(spark, tables).select(*cols), folder)
    schema = T.StructType([ANALYSIS[c] for c in cols])
    return read_csv(spark, folder, schema)
