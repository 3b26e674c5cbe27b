"""Helpers shared by the corpus operators: word lists, written tables, checked broadcasts."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.session import run_folder
from stratus.sources.tables import table_path

WHITE_SPACE = r"[ \t-\r]+"  # ASCII white space: U+0020 and U+0009 to U+000D


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` of ``folder`` with the schema its files declare."""
    return spark.read.parquet(table_path(folder, name))


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it is."""
    all_ascii = F.octet_length(text) == F.length(text)  # then the much faster lower() does the same
    return F.when(all_ascii, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def split_words(text: Column, gap: str) -> Column:
    """The non-empty pieces of ``text`` between matches of ``gap``; null text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), gap), "")


def written(df: DataFrame, name: str, codec: str | None = None) -> DataFrame:
    """``df`` written to a new folder under the cluster's shared folder and read back.

    Cuts lineage in a way that survives lost executors, and gives the planner
    the table's true size. ``codec`` is the session's if not given. The folder may go once the final result is stored.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path, compression=codec)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_within(table: DataFrame, max_rows: int) -> DataFrame:
    """``table`` marked for broadcast if it has at most ``max_rows`` rows, else left to a shuffle join."""
    return F.broadcast(table) if table.count() <= max_rows else table
