"""The input tables of a run, read lazily from one folder of Parquet files."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

BATCH_BYTES = 2**30  # of files that a stream takes at a time

TABLE_NAMES = ("filers", "fact_points", "filer_documents", "fetch_attempts", "line_item_tags")


@dataclass(frozen=True)
class FilingTables:
    """Registry, landed store, fetched documents, fetch log and tag map."""

    filers: DataFrame
    fact_points: DataFrame
    filer_documents: DataFrame
    fetch_attempts: DataFrame
    line_item_tags: DataFrame


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``; scans stay lazy so filters and
    column pruning reach the Parquet reader."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def stream_table(spark: SparkSession, schema: T.StructType, folder: str, name: str) -> DataFrame:
    """Read the Parquet files that ``name`` matches in ``folder`` as a stream.

    ``name`` may stand for files or for folders of files.  Its braces make the
    path a pattern, which Spark needs to stream a single file.
    """
    return spark.readStream.schema(schema).option("maxBytesPerTrigger", BATCH_BYTES).parquet(f"{folder.rstrip('/')}/{{{name}}}")


def read_filing_tables(spark: SparkSession, data_dir: str) -> FilingTables:
    return FilingTables(**{name: read_table(spark, data_dir, name) for name in TABLE_NAMES})
