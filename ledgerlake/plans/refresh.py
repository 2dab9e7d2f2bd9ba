"""End-to-end refresh: land documents, normalize, load, report, publish.

Each stage reads what the previous stage wrote under ``work_dir`` and marks
itself done with an empty file ``_DONE/<input version>/<stage>`` after its
outputs are complete.  A run stopped at any point and started again with the
same work folder skips finished stages and redoes the interrupted one; every
stage overwrites its own outputs, so redoing it duplicates nothing.  Newly
fetched documents, or a changed registry or tag map, make a new input version:
all stages run again, and landing rewrites only companies with a newer document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.operators import landing, quality, registry
from ledgerlake.plans import reports, saved_views, semantic, warehouse
from ledgerlake.plans.run import FilingRun
from ledgerlake.session import path_exists, write_marker
from ledgerlake.sources import files
from ledgerlake.sources.tables import FilingTables, read_filing_tables

STAGES = ("land", "normalize", "load", "reports")

SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("fiscal_years", T.StructType([T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())])),
        T.StructField("total_companies", T.LongType()),
        T.StructField("companies_skipped", T.ArrayType(T.StringType())),
        T.StructField("total_values_attempted", T.LongType()),
        T.StructField("resolved_directly", T.LongType()),
        T.StructField("resolved_via_fallback", T.LongType()),
        T.StructField("missing", T.LongType()),
        T.StructField("missing_rate_pct", T.DoubleType()),
    ]
)


def input_version(tables: FilingTables) -> str:
    """Names the documents, registry and tag map of a refresh; equal for equal rows in any order."""

    def folded(table: DataFrame) -> int:
        row = F.xxhash64(*table.columns)
        return table.agg(F.xxhash64(F.count("*"), F.bit_xor(row), F.sum(F.shiftrightunsigned(row, 32)))).first()[0]

    fetched = tables.filer_documents.select("file_name", "fetched_at")
    return "-".join(f"{folded(table) % 2**64:016x}" for table in (fetched, tables.filers, tables.line_item_tags))


def done_marker(work_dir: str, version: str, stage: str) -> str:
    return f"{work_dir}/_DONE/{version}/{stage}"


def refresh_financials(spark: SparkSession, data_dir: str, work_dir: str, stop_after: str | None = None) -> DataFrame:
    """Run (or resume) the whole refresh; returns this run's summary counts.

    ``stop_after`` ends the run after the named stage, as an interrupted run
    would, so callers can resume it later with the same ``work_dir``.
    """
    tables = read_filing_tables(spark, data_dir)
    store = f"{work_dir}/landed"
    version = input_version(tables)
    for stage in STAGES:
        if path_exists(spark, done_marker(work_dir, version, stage)):
            continue
        if stage == "land":
            landing.write_landed_store(spark, tables.filer_documents, tables.fact_points, store)
        elif stage == "normalize":
            write_normalization(spark, FilingRun(spark, tables=tables, landed_store=store), work_dir)
        elif stage == "load":
            run = FilingRun(spark, tables=tables, landed_store=store)
            warehouse.load_warehouse(spark, f"{work_dir}/statements", run.registry, run.tag_map, f"{work_dir}/warehouse")
            saved_views.follow_load(spark, f"{work_dir}/warehouse")
        elif stage == "reports":
            fact = warehouse.read_fact(spark, f"{work_dir}/warehouse")
            companies = warehouse.read_table(spark, f"{work_dir}/warehouse", "dim_company")
            files.export_report_csv(reports.cash_flow_analysis(fact, companies), f"{work_dir}/reports/cash_flow_analysis")
            reports.core_ratios(fact, companies).write.mode("overwrite").parquet(f"{work_dir}/reports/core_ratios")
            reports.trend_analysis(fact, companies).write.mode("overwrite").parquet(f"{work_dir}/reports/trend_analysis")
            reports.peer_ranking(fact, companies).write.mode("overwrite").parquet(f"{work_dir}/reports/peer_ranking")
        write_marker(spark, done_marker(work_dir, version, stage))
        if stage == stop_after:
            return read_summary(spark, work_dir)
    fact = warehouse.read_fact(spark, f"{work_dir}/warehouse")
    companies = warehouse.read_table(spark, f"{work_dir}/warehouse", "dim_company")
    for name, view in semantic.semantic_views(fact, companies).items():
        view.createOrReplaceTempView(name)
    return read_summary(spark, work_dir)


def write_normalization(spark: SparkSession, run: FilingRun, folder: str) -> DataFrame:
    """Write a normalization run's outputs under ``folder``; returns the statement rows.

    Outputs: one headed CSV folder per statement (``statements``), the
    one-object summary (``normalization_summary``, JSON), the gap list, the
    skipped companies and the quarantined registry entries.  The rows returned
    are read back from the CSVs, so they are exactly what was written.
    """
    files.write_statement_csv(run.statements, f"{folder}/statements")
    rows = files.read_statement_csv(spark, f"{folder}/statements")
    skipped = quality.skipped_companies(run.registry, run.tickers_with_data)
    summary = quality.normalization_summary(rows, run.registry, skipped, run.first_year, run.last_year)
    files.write_json(summary, f"{folder}/normalization_summary")
    quality.gap_report(rows).write.mode("overwrite").parquet(f"{folder}/gap_report")
    skipped.write.mode("overwrite").parquet(f"{folder}/skipped_companies")
    registry.validate_filer_registry(run.tables.filers).write.mode("overwrite").parquet(
        f"{folder}/quarantine/registry"
    )
    return rows


def read_summary(spark: SparkSession, work_dir: str) -> DataFrame:
    path = f"{work_dir}/normalization_summary"
    if not path_exists(spark, f"{path}/_SUCCESS"):
        return spark.createDataFrame([], SUMMARY_SCHEMA).select(*_SUMMARY_COUNTS)
    return files.read_json(spark, path, SUMMARY_SCHEMA).select(*_SUMMARY_COUNTS)


_SUMMARY_COUNTS = (
    "total_companies",
    "total_values_attempted",
    "resolved_directly",
    "resolved_via_fallback",
    "missing",
    "missing_rate_pct",
)

