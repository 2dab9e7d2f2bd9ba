"""Checked load of the star schema: dim_company, dim_line_item, fact_financials.

The new tables are built from the statement CSVs and checked first.  Each load
stores a version of its own, which readers see only once all its tables are
written, so a stopped load never leaves old and new tables mixed.  The fact
table is stored partitioned by fiscal year.  Rows read and stored are reconciled
and the result is written, not raised.  Earlier versions stay until someone
deletes their folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.operators import quality, registry
from ledgerlake.schemas import FACT_COLUMNS, STATEMENT_CSV
from ledgerlake.session import newest_version, write_marker
from ledgerlake.sources import files

FACT_SCHEMA = T.StructType([f for f in STATEMENT_CSV.fields])
WAREHOUSE_TABLES = ("dim_company", "dim_line_item", "fact_financials")

# Column rules whose findings are reported but do not stop a load: registry
# labels longer than the report limits do not break keys or joins.
NON_BLOCKING = (("dim_company", "company_name", "max_length"), ("dim_company", "subsector", "max_length"))


class WarehouseCheckError(RuntimeError):
    """Raised when a blocking key or column check finds rows; nothing was replaced."""


def build_tables(rows: DataFrame, valid_registry: DataFrame, tag_map: DataFrame) -> dict[str, DataFrame]:
    return {
        "dim_company": registry.dim_company(valid_registry),
        "dim_line_item": registry.dim_line_item(tag_map),
        "fact_financials": rows.select(*FACT_COLUMNS),
    }


def check_findings(tables: dict[str, DataFrame]) -> DataFrame:
    """All findings of the three checks as (check, table_name, detail, rule)."""
    pk = quality.check_primary_keys(tables).select(
        F.lit("primary_key").alias("check"), "table_name", F.col("key_value").alias("detail"), F.lit("unique").alias("rule")
    )
    fk = quality.check_foreign_keys(
        tables["fact_financials"], tables["dim_company"], tables["dim_line_item"]
    ).select(
        F.lit("foreign_key").alias("check"),
        F.lit("fact_financials").alias("table_name"),
        F.concat_ws("|", "ticker", F.col("fiscal_year").cast("string"), "line_item").alias("detail"),
        F.col("missing").alias("rule"),
    )
    cc = quality.check_column_constraints(tables).select(
        F.lit("column").alias("check"), "table_name", F.concat_ws(":", "row_key", "column_name").alias("detail"), "rule"
    )
    return pk.unionByName(fk).unionByName(cc)


def blocking(findings: DataFrame) -> DataFrame:
    cond = F.lit(False)
    for table, column, rule in NON_BLOCKING:
        found = (F.col("check") == "column") & (F.col("table_name") == table) & (F.col("rule") == rule)
        cond = cond | (found & F.coalesce(F.col("detail").endswith(f":{column}"), F.lit(False)))
    return findings.where(~cond)


def table_path(target: str, name: str) -> str:
    return f"{target}/{name}"


def current_load(spark: SparkSession, target: str) -> str:
    """Folder of the newest complete load; ``target`` itself if it holds tables instead of loads."""
    version = newest_version(spark, target)
    return f"{target}/{version}" if version else target


def read_fact(spark: SparkSession, target: str) -> DataFrame:
    stored = table_path(current_load(spark, target), "fact_financials")
    return spark.read.schema(FACT_SCHEMA).parquet(stored).select(*FACT_COLUMNS)


def read_table(spark: SparkSession, target: str, name: str) -> DataFrame:
    if name == "fact_financials":
        return read_fact(spark, target)
    return spark.read.parquet(table_path(current_load(spark, target), name))


def load_warehouse(
    spark: SparkSession, statements_dir: str, valid_registry: DataFrame, tag_map: DataFrame, target: str
) -> DataFrame:
    """Load the statement CSVs into the warehouse at ``target``; returns the stored facts."""
    rows = files.read_statement_csv(spark, statements_dir)
    tables = build_tables(rows, valid_registry, tag_map)
    load = f"{target}/{newest_version(spark, target) + 1}"
    findings = table_path(load, "_check_findings")
    check_findings(tables).write.mode("overwrite").parquet(findings)
    if not blocking(spark.read.parquet(findings)).isEmpty():
        raise WarehouseCheckError(f"warehouse checks failed; see {findings}")
    (
        tables["fact_financials"]
        .hint("rebalance", "fiscal_year")
        .write.mode("overwrite")
        .partitionBy("fiscal_year")
        .parquet(table_path(load, "fact_financials"))
    )
    tables["dim_company"].write.mode("overwrite").parquet(table_path(load, "dim_company"))
    tables["dim_line_item"].write.mode("overwrite").parquet(table_path(load, "dim_line_item"))
    stored = read_fact(spark, load)
    quality.reconcile_load(rows, stored).write.mode("overwrite").parquet(table_path(load, "reconcile_load"))
    write_marker(spark, f"{load}/_SUCCESS")
    return stored


def seed_ticker_table(fact: DataFrame, table: str) -> None:
    """Store a fact table partitioned by ticker, the layout used for upserts."""
    fact.hint("rebalance", "ticker").write.mode("overwrite").partitionBy("ticker").parquet(table)


def upsert_tickers(spark: SparkSession, fact: DataFrame, changed: DataFrame, table: str) -> DataFrame:
    """Replace the rows of ``changed`` tickers with their rows in ``fact``.

    Only partitions of changed tickers are rewritten (dynamic partition
    overwrite), so repeating the same merge changes nothing.  A changed ticker
    without new rows is overwritten with one row that has no fiscal year, which
    readers skip.  Returns the merged table with a ``changed`` flag per row.
    """
    changed = changed.select("ticker").distinct()
    (
        changed.join(fact, "ticker", "left")
        .select(*FACT_COLUMNS)
        .hint("rebalance", "ticker")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("ticker")
        .parquet(table)
    )
    schema = T.StructType(
        [f for f in FACT_SCHEMA.fields if f.name != "ticker"] + [T.StructField("ticker", T.StringType())]
    )
    stored = spark.read.schema(schema).parquet(table).where("fiscal_year is not null")
    flags = changed.withColumn("changed", F.lit(True))
    return stored.join(flags, "ticker", "left").select(
        *FACT_COLUMNS, F.coalesce(F.col("changed"), F.lit(False)).alias("changed")
    )
