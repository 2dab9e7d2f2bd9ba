"""Documents, groups, reports and load checks on inputs with awkward content."""

import shutil
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from ledgerlake.operators.registry import registry_entity_groups
from ledgerlake.plans import warehouse
from ledgerlake.plans.warehouse import blocking
from ledgerlake.session import newest_version
from ledgerlake.sources.documents import is_json_object
from ledgerlake.streaming.fetch_status import FETCH_LOG_SCHEMA, fetch_log_stream, stream_fetch_status


def test_only_one_json_object_counts(spark):
    bodies = {"{}": True, ' {"a": 1} ': True, "{} x": False, "{}{}": False, "{},{}": False, "[1]": False, "": False}
    rows = spark.createDataFrame([(b,) for b in bodies], "body string").select("body", is_json_object().alias("ok"))
    assert {r.body: bool(r.ok) for r in rows.collect()} == bodies


def test_a_long_chain_is_one_group(spark):
    # Tickers and numbers alternate: T0-0, 0-T1, T1-1, ...
    chain = [(f"T{i}", i) for i in range(100)] + [(f"T{i + 1}", i) for i in range(99)]
    filers = spark.createDataFrame(chain, "ticker string, cik long")
    groups = registry_entity_groups(filers, filers.limit(0))
    assert [tuple(r) for r in groups.select("group_id", "group_size").distinct().collect()] == [("cik:0", 200)]


@pytest.mark.parametrize(("column", "stops"), [("ticker", True), ("company_name", False), ("subsector", False)])
def test_only_long_labels_pass_the_load(spark, column, stops):
    found = spark.createDataFrame(
        [("column", "dim_company", f"ABC:{column}", "max_length")], "check string, table_name string, detail string, rule string"
    )
    assert (not blocking(found).isEmpty()) == stops


def test_an_unfinished_version_is_not_read(spark, tmp_path):
    folder = str(tmp_path / "register")
    assert newest_version(spark, folder) == 0
    spark.range(1).write.parquet(f"{folder}/1")
    (tmp_path / "register" / "2").mkdir()
    assert newest_version(spark, folder) == 1


def test_a_removed_company_stays_removed(spark, tmp_path):
    table, schema = str(tmp_path / "fact"), "ticker string, fiscal_year int, line_item string, value decimal(24,4), source_tag string"
    stored = spark.createDataFrame([("A", 2020, "x", None, "T"), ("B", 2020, "x", None, "T")], schema)
    warehouse.seed_ticker_table(stored, table)
    without_a = stored.where("ticker = 'B'")
    for changed in ("A", "B"):
        merged = warehouse.upsert_tickers(spark, without_a, spark.createDataFrame([(changed,)], "ticker string"), table)
        assert [r.ticker for r in merged.collect()] == ["B"]


def test_fetch_status_keeps_one_state_and_ignores_repeats_of_earlier_batches(spark, tmp_path):
    # Made-up requests: A fails, then succeeds in a later batch that repeats the failure; B's have no id.
    start = datetime(2024, 1, 1)
    failed = (1, 1, start, "A", 1, 1, start, 500, "down", 5, 9)
    unnumbered = [(None, 1, start, "B", 2, n, start, 500, f"down {n}", 5, 9) for n in (1, 2)]
    batches = [[failed, failed, *unnumbered], [failed, unnumbered[0], (2, 1, start, "A", 1, 2, start, 200, None, 5, 9)]]
    for rows in batches:
        spark.createDataFrame(rows, FETCH_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(str(tmp_path / "log"))
        status = stream_fetch_status(spark, fetch_log_stream(spark, str(tmp_path), "log"), str(tmp_path / "work")).collect()
    assert sorted((r.ticker, r.attempts, r.outcome, r.last_error) for r in status) == [("A", 2, "succeeded", None), ("B", 2, "failed", "down 2")]
    assert [operator.name for operator in (tmp_path / "work/_checkpoint/fetch_status/state").iterdir()] == ["0"]
