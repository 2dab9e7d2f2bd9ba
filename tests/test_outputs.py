"""Sinks and restartable runs: CSV round trips, the checked load, upserts,
the end-to-end refresh and the streaming jobs."""

import pytest
from pyspark.sql import functions as F

from ledgerlake.operators import landing
from ledgerlake.plans import jobs, refresh, warehouse
from ledgerlake.plans.run import FilingRun
from ledgerlake.session import fresh_dir, path_exists
from ledgerlake.sources.tables import read_filing_tables


def same(a, b):
    return sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_statement_csv_round_trip_keeps_nulls_and_decimals(spark, small_dir):
    rows = FilingRun(spark, small_dir).statements
    back = jobs.statement_csv_round_trip(spark, small_dir)
    assert back.schema.simpleString() == rows.schema.simpleString()
    assert same(rows, back)


def test_report_csv_round_trip(spark, small_dir):
    assert same(jobs.export_report_csv(spark, small_dir), jobs.cash_flow_report(spark, small_dir))
    assert same(jobs.cash_flow_analysis(spark, small_dir), jobs.cash_flow_report(spark, small_dir))


def test_upsert_equals_full_load(spark, medium_dir):
    merged = jobs.incremental_fact_upsert(spark, medium_dir)
    assert same(merged.drop("changed"), FilingRun(spark, medium_dir).fact)


def test_land_store_rerun_and_stream_equal_batch(spark, medium_dir):
    run = FilingRun(spark, medium_dir)
    t = run.tables
    store = fresh_dir(spark, "test-store")
    once = landing.write_landed_store(spark, t.filer_documents, t.fact_points, store)
    expected = run.landed()
    assert same(once, expected)
    twice = landing.write_landed_store(spark, t.filer_documents, t.fact_points, store)
    assert same(twice, expected)
    streamed = jobs.stream_land_company_facts(spark, medium_dir)
    assert same(streamed, expected)


def test_stream_fetch_status_equals_batch(spark, medium_dir):
    batch = jobs.fetch_retry_outcomes(spark, medium_dir).select(
        "run_id", "ticker", "cik", "attempts", "outcome", "last_error"
    )
    assert same(jobs.stream_fetch_status(spark, medium_dir), batch)


def test_refresh_resumes_after_stop(spark, small_dir):
    fresh = refresh.refresh_financials(spark, small_dir, fresh_dir(spark, "test-refresh-full"))
    for stage in ("land", "load"):
        stopped = fresh_dir(spark, f"test-refresh-{stage}")
        refresh.refresh_financials(spark, small_dir, stopped, stop_after=stage)
        assert same(refresh.refresh_financials(spark, small_dir, stopped), fresh)
    work = fresh_dir(spark, "test-refresh")
    refresh.refresh_financials(spark, small_dir, work, stop_after="normalize")
    version = refresh.input_version(read_filing_tables(spark, small_dir))
    assert path_exists(spark, refresh.done_marker(work, version, "normalize"))
    assert not path_exists(spark, refresh.done_marker(work, version, "load"))
    resumed = refresh.refresh_financials(spark, small_dir, work)
    assert same(resumed, fresh)
    stored = warehouse.read_fact(spark, f"{work}/warehouse")
    assert same(stored, FilingRun(spark, small_dir).fact)
    assert spark.table("peer_comparison").count() == jobs.peer_comparison(spark, small_dir).count()
    summary = resumed.collect()[0]
    assert summary.total_values_attempted == summary.resolved_directly + summary.resolved_via_fallback + summary.missing
    assert spark.read.parquet(f"{work}/reports/core_ratios").where(F.col("ticker").isNull()).count() == 0


def test_stream_fetch_status_with_bounded_dedupe_state(spark, medium_dir):
    from ledgerlake.streaming import fetch_status as status

    log = status.fetch_log_stream(spark, medium_dir, file_glob="fetch_attempts.parquet")
    got = status.stream_fetch_status(spark, log, fresh_dir(spark, "test-status"), late_limit="1 day")
    batch = jobs.fetch_retry_outcomes(spark, medium_dir).select(
        "run_id", "ticker", "cik", "attempts", "outcome", "last_error"
    )
    assert same(got, batch)
