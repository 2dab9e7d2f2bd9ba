"""Jobs: each takes a session and the folder holding the input tables and
returns the job's result as a DataFrame (lazy unless the job writes files)."""

from __future__ import annotations

import datetime
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake import settings as S
from ledgerlake.operators import (
    breadth,
    derive,
    fetch_log,
    history,
    landing,
    name_match,
    periods,
    phases,
    quality,
    registry,
    resolve,
    studies,
    tag_relations,
)
from ledgerlake.plans import refresh as refresh_plan
from ledgerlake.plans import comparison, outlook, reports, saved_views, semantic, warehouse
from ledgerlake.plans.run import FilingRun
from ledgerlake.schemas import SERIES_KEY
from ledgerlake.session import fresh_dir
from ledgerlake.sources import documents as D
from ledgerlake.sources import files
from ledgerlake.sources.tables import read_filing_tables
from ledgerlake.streaming import fetch_status as fetch_status_stream
from ledgerlake.streaming import landing as landing_stream
from ledgerlake.streaming import overdue as overdue_stream


# --- landing -----------------------------------------------------------------

def flatten_company_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.flatten_company_facts(read_filing_tables(spark, data_dir).filer_documents)


def land_company_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the fetched documents into a new store (seeded from the landed rows)."""
    t = read_filing_tables(spark, data_dir)
    return landing.write_landed_store(spark, t.filer_documents, t.fact_points, fresh_dir(spark, "landed-store"))


def unreadable_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = fresh_dir(spark, "quarantine")
    D.document_problems(read_filing_tables(spark, data_dir).filer_documents).write.parquet(folder)
    return spark.read.parquet(folder)


def duplicate_datapoints(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.duplicate_datapoints(read_filing_tables(spark, data_dir).fact_points)


def malformed_dates_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.malformed_dates_report(FilingRun(spark, data_dir).landed(where=landing.has_bad_date()))


def refetch_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_filing_tables(spark, data_dir)
    return landing.refetch_changes(t.filer_documents, t.fact_points)


def landed_store_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    run = FilingRun(spark, data_dir)
    return landing.landed_store_freshness(run.documents, run.tables.fact_points, run.registry)


# --- resolution ----------------------------------------------------------------

def filter_annual_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    return FilingRun(spark, data_dir).annual(distinct=True)


def resolve_duration_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    run = FilingRun(spark, data_dir)
    return resolve.resolve_duration_facts(run.annual(), run.tag_map)


def resolve_instant_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    run = FilingRun(spark, data_dir)
    return resolve.resolve_instant_facts(run.annual(), run.tag_map)


def resolve_line_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return FilingRun(spark, data_dir).resolved


def densify_line_items(spark: SparkSession, data_dir: str) -> DataFrame:
    run = FilingRun(spark, data_dir)
    return resolve.densify_line_items(run.resolved, run.companies, run.tag_map, run.first_year, run.last_year)


# --- statements ----------------------------------------------------------------

def normalize_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize and write statement CSVs, summary, gaps and skipped companies."""
    return refresh_plan.write_normalization(spark, FilingRun(spark, data_dir), fresh_dir(spark, "normalize"))


def fallback_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return derive.fallback_values(FilingRun(spark, data_dir).filled)


def provenance_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.provenance_breakdown(FilingRun(spark, data_dir).statements)


def gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.gap_report(FilingRun(spark, data_dir).statements)


def skipped_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    run = FilingRun(spark, data_dir)
    return quality.skipped_companies(run.registry, run.tickers_with_data)


def normalization_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    run = FilingRun(spark, data_dir)
    skipped = quality.skipped_companies(run.registry, run.tickers_with_data)
    summary = quality.normalization_summary(run.statements, run.registry, skipped, run.first_year, run.last_year)
    folder = fresh_dir(spark, "normalization-summary")
    files.write_json(summary, folder)
    return files.read_json(spark, folder, summary.schema)


def company_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.company_coverage(FilingRun(spark, data_dir).statements)


def statement_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.statement_wide(FilingRun(spark, data_dir).statements)


def balance_sheet_identity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.balance_sheet_identity_check(FilingRun(spark, data_dir).statements)


def gross_profit_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.gross_profit_consistency(FilingRun(spark, data_dir).resolved)


def as_of_line_items(spark: SparkSession, data_dir: str, as_of: str = "2022-06-30") -> DataFrame:
    rows = FilingRun(spark, data_dir, as_of=as_of).statements
    return rows.select(F.lit(as_of).cast("date").alias("as_of"), "*")


# --- registry and star schema ---------------------------------------------------

def validate_filer_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine unusable registry entries (written, never raised)."""
    folder = fresh_dir(spark, "registry-quarantine")
    registry.validate_filer_registry(read_filing_tables(spark, data_dir).filers).write.parquet(folder)
    return spark.read.parquet(folder)


def dim_company(spark: SparkSession, data_dir: str) -> DataFrame:
    return FilingRun(spark, data_dir).dim_company


def dim_line_item(spark: SparkSession, data_dir: str) -> DataFrame:
    return FilingRun(spark, data_dir).dim_line_item


def _warehouse_tables(run: FilingRun) -> dict[str, DataFrame]:
    return {"dim_company": run.dim_company, "dim_line_item": run.dim_line_item, "fact_financials": run.fact}


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_primary_keys(_warehouse_tables(FilingRun(spark, data_dir)))


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    run = FilingRun(spark, data_dir)
    return quality.check_foreign_keys(run.fact, run.dim_company, run.dim_line_item)


def check_column_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_column_constraints(_warehouse_tables(FilingRun(spark, data_dir)))


# --- reports and views -------------------------------------------------------------

def cash_flow_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship report, exported as CSV with NULL written as NULL.

    The report is computed once and kept as Parquet, from which the CSV is
    written and the rows returned.
    """
    folder = fresh_dir(spark, "cash-flow-report")
    cash_flow_report(spark, data_dir).write.parquet(f"{folder}/rows")
    report = spark.read.parquet(f"{folder}/rows")
    files.export_report_csv(report, f"{folder}/csv")
    return report.orderBy("ticker", "fiscal_year")


def cash_flow_report(spark: SparkSession, data_dir: str) -> DataFrame:
    run = FilingRun(spark, data_dir)
    return reports.cash_flow_analysis(run.fact, run.dim_company)


def core_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    run = FilingRun(spark, data_dir)
    return reports.core_ratios(run.fact, run.dim_company)


def trend_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    run = FilingRun(spark, data_dir)
    return reports.trend_analysis(run.fact, run.dim_company, run.first_year, run.last_year)


def peer_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    run = FilingRun(spark, data_dir)
    return reports.peer_ranking(run.fact, run.dim_company)


def company_year_financials(spark: SparkSession, data_dir: str) -> DataFrame:
    return FilingRun(spark, data_dir).views["company_year_financials"]


def company_year_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return FilingRun(spark, data_dir).views["company_year_metrics"]


def subsector_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    return FilingRun(spark, data_dir).views["subsector_medians"]


def peer_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return FilingRun(spark, data_dir).views["peer_comparison"]


def peer_groups_all_years(spark: SparkSession, data_dir: str) -> DataFrame:
    run = FilingRun(spark, data_dir, first_year=S.FULL_HISTORY_FIRST_YEAR, last_year=S.FULL_HISTORY_LAST_YEAR)
    return run.views["peer_comparison"]


def publish_semantic_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the warehouse and name the shared views over its stored tables for this session."""
    fact, target = _loaded_warehouse(spark, data_dir)
    return semantic.publish_semantic_views(spark, fact, warehouse.read_table(spark, target, "dim_company"))


def semantic_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the warehouse, save the shared views over it in the catalog and describe their columns."""
    _, target = _loaded_warehouse(spark, data_dir)
    saved_views.save_views(spark, target)
    return saved_views.data_dictionary(spark)


def subsector_year_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.subsector_year_totals(FilingRun(spark, data_dir).metrics)


def top_revenue_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_revenue_companies(FilingRun(spark, data_dir).metrics)


def margin_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.margin_outliers(FilingRun(spark, data_dir).metrics)


def approx_subsector_margin_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.approx_subsector_margin_quantiles(FilingRun(spark, data_dir).metrics)


def audit_sample_company_years(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.audit_sample_company_years(FilingRun(spark, data_dir).metrics)


def revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    # Fiscal years may run one ahead of the calendar.
    last_year = datetime.date.today().year + 1
    run = FilingRun(spark, data_dir, first_year=S.FULL_HISTORY_FIRST_YEAR, last_year=last_year)
    return reports.revenue_forecast(run.metrics)


def loss_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    return outlook.loss_risk(FilingRun(spark, data_dir).metrics)


def quarterly_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    run = FilingRun(spark, data_dir)
    return periods.quarterly_statements(run.reported, run.landed(where=periods.interim_predicate(), distinct=False))


def calendar_year_financials(spark: SparkSession, data_dir: str) -> DataFrame:
    run = FilingRun(spark, data_dir)
    statements = derive.statement_rows(run.filled, run.tag_map, keys=("ticker", "fiscal_year", "periods"))
    return periods.calendar_year_financials(statements, run.tag_map)


def trailing_twelve_months(spark: SparkSession, data_dir: str) -> DataFrame:
    run = FilingRun(spark, data_dir)
    landed = run.landed(where=periods.interim_predicate(), distinct=False)
    return periods.trailing_twelve_months(landed.join(run.dim_company, "ticker", "left_semi"), run.tag_map)


def revenue_growth_phases(spark: SparkSession, data_dir: str) -> DataFrame:
    run = FilingRun(spark, data_dir)
    revenue = run.reported.where("line_item = 'total_revenue'")
    interim = run.landed(where=periods.interim_predicate(), distinct=False)
    return phases.revenue_growth_phases(periods.quarterly_statements(revenue, interim))


def financial_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    return comparison.financial_strength(FilingRun(spark, data_dir))


def earnings_per_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return comparison.earnings_per_share(FilingRun(spark, data_dir))


def comparability_review(spark: SparkSession, data_dir: str) -> DataFrame:
    return comparison.comparability_review(FilingRun(spark, data_dir))


def comparable_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    run = FilingRun(spark, data_dir)
    return comparison.comparable_companies(comparison.financial_profiles(run.fact, run.dim_company))


def peer_group_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return comparison.peer_group_drift(FilingRun(spark, data_dir).metrics)


# --- fetch log ------------------------------------------------------------------

def ingest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-run extraction summary, written as JSON (one object per run)."""
    summary = fetch_log.ingest_summary(read_filing_tables(spark, data_dir).fetch_attempts)
    folder = fresh_dir(spark, "ingest-summary")
    files.write_json(summary, folder)
    return files.read_json(spark, folder, summary.schema)


def fetch_retry_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return fetch_log.fetch_retry_outcomes(read_filing_tables(spark, data_dir).fetch_attempts)


def rate_limit_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return fetch_log.rate_limit_violations(read_filing_tables(spark, data_dir).fetch_attempts)


def backoff_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return fetch_log.backoff_violations(read_filing_tables(spark, data_dir).fetch_attempts)


def run_restart_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_filing_tables(spark, data_dir)
    return fetch_log.run_restart_coverage(t.fetch_attempts, D.document_index(t.filer_documents))


def filings_known_at_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    run = FilingRun(spark, data_dir)
    return fetch_log.filings_known_at_fetch(run.tables.fetch_attempts, run.landed(distinct=False))


def registry_entity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_filing_tables(spark, data_dir)
    return registry.registry_entity_groups(t.filers, t.fetch_attempts)


# --- studies and history ------------------------------------------------------------

def _annual_reports(run: FilingRun) -> DataFrame:
    return run.landed(where=F.col("form") == S.ANNUAL_FORM)


def tag_usage_study(spark: SparkSession, data_dir: str) -> DataFrame:
    run = FilingRun(spark, data_dir)
    # A tag is available for a company-year exactly when the per-tag choice
    # has a datapoint there, i.e. when an eligible candidate exists.
    available = (
        resolve.line_item_candidates(run.annual(), run.tag_map).select("tag", "ticker", "fiscal_year").distinct()
    )
    return studies.tag_usage_study(run.tag_map, run.resolved, available)


def _relation_values(run: FilingRun) -> DataFrame:
    # Copies of a datapoint are equal, so they change no relation.
    return run.landed(where=tag_relations.annual_report_predicate(), distinct=False)


def statement_formulas(spark: SparkSession, data_dir: str) -> DataFrame:
    return tag_relations.statement_formulas(_relation_values(FilingRun(spark, data_dir)))


def equivalent_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    run = FilingRun(spark, data_dir)
    return tag_relations.equivalent_tags(_relation_values(run), run.tag_map)


def gap_proposals(spark: SparkSession, data_dir: str) -> DataFrame:
    run = FilingRun(spark, data_dir)
    # The formulas are few and read three times below.
    formulas = tag_relations.statement_formulas(_relation_values(run)).checkpoint()
    missing = run.statements.where(F.col("source_tag") == S.MISSING_TAG)
    return tag_relations.gap_proposals(missing, formulas, run.annual(), run.tag_map)


def document_company_match(spark: SparkSession, data_dir: str) -> DataFrame:
    run = FilingRun(spark, data_dir)
    return name_match.document_company_match(D.document_names(run.documents, run.winners), run.registry)


def unmapped_tag_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    run = FilingRun(spark, data_dir)
    return studies.unmapped_tag_frequency(_annual_reports(run), run.tag_map)


def period_fiscal_year_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    return studies.period_fiscal_year_mismatch(_annual_reports(FilingRun(spark, data_dir)))


def filing_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    return studies.filing_lag(_annual_reports(FilingRun(spark, data_dir)))


def filing_lag_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    run = FilingRun(spark, data_dir)
    return studies.filing_lag_percentiles(studies.filing_lag(_annual_reports(run)), run.registry)


def approx_distinct_tags_per_company(spark: SparkSession, data_dir: str) -> DataFrame:
    return studies.approx_distinct_tags_per_company(FilingRun(spark, data_dir).landed(columns=SERIES_KEY))


def disclosure_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a sketch of each month's filings and merge them over the trailing twelve months."""
    folder = fresh_dir(spark, "monthly-sketches")
    breadth.monthly_sketches(FilingRun(spark, data_dir).landed(distinct=False)).write.parquet(folder)
    return breadth.trailing_breadth(spark.read.parquet(folder))


def restated_values(spark: SparkSession, data_dir: str) -> DataFrame:
    # Exact repeats cannot change restatements, so the store is not deduplicated.
    return history.restated_values(FilingRun(spark, data_dir).landed(distinct=False))


def amendment_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    forms = F.col("form").isin(S.ANNUAL_FORM, S.AMENDED_ANNUAL_FORM)
    return history.amendment_changes(FilingRun(spark, data_dir).landed(where=forms))


def company_year_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    run = FilingRun(spark, data_dir)
    in_dollars = (F.col("taxonomy") == S.GAAP_TAXONOMY) & F.col("unit").isin(*S.REPORTING_UNITS)
    later = run.landed(where=in_dollars & F.col("value").isNotNull(), distinct=False)
    return history.company_year_restatements(run.reported, later)


def line_item_value_history(spark: SparkSession, data_dir: str) -> DataFrame:
    run = FilingRun(spark, data_dir)
    return history.line_item_value_history(run.annual(), run.tag_map, run.companies)


# --- sinks, warehouse and the end-to-end refresh ------------------------------------

def statement_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = fresh_dir(spark, "statements")
    files.write_statement_csv(FilingRun(spark, data_dir).statements, folder)
    return files.read_statement_csv(spark, folder)


def export_report_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    report = cash_flow_report(spark, data_dir)
    folder = fresh_dir(spark, "cash-flow-export")
    files.export_report_csv(report, folder)
    return files.read_report_csv(spark, folder, report.schema).orderBy("ticker", "fiscal_year")


def _loaded_warehouse(spark: SparkSession, data_dir: str) -> tuple[DataFrame, str]:
    run = FilingRun(spark, data_dir)
    work = fresh_dir(spark, "warehouse-load")
    files.write_statement_csv(run.statements, f"{work}/statements")
    stored = warehouse.load_warehouse(spark, f"{work}/statements", run.registry, run.tag_map, f"{work}/warehouse")
    saved_views.follow_load(spark, f"{work}/warehouse")
    return stored, f"{work}/warehouse"


def load_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    return _loaded_warehouse(spark, data_dir)[0]


def reconcile_load(spark: SparkSession, data_dir: str) -> DataFrame:
    _, target = _loaded_warehouse(spark, data_dir)
    return warehouse.read_table(spark, target, "reconcile_load")


def incremental_fact_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = read_filing_tables(spark, data_dir)
    no_documents, no_points = tables.filer_documents.limit(0), tables.fact_points.limit(0)
    baseline = FilingRun(spark, tables=replace(tables, filer_documents=no_documents)).fact
    table = fresh_dir(spark, "fact-upsert")
    warehouse.seed_ticker_table(baseline, table)
    # A new document replaces all of its company's earlier datapoints, so these aren't read.
    changed = FilingRun(spark, tables=replace(tables, fact_points=no_points))
    return warehouse.upsert_tickers(spark, changed.fact, changed.winners.select("ticker"), table)


def refresh_financials(spark: SparkSession, data_dir: str) -> DataFrame:
    return refresh_plan.refresh_financials(spark, data_dir, fresh_dir(spark, "refresh"))


def stream_land_company_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_filing_tables(spark, data_dir)
    docs = landing_stream.document_stream(spark, data_dir, file_glob="filer_documents.parquet")
    return landing_stream.stream_land_company_facts(spark, docs, t.fact_points, fresh_dir(spark, "stream-landing"))


def stream_fetch_status(spark: SparkSession, data_dir: str) -> DataFrame:
    log = fetch_status_stream.fetch_log_stream(spark, data_dir, file_glob="fetch_attempts.parquet")
    return fetch_status_stream.stream_fetch_status(spark, log, fresh_dir(spark, "stream-fetch-status"))


def overdue_fetch_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    log = fetch_status_stream.fetch_log_stream(spark, data_dir, file_glob="fetch_attempts.parquet")
    return overdue_stream.stream_overdue_alarms(spark, log, fresh_dir(spark, "overdue-fetches"))
