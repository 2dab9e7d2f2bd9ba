"""Physical-plan properties: filters reach the scan, no Python in the hot path."""

from ledgerlake.plans import jobs
from ledgerlake.plans.run import FilingRun


def plan_text(df):
    """The formatted physical plan, as ``explain("formatted")`` prints it."""
    jvm = df.sparkSession._jvm
    mode = jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


def test_no_python_evaluation_in_core_jobs(spark, small_dir):
    for name in ("normalize_statements", "cash_flow_analysis", "peer_comparison", "rate_limit_violations"):
        text = plan_text(getattr(jobs, name)(spark, small_dir))
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text, name


def test_annual_filter_reaches_parquet_scan(spark, small_dir):
    text = plan_text(FilingRun(spark, small_dir).annual())
    pushed = [line for line in text.splitlines() if line.startswith("PushedFilters")]
    assert any("EqualTo(form,10-K)" in p and "EqualTo(unit,USD)" in p and "GreaterThanOrEqual(fiscal_year,2019)" in p for p in pushed)


def test_tag_map_is_broadcast(spark, small_dir):
    text = plan_text(FilingRun(spark, small_dir).resolved)
    assert "BroadcastHashJoin" in text or "BroadcastExchange" in text


def window_partitions(df):
    """Partition columns of every window operator in the physical plan."""
    import json

    plan = df._jdf.queryExecution().executedPlan()
    if "Adaptive" in plan.getClass().getName():
        plan = plan.inputPlan()
    specs = []
    for node in json.loads(plan.toJSON()):
        if node["class"].endswith("WindowExec"):
            specs.append([expr[0].get("name") for expr in node["partitionSpec"]])
    return specs


def test_no_datapoint_window_is_global_or_per_ticker(spark, small_dir):
    # One company may hold a large share of all datapoints, so windows over
    # datapoints must partition below the ticker.
    for name in (
        "resolve_line_items",
        "resolve_duration_facts",
        "resolve_instant_facts",
        "line_item_value_history",
        "rate_limit_violations",
        "backoff_violations",
    ):
        specs = window_partitions(getattr(jobs, name)(spark, small_dir))
        assert specs, name
        for spec in specs:
            assert len(spec) >= 2, (name, spec)
