"""The fetch log: outcomes per run and company, rate-limit and back-off checks.

Rows logged twice share an ``attempt_id`` and are equal, so a full-row
``distinct`` removes them.  All groups are small (one company's attempts
within one run, or one second of one run), so windows never gather a large
share of the log in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.dates import parse_date

RETRYABLE_STATUSES = (429, 503)
RATE_LIMIT_PER_SECOND = 4
MICROS_PER_SECOND = 1_000_000
COMPANY = ("run_id", "ticker", "cik")


def unique_attempts(fetch_attempts: DataFrame) -> DataFrame:
    return fetch_attempts.distinct()


def _epoch_micros(ts: str) -> Column:
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col(ts))


def _request_end() -> Column:
    return F.timestamp_add("MILLISECOND", F.col("elapsed_ms"), F.col("requested_at"))


def company_outcomes(fetch_attempts: DataFrame) -> DataFrame:
    """Per run and company: attempts, statuses in order, outcome and last error."""
    a = unique_attempts(fetch_attempts)
    last = F.struct("attempt", "requested_at", "attempt_id")
    ordered = F.array_sort(F.collect_list(F.struct("attempt", "attempt_id", "status_code")))
    grouped = a.groupBy(*COMPANY).agg(
        F.first("run_started_at").alias("run_started_at"),
        F.count(F.lit(1)).cast("int").alias("attempts"),
        F.transform(ordered, lambda x: x["status_code"]).alias("statuses"),
        F.max(F.coalesce(F.col("status_code") == 200, F.lit(False))).alias("succeeded"),
        F.max_by(F.struct("status_code", "error"), last).alias("last"),
        F.sum("elapsed_ms").cast("bigint").alias("total_ms"),
    )
    outcome = (
        F.when(F.col("succeeded"), F.lit("succeeded"))
        .when(F.col("last.error").isNotNull(), F.lit("failed"))
        .otherwise(F.lit("interrupted"))
    )
    return grouped.select(
        *COMPANY,
        "run_started_at",
        "attempts",
        (F.col("attempts") - 1).alias("retries"),
        "statuses",
        "succeeded",
        outcome.alias("outcome"),
        F.col("last.error").alias("last_error"),
        "total_ms",
    )


def fetch_retry_outcomes(fetch_attempts: DataFrame) -> DataFrame:
    return company_outcomes(fetch_attempts).select(
        *COMPANY, "attempts", "retries", "statuses", "outcome", "last_error", "total_ms"
    )


def ingest_summary(fetch_attempts: DataFrame) -> DataFrame:
    """Per run: companies retrieved, companies failed with their last error, and
    the run's elapsed time from its start to the end of its last request."""
    outcomes = company_outcomes(fetch_attempts)
    per_run = outcomes.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("total_companies"),
        F.array_sort(F.collect_set(F.when(F.col("succeeded"), F.col("ticker")))).alias("succeeded"),
        F.array_sort(
            F.collect_list(
                F.when(
                    ~F.col("succeeded"),
                    F.struct("ticker", "cik", F.col("last_error").alias("error")),
                )
            )
        ).alias("failed"),
    )
    a = unique_attempts(fetch_attempts)
    timing = a.groupBy("run_id").agg(
        F.max("run_started_at").alias("run_started_at"),
        F.max_by(_request_end(), F.struct(F.col("requested_at"), _request_end())).alias("run_end"),
    )
    elapsed = F.bround(
        F.timestamp_diff("MICROSECOND", F.col("run_started_at"), F.col("run_end")).cast("decimal(38,6)")
        / F.lit(MICROS_PER_SECOND),
        1,
    ).cast("double")
    return per_run.join(timing, "run_id").select(
        "run_id", "run_started_at", "total_companies", "succeeded", "failed", elapsed.alias("elapsed_seconds")
    )


def rate_limit_violations(fetch_attempts: DataFrame, limit: int = RATE_LIMIT_PER_SECOND) -> DataFrame:
    """Requests whose following one-second window [t, t + 1s) in the same run
    holds more than ``limit`` requests.

    The window of a request in second ``b`` reaches into second ``b + 1``.
    Each request is therefore also placed, shifted back by one second, into
    the partition of second ``b - 1`` as a shadow.  Within a partition
    (run, second) the count is: real requests at or after t, plus shadows
    strictly before t.  Partitions hold one second of one run, so a burst in
    one run never lands in one task and no pairs are generated.
    """
    a = unique_attempts(fetch_attempts).select(
        "run_id", "attempt_id", "requested_at", _epoch_micros("requested_at").alias("t")
    )
    second = F.floor(F.col("t") / MICROS_PER_SECOND)
    real = a.select("run_id", "attempt_id", "requested_at", "t", second.alias("bucket"), F.lit(1).alias("real"))
    shadow = a.select(
        "run_id",
        F.lit(None).cast("bigint").alias("attempt_id"),
        F.lit(None).cast("timestamp_ntz").alias("requested_at"),
        (F.col("t") - MICROS_PER_SECOND).alias("t"),
        (second - 1).alias("bucket"),
        F.lit(0).alias("real"),
    )
    w = Window.partitionBy("run_id", "bucket").orderBy("t")
    counted = real.unionByName(shadow).select(
        "*",
        F.sum("real").over(w.rangeBetween(Window.currentRow, Window.unboundedFollowing)).alias("_at_or_after"),
        F.sum(1 - F.col("real")).over(w.rangeBetween(Window.unboundedPreceding, -1)).alias("_next_second"),
    )
    requests = F.col("_at_or_after") + F.coalesce(F.col("_next_second"), F.lit(0))
    return counted.where((F.col("real") == 1) & (requests > limit)).select(
        "run_id", "attempt_id", F.col("requested_at").alias("window_start"), requests.cast("bigint").alias("requests")
    )


def backoff_violations(fetch_attempts: DataFrame, retryable=RETRYABLE_STATUSES) -> DataFrame:
    """Retries sent sooner than 2^(a-1) seconds after the end of attempt a - 1,
    where that attempt was rate limited, hit a server error or timed out."""
    a = unique_attempts(fetch_attempts)
    w = Window.partitionBy(*COMPANY).orderBy("attempt", "attempt_id")
    prev = F.lag(F.struct("attempt", "status_code", _request_end().alias("end"))).over(w)
    with_prev = a.select("run_id", "ticker", "cik", "attempt", "attempt_id", "requested_at", prev.alias("prev"))
    retry = with_prev.where(
        (F.col("attempt") > 1)
        & (F.col("prev.attempt") == F.col("attempt") - 1)
        & (F.col("prev.status_code").isNull() | F.col("prev.status_code").isin(list(retryable)))
    )
    required_ms = (F.pow(F.lit(2), F.col("attempt") - 1) * 1000).cast("bigint")
    actual_micros = F.timestamp_diff("MICROSECOND", F.col("prev.end"), F.col("requested_at"))
    return retry.where(actual_micros < required_ms * 1000).select(
        "run_id",
        "ticker",
        "attempt",
        "attempt_id",
        required_ms.alias("required_ms"),
        F.floor(actual_micros / 1000).cast("bigint").alias("actual_ms"),
    )


def run_restart_coverage(fetch_attempts: DataFrame, documents_index: DataFrame) -> DataFrame:
    """Companies of each stopped run and its restart: fetched in which, and how
    many company-facts documents arrived between the stop and the restart's end.

    ``documents_index`` holds (file_name, fetched_at, ticker) of fetched files.
    """
    a = unique_attempts(fetch_attempts)
    runs = a.groupBy("run_id").agg(
        F.max("run_started_at").alias("run_started_at"),
        F.max_by(F.struct("status_code", "error"), F.struct("requested_at", "attempt_id")).alias("last"),
        F.max_by(_request_end(), F.struct(F.col("requested_at"), _request_end())).alias("run_end"),
    )
    stopped = runs.where(F.col("last.status_code").isNull() & F.col("last.error").isNull()).select(
        F.col("run_id").alias("stopped_run_id"), F.col("run_started_at").alias("window_start")
    )
    pairs = stopped.join(
        runs.select(F.col("run_id").alias("restart_run_id"), F.col("run_end").alias("window_end")),
        F.col("restart_run_id") == F.col("stopped_run_id") + 1,
    )
    roles = pairs.select(
        "stopped_run_id",
        "restart_run_id",
        "window_start",
        "window_end",
        F.explode(
            F.array(
                F.struct(F.col("stopped_run_id").alias("run_id"), F.lit(True).alias("is_stopped")),
                F.struct(F.col("restart_run_id").alias("run_id"), F.lit(False).alias("is_stopped")),
            )
        ).alias("role"),
    ).select("stopped_run_id", "restart_run_id", "window_start", "window_end", "role.*")
    ok = F.coalesce(F.col("status_code") == 200, F.lit(False))
    tickers = (
        a.join(roles, "run_id")
        .groupBy("stopped_run_id", "restart_run_id", "window_start", "window_end", "ticker")
        .agg(
            F.max(ok & F.col("is_stopped")).alias("in_stopped"),
            F.max(ok & ~F.col("is_stopped")).alias("in_restart"),
        )
    )
    docs = (
        tickers.select("stopped_run_id", "ticker", "window_start", "window_end")
        .join(documents_index.select("ticker", "fetched_at"), "ticker")
        .where(F.col("fetched_at").between(F.col("window_start"), F.col("window_end")))
        .groupBy("stopped_run_id", "ticker")
        .agg(F.count(F.lit(1)).alias("documents"))
    )
    return tickers.join(docs, ["stopped_run_id", "ticker"], "left").select(
        "stopped_run_id",
        "restart_run_id",
        "ticker",
        "in_stopped",
        "in_restart",
        F.coalesce(F.col("documents"), F.lit(0)).cast("bigint").alias("documents"),
    )


def filings_known_at_fetch(fetch_attempts: DataFrame, landed: DataFrame) -> DataFrame:
    """Per request, the company's newest filing of that day or earlier, and how many
    filings had come since its last successful fetch.  A fetch with none was not needed.

    Filings and requests of a company are put in one order of time, and each request
    takes the newest filing before it.  Datapoints are first reduced to their filings, so
    a company's window holds a row for each filing.  A filing with several dates counts
    from the first; filings without a real date are left out.
    """
    filings = (
        landed.select("ticker", "accession_number", parse_date("filed").alias("day"))
        .where("day IS NOT NULL")
        .groupBy("ticker", "accession_number")
        .agg(F.min("day").alias("day"))
    )
    requests = unique_attempts(fetch_attempts).select(
        "run_id",
        "ticker",
        "attempt_id",
        "requested_at",
        F.coalesce(F.col("status_code") == 200, F.lit(False)).alias("succeeded"),
        F.to_date("requested_at").alias("day"),
        F.lit(True).alias("is_request"),
    )
    events = requests.unionByName(filings.withColumn("is_request", F.lit(False)), allowMissingColumns=True)
    in_time = Window.partitionBy("ticker").orderBy("day", "is_request", "requested_at", "attempt_id", "accession_number")
    so_far = in_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filing = F.when(~F.col("is_request"), F.struct("day", "accession_number"))
    known = events.select(
        "*", F.count(filing).over(so_far).alias("known"), F.last(filing, ignorenulls=True).over(so_far).alias("newest")
    )
    fetched = F.last(F.when(F.col("succeeded"), F.col("known")), ignorenulls=True)
    before = fetched.over(in_time.rowsBetween(Window.unboundedPreceding, -1))
    return (
        known.withColumn("new_filings", F.col("known") - F.coalesce(before, F.lit(0)))
        .where("is_request")
        .select(
            "run_id",
            "ticker",
            "attempt_id",
            "requested_at",
            "succeeded",
            F.col("newest.accession_number").alias("newest_filing"),
            F.col("newest.day").alias("filed"),
            F.datediff("day", "newest.day").alias("days_since_filing"),
            "new_filings",
        )
    )
