"""Each company's fetch status per run, maintained from the fetch log as a stream.

Log rows may arrive late or twice.  The per-company aggregate counts distinct
``attempt_id``s, which its checkpointed state keeps, and is order-insensitive:
the outcome depends on whether any attempt succeeded and on the attempt with
the highest number, never on arrival order or repeats.  The result table is
rewritten from the aggregation state at each micro-batch, so a restart from the
checkpoint gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.sources.tables import stream_table

FETCH_LOG_SCHEMA = T.StructType(
    [
        T.StructField("attempt_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("run_started_at", T.TimestampNTZType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("cik", T.LongType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("requested_at", T.TimestampNTZType()),
        T.StructField("status_code", T.IntegerType()),
        T.StructField("error", T.StringType()),
        T.StructField("elapsed_ms", T.IntegerType()),
        T.StructField("response_bytes", T.LongType()),
    ]
)


def fetch_log_stream(spark: SparkSession, folder: str, file_glob: str = "*") -> DataFrame:
    """The fetch log read as a stream of the Parquet files, or folders of them, in ``folder``."""
    return stream_table(spark, FETCH_LOG_SCHEMA, folder, file_glob)


def fetch_status(log: DataFrame, late_limit: str | None = None) -> DataFrame:
    """Streaming aggregate: attempts, outcome and last error per run and company.

    By default every seen ``attempt_id`` stays in its company's state, so a
    repeat is ignored however late it arrives.  With ``late_limit`` (for
    example ``"1 day"``) ids are kept only within that watermark on
    ``requested_at``, which bounds the state for a log that never ends; a
    repeat arriving later than the limit would then be counted again.
    """
    last = F.struct("attempt", "requested_at", "attempt_id")
    if late_limit is None:
        # A deduplication before the aggregate would need state stores of its own.
        # Rows without an id are told apart by their number and time.
        request = F.struct("attempt_id", F.when(F.col("attempt_id").isNull(), last))
        unique, attempts = log, F.size(F.collect_set(request))
    else:
        # Watermarks need a zoned timestamp; the session-zone shift of the
        # wall-clock time does not change which ids are within the limit.
        unique = (
            log.withColumn("_event_time", F.col("requested_at").cast("timestamp"))
            .withWatermark("_event_time", late_limit)
            .dropDuplicatesWithinWatermark(["attempt_id"])
        )
        attempts = F.count(F.lit(1)).cast("int")
    agg = unique.groupBy("run_id", "ticker", "cik").agg(
        attempts.alias("attempts"),
        F.max(F.coalesce(F.col("status_code") == 200, F.lit(False))).alias("succeeded"),
        F.max_by(F.struct("status_code", "error"), last).alias("last"),
    )
    return agg.select(
        "run_id",
        "ticker",
        "cik",
        "attempts",
        F.when(F.col("succeeded"), F.lit("succeeded"))
        .when(F.col("last.error").isNotNull(), F.lit("failed"))
        .otherwise(F.lit("interrupted"))
        .alias("outcome"),
        F.col("last.error").alias("last_error"),
    )


def stream_fetch_status(
    spark: SparkSession, log: DataFrame, work_dir: str, late_limit: str | None = None
) -> DataFrame:
    """Run the status stream over the available log; returns the final table."""
    out = f"{work_dir}/fetch_status"

    def write_table(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out)

    query = (
        fetch_status(log, late_limit)
        .writeStream.outputMode("complete")
        .foreachBatch(write_table)
        .option("checkpointLocation", f"{work_dir}/_checkpoint/fetch_status")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.parquet(out)
