"""Alarms for companies that went too long without a successful fetch.

The fetch log is read as a stream.  A company's first request and its successes
are all that its alarms depend on, and neither repeats nor the order of arrival
change them.  Each micro-batch derives the alarms anew from that state and stores
them as a version of its own, so a late success withdraws an alarm and a restart
neither loses nor repeats one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.session import newest_version

LIMIT = "INTERVAL 90 DAYS"


def fetch_history(log: DataFrame) -> DataFrame:
    """Per company its first and last request and the times of its successes."""
    return log.groupBy("ticker").agg(
        F.min("requested_at").alias("first_request"),
        F.max("requested_at").alias("last_request"),
        F.collect_set(F.when(F.col("status_code") == 200, F.col("requested_at"))).alias("successes"),
    )


def overdue(history: DataFrame, limit: str = LIMIT) -> DataFrame:
    """Every wait for a success that reached ``limit``, up to the latest request of the whole log."""
    now = history.agg(F.max("last_request")).scalar()
    since = F.explode(F.array_union(F.array("first_request"), F.col("successes")))
    waits = history.select("ticker", since.alias("waiting_since"), "successes").select(
        "ticker",
        "waiting_since",
        (F.col("waiting_since") + F.expr(limit)).alias("alarm_at"),
        F.array_min(F.filter("successes", lambda time: time > F.col("waiting_since"))).alias("fetched_at"),
    )
    return waits.where(F.coalesce("fetched_at", now) >= F.col("alarm_at"))


def stream_overdue_alarms(spark: SparkSession, log: DataFrame, work_dir: str, limit: str = LIMIT) -> DataFrame:
    """Run the alarm stream over the available log; returns the newest alarms."""
    out = f"{work_dir}/alarms"

    def store(batch: DataFrame, batch_id: int) -> None:
        history = batch.persist()
        overdue(history, limit).write.mode("overwrite").parquet(f"{out}/{batch_id + 1}")
        history.unpersist()

    query = (
        fetch_history(log)
        .writeStream.outputMode("complete")
        .foreachBatch(store)
        .option("checkpointLocation", f"{work_dir}/_checkpoint/alarms")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.parquet(f"{out}/{newest_version(spark, out)}")
