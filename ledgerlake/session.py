"""Session-level helpers: shared work folders and versions of stored tables."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Intermediate tables and query outputs live there so that every executor
    can read them.  The setting belongs to the deployment; this function never
    invents a machine-local fallback.
    """
    path = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return path.rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the shared folder, for one run's outputs."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _hadoop_path(spark, path)
    return bool(fs.exists(hpath))


def write_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file (used to record that a stage finished)."""
    fs, hpath = _hadoop_path(spark, path)
    fs.create(hpath, True).close()


def newest_version(spark: SparkSession, folder: str) -> int:
    """Number of the newest completely written version in ``folder``; 0 if there is none."""
    fs, hpath = _hadoop_path(spark, folder)
    names = [status.getPath().getName() for status in fs.listStatus(hpath)] if fs.exists(hpath) else []
    versions = sorted((int(name) for name in names if name.isdigit()), reverse=True)
    return next((n for n in versions if path_exists(spark, f"{folder}/{n}/_SUCCESS")), 0)
