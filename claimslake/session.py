"""Session settings the jobs rely on, and the shared work folder."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings every job wants: UTC wall clock, adaptive execution with skew
# handling and partition coalescing, Arrow for the few pandas hand-offs.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "claimslake", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with :data:`RECOMMENDED_CONF` applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_work_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Landing zones, bronze/silver tables and stream checkpoints of a job run
    live below it, so that they survive the loss of any executor.  The
    setting must be present; a job never falls back to a machine-local
    temporary folder.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if not value:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example an object-store or HDFS path) before running jobs")
    return value.rstrip("/")


@contextmanager
def brief_shuffles(spark: SparkSession) -> Iterator[None]:
    """Drop an action's shuffle files as soon as it ends, for all DataFrames made in this block.

    Spark otherwise keeps them until the driver collects garbage, which a job
    that works in many steps may not see before its disks are full.
    """
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, "false")
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def stored(df: DataFrame) -> DataFrame:
    """``df`` read back from the checkpoint folder; the shuffle files that led to it are gone."""
    with brief_shuffles(df.sparkSession):
        return df.select("*").checkpoint()
