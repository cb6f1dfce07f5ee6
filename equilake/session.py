"""Session helpers: recommended settings and a shared working folder."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Several stages are small in bytes but heavy in work (per-ticker windows,
    # JSON and HTML parsing, the backtest's expansion of holdings over dates).
    # Coalescing stops at 64 KB instead of 1 MB so such stages keep one task
    # per core; large shuffles are far above this and are unaffected.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "equilake", conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are written for."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that write tables, stream checkpoints or lineage cuts put them under
    this folder, so that every executor sees them and they survive the loss of
    an executor. The setting must be present; a machine-local folder is never
    chosen silently.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs that write need a shared folder")
    return path.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/{job}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df):
    """Materialise ``df`` once as a Parquet table in the shared folder and continue from the stored copy.

    Used where one intermediate feeds several branches of a plan: the branches
    prune different columns, so Spark would otherwise recompute it for each.
    Reading the stored copy back lets each branch read only its columns, and
    the copy survives the loss of the executors that computed it.
    """
    spark = df.sparkSession
    path = run_dir(spark, "stage")
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


@contextmanager
def shuffle_files_freed(spark: SparkSession) -> Iterator[None]:
    """Let every query that runs inside delete its shuffle files as soon as it ends.

    Otherwise they stay until the driver happens to collect its garbage. Meant for jobs of
    several steps that store what each step returns, so that no later step reads those files.
    """
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting, "false")
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)
