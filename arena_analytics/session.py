"""Session defaults and the shared working folder.

Jobs that write (the warehouse, quarantine tables, streaming sinks and their
checkpoints) put their files under the folder the cluster names in
``spark.checkpoint.dir``.  That folder must be shared storage on a cluster;
only when a session names none (a local session, a test) is a private
temporary folder assigned.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC timestamps (week numbers are elapsed
# time), ANSI casts (bad values fail instead of turning NULL) and adaptive
# execution (runtime broadcast of small sides, partition coalescing and
# skew-join splitting).
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Streaming aggregation state in RocksDB (off-heap, spills to disk).
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Delete checkpoint files once nothing refers to them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

REMOVE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(master: str | None = None, app_name: str = "arena-analytics",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_job_settings(spark)
    return spark


def apply_job_settings(spark: SparkSession) -> None:
    """Pin the runtime SQL settings the jobs depend on for correct results."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.ansi.enabled", "true")


def working_dir(spark: SparkSession) -> str:
    """The shared folder for job output, read from ``spark.checkpoint.dir``.

    When a local session names no such folder, a private temporary folder is
    created and registered as the checkpoint folder; on a cluster that is an
    error, as executors would not see each other's files.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    master = spark.sparkContext.master
    if master != "local" and not master.startswith("local["):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all "
                         f"executors share; this session runs on {master}")
    local = tempfile.mkdtemp(prefix="arena-work-")
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the working folder for one run of a job."""
    return f"{working_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Queries made and run in this block drop their shuffle files when they end.

    Otherwise the files stay on the executors' disks until the driver happens to
    collect garbage, so a job of many steps holds those of all earlier steps."""
    before = spark.conf.get(REMOVE_SHUFFLES, "false")
    spark.conf.set(REMOVE_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.set(REMOVE_SHUFFLES, before)


def store(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new folder under the working folder and read it from there:
    as ``materialize``, but in compressed columns, for wide rows such as texts."""
    path = fresh_dir(df.sparkSession, label)
    with shuffles_removed(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage.

    A plan that uses one intermediate result in several branches (a self-join,
    offsets joined back to rows) would otherwise recompute it per branch.  The
    result is written as a reliable checkpoint in the shared working folder,
    so a lost executor re-reads it instead of recomputing the whole lineage.
    """
    working_dir(df.sparkSession)
    with shuffles_removed(df.sparkSession):
        return df.select("*").checkpoint(eager=True)  # a query of its own: ``df`` may run again
