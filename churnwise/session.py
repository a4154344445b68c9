"""Spark session settings the jobs are designed for.

On a cluster the session normally comes from the platform; ``configure``
applies the few settings the jobs rely on (UTC session time zone, adaptive
execution with skew-join splitting) to whatever session it is given.
``local_session`` builds a local session for development and tests.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every job assumes: timestamps are UTC instants; AQE re-plans joins
# at run time (broadcast when a side proves small, split skewed partitions,
# coalesce tiny ones).
JOB_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
}


# Tasks are sized by compressed bytes, and rows of ids and flags take about five each.  At
# Spark's usual 64 MB a task would sort over ten million of them for every table it joins.
TASK_SIZE = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


def configure(spark: SparkSession) -> SparkSession:
    """Apply the job settings; a session that has its own task size keeps it."""
    for key, value in JOB_SETTINGS.items():
        spark.conf.set(key, value)
    if spark.conf.get(TASK_SIZE, None) is None:
        spark.conf.set(TASK_SIZE, "8m")
    return spark


MB = 1 << 20


def scale_settings(input_bytes: int, target_partition_mb: int = 256,
                   scan_partition_mb: int = 512, broadcast_mb: int = 64) -> dict[str, str]:
    """Partition sizing for a run over ``input_bytes`` of Parquet input.

    Scan splits of ``scan_partition_mb`` keep read tasks in the hundreds of
    thousands at 100 TB rather than millions; the initial shuffle partition
    count gives roughly ``target_partition_mb`` per reducer for a shuffle as
    large as the input (AQE then coalesces smaller shuffles toward the same
    advisory size, so no reducer has to spill a multi-gigabyte partition);
    partitions over 4x the advisory size and over 1 GB count as skewed and are
    split.  Broadcasts stay capped at ``broadcast_mb`` and are decided by AQE
    from measured sizes.
    """
    initial = max(1, -(-input_bytes // (target_partition_mb * MB)))
    return {
        "spark.sql.files.maxPartitionBytes": str(scan_partition_mb * MB),
        "spark.sql.shuffle.partitions": str(initial),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(initial),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_mb * MB),
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(1024 * MB),
        "spark.sql.adaptive.autoBroadcastJoinThreshold": str(broadcast_mb * MB),
        "spark.sql.autoBroadcastJoinThreshold": str(10 * MB),
    }


TASK_ROWS = 250_000


@contextmanager
def small_tasks(spark: SparkSession, rows: int = 0, size_mb: int = 4) -> Iterator[None]:
    """Give each task of the jobs run inside few rows; ``rows`` is how many there are in all.

    Spark sizes tasks by their compressed bytes.  Rows of a few numbers each compress so
    well that a task of the usual size would sort or count many millions of them in memory.
    """
    count = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-rows // TASK_ROWS))
    settings = {TASK_SIZE: f"{size_mb}m",
                "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(count)}
    before = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def input_bytes(spark: SparkSession, folder: str) -> int:
    """Total size of the files under ``folder`` (any Hadoop-compatible file system)."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return int(fs.getContentSummary(path).getLength())


def configure_for_input(spark: SparkSession, input_bytes: int, **sizes: int) -> SparkSession:
    """Apply the job settings and the partition sizing for ``input_bytes``."""
    configure(spark)
    for key, value in scale_settings(input_bytes, **sizes).items():
        spark.conf.set(key, value)
    return spark


def local_session(cores: int = 8, shuffle_partitions: int | None = None,
                  app_name: str = "churnwise") -> SparkSession:
    """A local session sized for development and tests (web UI off)."""
    builder = (SparkSession.builder.master(f"local[{cores}]").appName(app_name)
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.driver.memory", "8g")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true"))
    for key, value in JOB_SETTINGS.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_folder(spark: SparkSession) -> str:
    """The shared folder jobs write versioned tables and checkpoints under.

    It is the cluster's checkpoint folder (``spark.checkpoint.dir``).  Only a
    local session without one gets a fresh temporary folder of its own.
    """
    folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        folder = tempfile.mkdtemp(prefix="churnwise-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir() or folder
