"""Session settings and the shared folder that jobs write to.

Jobs that publish tables or stage intermediate data write below the folder the
cluster names in ``spark.checkpoint.dir``: it is shared by all executors and
survives the loss of any of them, unlike a machine-local temporary folder.
"""

from __future__ import annotations

import math
import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession

# Settings the jobs are written for. Adaptive execution re-plans joins and
# coalesces partitions from runtime sizes and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
}


# Additional settings for a large cluster reading tens of terabytes. Shuffles
# start with many partitions and adaptive execution coalesces them to about
# 256 MiB each, so no reduce task holds more than fits in executor memory;
# scans split files into 256 MiB pieces; a dimension is broadcast only while
# it stays below 64 MiB at runtime, else it is shuffle-joined; a shuffle
# partition five times the median (and above 512 MiB) is split as skewed.
CLUSTER_CONF = {
    "spark.sql.shuffle.partitions": "20000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
}

# Rows that one task is to sort or group at most. Adaptive execution joins small shuffle partitions by their
# compressed size, and repetitive rows take many times that size in memory.
ROWS_PER_TASK = 500_000


def task_count(spark: SparkSession, rows: int = 0) -> int:
    """In how many partitions to deal out ``rows`` rows, so that the memory of a task does not grow with them."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), math.ceil(rows / ROWS_PER_TASK))


def apply_recommended_conf(spark: SparkSession, cluster: bool = False) -> None:
    """Set the runtime SQL settings above on an existing session (``cluster`` adds CLUSTER_CONF)."""
    settings = {**RECOMMENDED_CONF, **(CLUSTER_CONF if cluster else {})}
    for key, value in settings.items():
        spark.conf.set(key, value)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and written tables.

    Taken from the session: the ``spark.checkpoint.dir`` setting, else the
    checkpoint folder set on the SparkContext. Raises when neither is set.
    """
    sc = spark.sparkContext
    path = sc.getConf().get("spark.checkpoint.dir") or sc.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "no shared folder: set spark.checkpoint.dir (or call "
            "SparkContext.setCheckpointDir) to a folder all executors can reach"
        )
    return path.rstrip("/")


def new_run_id() -> str:
    """A sortable, unique name for one run: UTC time to the millisecond + random suffix."""
    now = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")[:-3]
    return f"{now}-{uuid.uuid4().hex[:8]}"


def run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder below the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/transitlake/{purpose}/{new_run_id()}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on whatever file system the path names."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return bool(fs.exists(jvm_path))


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created earlier in the same run (never an input path)."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    fs.delete(jvm_path, True)
