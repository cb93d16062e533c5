"""Spark session settings and the shared work folder.

The settings below are the ones every job relies on:

* adaptive execution with skew-join splitting, so a committee or team that holds
  a large share of all rows is split across tasks instead of landing in one;
* UTC session time, so recording days and Games windows do not depend on the
  machine running the job;
* ANSI mode (Spark's default), so a bad cast fails loudly unless a query asks for
  ``try_cast`` on purpose.

``work_dir`` answers "where may a job write intermediate tables and streaming
checkpoints?" with the folder the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

#: Target size of one shuffle partition after adaptive coalescing.
ADVISORY_PARTITION_BYTES = 128 * 1024 * 1024

BASE_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(ADVISORY_PARTITION_BYTES),
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def shuffle_partitions_for(input_bytes: int, partition_bytes: int = ADVISORY_PARTITION_BYTES,
                           minimum: int = 8) -> int:
    """Shuffle partitions so that each holds about ``partition_bytes`` of input.

    Adaptive execution coalesces partitions that turn out small, so erring high
    is cheap while erring low makes tasks spill; at 100 TB of results this gives
    roughly 800k partitions before coalescing, which is why clusters usually
    also raise ``spark.sql.files.maxPartitionBytes``.
    """
    return max(minimum, -(-int(input_bytes) // int(partition_bytes)))


def scale_settings(input_bytes: int) -> dict[str, str]:
    """Partition sizing for a run over ``input_bytes`` of source data.

    Scans split files into 256 MB tasks; shuffles start with one partition per
    128 MB of input and let adaptive execution coalesce the small ones, so a
    100 TB run starts near 800k shuffle partitions and a laptop run near 8.
    """
    partitions = shuffle_partitions_for(input_bytes)
    return {
        "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
    }


def source_bytes(spark: SparkSession, folder: str) -> int:
    """The size of all files below a folder, on any file system that Spark reads."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
             .selectExpr("coalesce(sum(length), 0)"))
    return int(files.first()[0])


def build_session(app_name: str = "podium", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None,
                  input_bytes: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on.

    ``input_bytes`` (the size of the source data) sizes scan and shuffle
    partitions with :func:`scale_settings`; ``shuffle_partitions`` overrides.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(BASE_CONF)
    if input_bytes:
        conf.update(scale_settings(input_bytes))
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the shared checkpoint root for intermediate output and progress.

    The root is the folder named in ``spark.checkpoint.dir`` itself, not the
    random folder Spark adds below it for each session, so tables and streaming
    progress outlive the session that wrote them. A local session without the
    setting gets a fresh temporary folder (tests); a cluster session without it
    is a configuration error, because a machine-local folder is not visible to
    the other executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local") or master.startswith("local-cluster"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="podium-checkpoints-"))
        root = spark.sparkContext.getCheckpointDir()
    return os.path.join(root, *parts) if parts else root
