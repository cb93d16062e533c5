"""Writers for the published tables.

Every writer *replaces* what it owns, so running a job twice, or again after it
stopped part way, leaves the same tables.

:func:`publish` keeps a few versions of a table side by side. A new version is
written into the folder of the oldest one and becomes current only when a marker
is added to it after its last row, so readers see the whole old table until the
whole new one is there, also when a write fails half-way. :func:`read_table` reads
the current version. The other writers overwrite a folder in place; they serve
tables that one job writes and reads itself.
"""

from __future__ import annotations

import json

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Versions of a published table on disk. A reader that has started can go on
#: until this many versions, less one, have been published after the one it reads.
VERSIONS = 3


def publish(df: DataFrame, path: str, partition_by: list[str] | None = None,
            clustered: bool = False) -> DataFrame:
    """Replace the published table at ``path`` by the rows of ``df``, and return it.

    ``clustered`` rows are clustered by the partition columns already.
    The rows may come from the table itself. One job at a time may publish a table.
    """
    latest = _latest(df.sparkSession, path)
    number = latest[0] + 1 if latest else 0
    folder = _version_folder(path, number)
    write_parquet_overwrite(df, f"{folder}/rows", partition_by, clustered)
    marker = df.sparkSession.range(number, number + 1, 1, 1).select(
        F.col("id").alias("number"), F.lit(df.schema.json()).alias("columns"))
    marker.write.mode("overwrite").parquet(f"{folder}/complete")
    return _rows(df.sparkSession, folder, df.schema)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """The current version of a published table, or else the Parquet table at ``path``.

    Folders of versions are hidden from Spark, so one whose first version never
    became complete is no table.
    """
    latest = _latest(spark, path)
    if latest is None:
        return spark.read.parquet(path)
    return _rows(spark, _version_folder(path, latest[0]), StructType.fromJson(json.loads(latest[1])))


def current_folder(spark: SparkSession, path: str) -> str | None:
    """The folder of the current version's Parquet files, for other programs that read them."""
    latest = _latest(spark, path)
    return f"{_version_folder(path, latest[0])}/rows" if latest else None


def _version_folder(path: str, number: int) -> str:
    return f"{path}/_version-{number % VERSIONS}"


def _rows(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{folder}/rows")


def _latest(spark: SparkSession, path: str) -> tuple[int, str] | None:
    """Number and columns of the newest complete version.

    The marker of the oldest version may vanish while it is read, as a writer is
    replacing it; that version is not the newest one.
    """
    try:
        markers = (spark.read.schema("number long, columns string").option("ignoreMissingFiles", True)
                   .parquet(f"{path}/_version-*/complete").collect())
    except AnalysisException:
        return None
    return max(map(tuple, markers), default=None)


def clustered_for(df: DataFrame, partition_by: list[str]) -> DataFrame:
    """Cluster rows by the partition columns before a partitioned write.

    After a shuffle on another key (the athletes join shuffles by athlete id)
    every task holds rows of every year, and a partitioned write would leave
    one small file per task and year. The rebalance hint shuffles by the
    partition columns instead, and adaptive execution splits a value too big
    for one task and merges small ones, so each year gets a few well-sized
    files.
    """
    return df.hint("rebalance", *partition_by)


def write_parquet_overwrite(df: DataFrame, path: str,
                            partition_by: list[str] | None = None, clustered: bool = False) -> None:
    """Full refresh of a Parquet table (all partitions replaced)."""
    if partition_by and not clustered:
        df = clustered_for(df, partition_by)
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def replace_partitions(df: DataFrame, path: str, partition_by: list[str], clustered: bool = False) -> None:
    """Replace only the partitions present in ``df``; others keep their rows.

    Re-running with the same batch rewrites the same partitions with the same
    rows, so the refresh is idempotent.
    """
    df = df if clustered else clustered_for(df, partition_by)
    (df.write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).parquet(path))


def save_bucketed_table(df: DataFrame, table: str, key: str, buckets: int = 10,
                        path: str | None = None, sort: bool = True) -> None:
    """Save a catalog table hashed into ``buckets`` by ``key``.

    A later group-by or join on ``key`` against a table bucketed the same way
    reads co-located buckets and skips the shuffle. With ``path`` the table's
    files live there (an external table) instead of the warehouse folder. A task
    writes one file per bucket at the most, so the rows are not moved before.
    """
    writer = df.write.format("parquet").mode("overwrite").bucketBy(buckets, key)
    if sort:
        writer = writer.sortBy(key)
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(table)


def publish_counted(df: DataFrame, path: str, partition_by: list[str] | None = None,
                    clustered: bool = False) -> int:
    """:func:`publish`, returning the number of rows written.

    The number comes from the footers of the written files, so it is right even
    if tasks ran again after a lost executor.
    """
    return publish(df, path, partition_by, clustered).count()


def stage(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a staging Parquet table at ``path`` and read it back.

    Later steps that read the staged rows several times (model fitting, many
    reports) read the narrow files instead of recomputing the plan, and a lost
    executor recomputes from the files, not from the raw sources.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def is_written(spark: SparkSession, path: str) -> bool:
    """Whether a table can be read at ``path``."""
    try:
        return bool(read_table(spark, path).columns)
    except AnalysisException:
        return False
