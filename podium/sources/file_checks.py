"""Checks that Parquet files have the declared columns, made where the files are read.

Parquet columns are matched by name, so a file with a renamed column would give
NULLs instead of an error. Footers are opened by the executors: for a table in one
Spark job over its files, for a stream by the tasks that read its files. A table in
the work folder records the files that passed, with their size and time of change,
so that later runs open only new or changed ones.

Executors open files with Arrow's file systems. Files on a file system that only
Spark can read are opened through Spark by the driver, a few at a time; for a
stream this happens when it starts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from podium.session import work_dir

FILES_AT_ONCE = 16
FILES_PER_TASK = 500
#: Arrow's names of file systems that Spark names otherwise.
ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3", "abfss": "abfs"}
CHECKED = "file string, size long, changed long"


def check_parquet_columns(spark: SparkSession, path: str, schema: StructType, record: str | None = None) -> int:
    """Fail when the columns of any file of a Parquet dataset differ from the schema; return the files opened.

    Names and order count; extra trailing columns are allowed so that a source
    may carry more than the job uses. ``record`` is the table of files that passed,
    by default one in the work folder for all datasets with these columns.
    """
    expected = schema.fieldNames()
    columns_key = hashlib.sha1(",".join(expected).encode()).hexdigest()[:12]
    record = record or work_dir(spark, "podium", "checked-files", columns_key)
    files = spark.createDataFrame([(file,) for file in spark.read.parquet(path).inputFiles()], "file string")
    try:
        checked = spark.read.schema(CHECKED).parquet(record).groupBy("file").agg(
            F.max_by(F.struct("size", "changed"), "changed").alias("known")).select("file", "known.*")
    except AnalysisException:
        checked = spark.createDataFrame([], CHECKED)
    tasks = max(1, min(files.count() // FILES_PER_TASK, 10_000))
    found = (files.join(checked, "file", "left").repartition(tasks)
             .mapInPandas(_open_footers, f"{CHECKED}, columns array<string>").where("columns IS NOT NULL").toPandas())

    unreadable = found["size"].isna()
    if unreadable.any():
        with ThreadPoolExecutor(FILES_AT_ONCE) as pool:
            found.loc[unreadable, "columns"] = pd.Series(
                list(pool.map(lambda file: spark.read.parquet(file).columns, found["file"][unreadable])),
                index=found.index[unreadable], dtype=object)
    for file, columns in zip(found["file"], found["columns"]):
        _compare(file, list(columns), expected)
    passed = found[~unreadable]
    if len(passed):
        rows = [(file, int(size), int(changed)) for file, size, changed in passed[["file", "size", "changed"]].values]
        spark.createDataFrame(rows, CHECKED).coalesce(1).write.mode("append").parquet(record)
    return len(found)


def checked_as_read(rows: DataFrame, schema: StructType) -> DataFrame:
    """``rows`` of Parquet files, failing at the first row of a file whose columns differ from the schema.

    Works on a stream too, where files keep landing: each micro-batch checks its own.
    """
    expected = schema.fieldNames()

    @F.pandas_udf("boolean")
    def as_declared(first_of: pd.Series) -> pd.Series:
        for file in first_of[first_of.notna()]:
            opened = _footer(file)
            if opened:
                _compare(file, opened[2], expected)
        return pd.Series(True, index=first_of.index)

    first_of = F.when(F.col("_metadata.row_index") == 0, F.col("_metadata.file_path"))
    # Not deterministic, so that no later filter runs first and skips a file's first row.
    return rows.where(as_declared.asNondeterministic()(first_of))


def _compare(file: str, found: list[str], expected: list[str]) -> None:
    if found[: len(expected)] != expected:
        raise ValueError(f"{file}: columns {found} do not match the declared {expected}")


def _footer(file: str, size: int | None = None,
            changed: int | None = None) -> tuple[int, int, list[str] | None] | None:
    """(size, time of change, columns) of a file; no columns if it is as known, None if Arrow can't reach it."""
    import pyarrow as pa
    import pyarrow.parquet as pq
    from pyarrow import fs

    scheme, _, rest = file.partition(":")
    try:
        system, path = fs.FileSystem.from_uri(f"{ARROW_SCHEMES.get(scheme, scheme)}:{rest}")
        info = system.get_file_info(path)
        if info.type != fs.FileType.File:
            return None
        milliseconds = info.mtime_ns // 1_000_000
        if (info.size, milliseconds) == (size, changed):
            return info.size, milliseconds, None
        with system.open_input_file(path) as opened:
            return info.size, milliseconds, pq.read_schema(opened).names
    except (pa.ArrowInvalid, pa.ArrowNotImplementedError, OSError):
        return None


def _open_footers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Files that are new or changed, with their columns; no size where Arrow can't reach them."""
    with ThreadPoolExecutor(FILES_AT_ONCE) as pool:
        for batch in batches:
            known = [(None, None) if pd.isna(size) else (int(size), int(changed))
                     for size, changed in zip(batch["size"], batch["changed"])]
            opened = pool.map(lambda one: _footer(one[0], *one[1]), zip(batch["file"], known))
            rows = [(file, *(footer or (None, None, []))) for file, footer in zip(batch["file"], opened)]
            yield pd.DataFrame({name: pd.Series(column, dtype=kind) for (name, kind), column in zip(
                (("file", object), ("size", "Int64"), ("changed", "Int64"), ("columns", object)), zip(*rows))})
