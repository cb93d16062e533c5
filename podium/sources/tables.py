"""Scans of the raw sources and the published tables.

A *source folder* holds one dataset per source, named ``<name>.<format>``
(``results.parquet``, ``games.csv``, ...); each may be a single file or a folder
of part files. Every scan uses the declared schema from
:mod:`podium.sources.schemas`, so no pass is spent on inference and Catalyst can
prune columns and push filters into the reader from the start.
"""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from podium.sources import schemas
from podium.sources.file_checks import check_parquet_columns


def scan_csv(spark: SparkSession, path: str | list[str], schema: StructType | None = None,
             sep: str = ",", check_header: bool = True) -> DataFrame:
    """Read CSV files that have a header line.

    With a schema, each file's header must name the schema's columns in order
    (``enforceSchema=False``), so a file with swapped columns fails instead of
    mixing values by position. Without one, types are inferred (an extra pass).
    """
    reader = spark.read.option("header", True).option("sep", sep)
    if schema is None:
        reader = reader.option("inferSchema", True)
    else:
        reader = reader.schema(schema).option("enforceSchema", not check_header)
    return reader.csv(path)


def scan_csv_shards(spark: SparkSession, paths: Iterable[str],
                    schema: StructType = schemas.RESULT_FILE, sep: str = ",") -> DataFrame:
    """Read a list of same-layout CSV files as one table in a single scan.

    An explicit list rather than a glob: later editions may share the folder
    with a different layout. Every header is checked against the schema.
    """
    paths = list(paths)
    if not paths:
        raise ValueError("no result files given")
    return scan_csv(spark, paths, schema, sep, check_header=True)


def scan_parquet(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Load a Parquet dataset, with a declared schema when given."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


def source_path(root: str, name: str, fmt: str = "parquet") -> str:
    """Where source ``name`` lives in a source folder."""
    return os.path.join(root, f"{name}.{fmt}")


class SourceTables:
    """The raw sources of one delivery, read lazily with their declared schemas.

    ``fmt`` is ``"parquet"`` or ``"csv"``. By default source ``name`` lives at
    ``<root>/<name>.<fmt>``; ``paths`` maps a source to other files instead
    (one path or a list, e.g. one CSV per Games for the results, or
    differently named lookup files), and ``schemas`` overrides a declared
    schema (e.g. per-Games result files without ``recorded_at``). Columns of
    the declared schema that an override lacks are added as NULL, so every
    job runs on any layout. ``published_entries`` points at an entries table
    already published by the ingestion job; reports then read it (with year
    partitions pruned) instead of joining the raw results again.
    ``published_games`` and ``published_nocs`` do the same for the lookups, so
    reports need no raw table but the late editions. ``frames`` gives tables as
    DataFrames instead of files, such as cleaned ones. Each accessor
    returns a fresh lazy DataFrame; nothing is read until a job runs.
    """

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet",
                 check_columns: bool = False, paths: dict[str, str | list[str]] | None = None,
                 schemas: dict[str, StructType] | None = None,
                 published_entries: str | None = None, published_games: str | None = None,
                 published_nocs: str | None = None, frames: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.published_entries = published_entries
        self.published_games = published_games
        self.published_nocs = published_nocs
        self.root = root
        self.fmt = fmt
        self.check_columns = check_columns
        self.paths = dict(paths or {})
        self.schema_overrides = dict(schemas or {})
        self.frames = dict(frames or {})

    def with_frames(self, frames: dict[str, DataFrame]) -> SourceTables:
        """The raw tables of this delivery with some of them replaced; no earlier publication."""
        return SourceTables(self.spark, self.root, self.fmt, self.check_columns, self.paths,
                            self.schema_overrides, frames={**self.frames, **frames})

    def path(self, name: str) -> str | list[str]:
        return self.paths.get(name) or source_path(self.root, name, self.fmt)

    def table(self, name: str) -> DataFrame:
        declared = schemas.SOURCES[name]
        if name in self.frames:
            return self.frames[name].select(*declared.fieldNames())
        schema = self.schema_overrides.get(name, declared)
        path = self.path(name)
        if self.fmt == "csv":
            df = scan_csv(self.spark, path, schema)
        else:
            if self.check_columns:
                for one in (path if isinstance(path, list) else [path]):
                    check_parquet_columns(self.spark, one, schema)
            df = (self.spark.read.schema(schema).parquet(*path) if isinstance(path, list)
                  else scan_parquet(self.spark, path, schema))
        present = set(df.columns)
        return df.select(*[F.col(f.name) if f.name in present
                           else F.lit(None).cast(f.dataType).alias(f.name)
                           for f in declared.fields])

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.SOURCES:
            return self.table(name)
        raise AttributeError(name)
