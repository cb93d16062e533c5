"""Relational building blocks: size-checked broadcast, unions, grouped counts.

Only the pieces Spark does not already give as one call live here; a plain
``select``, ``where``, ``distinct`` or ``orderBy`` is written directly where it is
used.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Largest dimension broadcast to every task: rows and bytes of string data.
BROADCAST_MAX_ROWS = 1_000_000
BROADCAST_MAX_BYTES = 64 * 1024 * 1024
#: Most rows of one part where a model keeps its training rows in memory.
ROWS_PER_PART = 500_000


@dataclass(frozen=True)
class SizeCheck:
    """Outcome of a bounded size probe of a DataFrame."""

    rows: int
    string_bytes: int
    within: bool


def _probe(df: DataFrame, max_rows: int) -> DataFrame:
    """One row (n, b): rows and string bytes among at most ``max_rows + 1`` rows."""
    strings = [F.coalesce(F.octet_length(F.col(f.name)), F.lit(0))
               for f in df.schema.fields if f.dataType.typeName() == "string"]
    width = reduce(lambda a, b: a + b, strings) if strings else F.lit(0)
    return (df.limit(max_rows + 1)
              .agg(F.count(F.lit(1)).alias("n"),
                   F.coalesce(F.sum(width), F.lit(0)).cast("long").alias("b")))


def probe_sizes(dfs: list[DataFrame], max_rows: int = BROADCAST_MAX_ROWS,
                max_bytes: int = BROADCAST_MAX_BYTES) -> list[SizeCheck]:
    """Count at most ``max_rows + 1`` rows of each DataFrame and their string bytes.

    All probes run as one Spark job. A probe reads no more than one row past
    the limit, so its cost is bounded even when a table turns out large, and
    its answer is a proven bound rather than an estimate from file sizes.
    """
    if not dfs:
        return []
    probes = [_probe(df, max_rows).select(F.lit(i).alias("i"), "n", "b")
              for i, df in enumerate(dfs)]
    found = {r["i"]: (int(r["n"]), int(r["b"])) for r in reduce(DataFrame.union, probes).collect()}
    return [SizeCheck(n, b, n <= max_rows and b <= max_bytes)
            for n, b in (found[i] for i in range(len(dfs)))]


def probe_size(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS,
               max_bytes: int = BROADCAST_MAX_BYTES) -> SizeCheck:
    """Bounded size probe of one DataFrame (see :func:`probe_sizes`)."""
    return probe_sizes([df], max_rows, max_bytes)[0]


def broadcast_if_bounded(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS,
                         max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Hint a broadcast join only when the probe proves ``df`` small.

    Otherwise the DataFrame is returned unhinted and Spark plans a shuffle
    join, which adaptive execution may still turn into a broadcast at runtime
    once it has measured the side.
    """
    return broadcast_all_bounded(df, max_rows=max_rows, max_bytes=max_bytes)[0]


def broadcast_all_bounded(*dfs: DataFrame, max_rows: int = BROADCAST_MAX_ROWS,
                          max_bytes: int = BROADCAST_MAX_BYTES) -> list[DataFrame]:
    """:func:`broadcast_if_bounded` for several lookups with one probe job."""
    checks = probe_sizes(list(dfs), max_rows, max_bytes)
    return [F.broadcast(df) if c.within else df for df, c in zip(dfs, checks)]


def in_even_parts(df: DataFrame, rows: int, most: int = ROWS_PER_PART, *keys: str) -> DataFrame:
    """``df``, which has ``rows`` rows, dealt evenly into parts of about ``most`` rows at the most.

    With ``keys``, rows with equal keys come into one part.

    Parquet files can hold very many repetitive rows in few bytes, so a scan task,
    which is cut by bytes, can hold far more in memory than its files suggest.
    """
    return df if rows <= most else df.repartition(-(-rows // most), *keys)


def union_positional(*dfs: DataFrame) -> DataFrame:
    """UNION ALL by column position; names come from the first input."""
    if not dfs:
        raise ValueError("nothing to union")
    return reduce(DataFrame.union, dfs)


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """UNION ALL matching columns by name."""
    if not dfs:
        raise ValueError("nothing to union")
    return reduce(DataFrame.unionByName, dfs)


def count_values_with_null(column: str) -> Column:
    """Number of distinct values of a column, NULL counted as one more value."""
    return F.count_distinct(F.struct(F.col(column)))


def count_when(predicate: Column) -> Column:
    """Rows of a group where ``predicate`` is true, as BIGINT."""
    return F.count(F.when(predicate, F.lit(1)))


def joined_with_repeats(value: Column, times: Column, sep: str = ",") -> Column:
    """Aggregate over pre-counted rows: each non-NULL ``value`` repeated ``times``.

    Groups are first reduced to one row per distinct value with its number of
    occurrences, so the list shuffled and sorted per group holds distinct values
    only; repeats are expanded after sorting. All-NULL groups give ''.
    """
    pairs = F.array_sort(F.collect_list(
        F.when(value.isNotNull(), F.struct(value.alias("v"), times.cast("int").alias("n")))))
    expanded = F.flatten(F.transform(pairs, lambda p: F.array_repeat(p["v"], p["n"])))
    return F.array_join(expanded, sep)
