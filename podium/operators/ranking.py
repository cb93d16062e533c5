"""Competition ranking and top-k with ties, without a global single-task window.

``rank`` here is competition ranking: 1 + the number of rows in the same group
with a strictly larger value, so equal values share a rank and the next rank
skips. Within small groups (the committees of one year) a window ranks each
group in one task. Across a whole dataset a window would pull every row into
one task; there the ranks are computed on the histogram of distinct values
(one row per value, built by a partial aggregation map-side) and joined back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def value_ranks(df: DataFrame, value: str, groups: list[str] | None = None) -> DataFrame:
    """(groups..., value, rank) for every distinct value of each group."""
    groups = list(groups or [])
    hist = df.groupBy(*groups, value).agg(F.count(F.lit(1)).alias("_n"))
    above = (Window.partitionBy(*groups).orderBy(F.desc(value))
             .rowsBetween(Window.unboundedPreceding, -1))
    return hist.select(*groups, value,
                       (F.coalesce(F.sum("_n").over(above), F.lit(0)) + 1).cast("int")
                       .alias("rank"))


def rank_by_value(df: DataFrame, value: str, groups: list[str] | None = None) -> DataFrame:
    """Add ``rank`` (competition rank, largest value first) within each group.

    With groups, a window ranks each group's rows in one task, which suits
    aggregated tables whose groups are small (the committees of one year).
    Without groups, ranks come from the value histogram joined back, so no
    task ever holds all rows.
    """
    groups = list(groups or [])
    if groups:
        w = Window.partitionBy(*groups).orderBy(F.desc(value))
        return df.withColumn("rank", F.rank().over(w))
    return df.join(value_ranks(df, value), [value])


def top_k_with_ties(df: DataFrame, value: str, k: int, groups: list[str] | None = None) -> DataFrame:
    """Rows ranked ``k`` or better within their group; everyone tied at the cut-off stays.

    With groups, this is the window rank of :func:`rank_by_value` filtered.
    Without groups, the cut is taken on the value histogram: distinct values
    have distinct ranks, so at most ``k`` values survive, and those few rows
    are broadcast, because the join key is the ranked value, shared by many
    rows, and a shuffle on it would send all rows of a common value to one task.
    """
    groups = list(groups or [])
    if groups:
        return rank_by_value(df, value, groups).where(F.col("rank") <= int(k))
    ranks = F.broadcast(value_ranks(df, value).where(F.col("rank") <= int(k)))
    return df.join(ranks, [value])
