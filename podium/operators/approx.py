"""Approximate aggregates and sampling for exploration over very large entries.

All of them are single-pass, mergeable aggregations that Spark computes
partially on each partition (HyperLogLog++ sketches, quantile summaries,
counts), so the shuffle carries sketches rather than rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Relative standard deviation of the distinct-count sketch: 1% (5% error is 5 sigma).
DISTINCT_RSD = 0.01

#: Rank accuracy of the percentile sketch: rank error at most n / accuracy.
PERCENTILE_ACCURACY = 10_000


def approx_distinct(df: DataFrame, keys: list[Column | str], value: str,
                    alias: str, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct non-NULL ``value`` per group, as DOUBLE."""
    return df.groupBy(*keys).agg(
        F.approx_count_distinct(value, rsd).cast("double").alias(alias))


def approx_percentiles(df: DataFrame, keys: list[Column | str], value: str,
                       quantiles: dict[str, float],
                       accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Row count ``n`` and approximate quantiles of non-NULL ``value`` per group."""
    probs = list(quantiles.values())
    rows = df.where(F.col(value).isNotNull())
    out = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(value, probs, accuracy).alias("_q"))
    return out.select(*[c for c in out.columns if c != "_q"],
                      *[F.col("_q")[i].alias(name) for i, name in enumerate(quantiles)])


def bernoulli_sample(df: DataFrame, fraction: float, seed: int = 7) -> DataFrame:
    """Keep each row independently with probability ``fraction``.

    The random stream is seeded per partition, so a recomputed partition after
    an executor loss draws the same rows again.
    """
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    return df.where(F.rand(seed) < F.lit(float(fraction)))


def heavy_hitters(df: DataFrame, key: str, support: float, alias: str = "count") -> DataFrame:
    """Keys holding at least ``support`` of all rows, with their (DOUBLE) row count.

    One scan: a grouped count combined map-side, so each task ships one row
    per distinct key it saw. The grand total (NULL keys included) is the sum
    of those per-key counts, taken by a window over the aggregated rows, one
    per distinct key. Suited to keys of bounded cardinality such as committee
    codes, where exact counts cost less than a sketch.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    total = F.sum("_n").over(Window.partitionBy())
    return (counts.withColumn("_total", total)
            .where(F.col(key).isNotNull()
                   & (F.col("_n") >= F.lit(float(support)) * F.col("_total")))
            .select(key, F.col("_n").cast("double").alias(alias)))
