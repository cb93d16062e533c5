"""Cheap exploratory views of the entries: sketches, percentiles, samples."""

from __future__ import annotations

from pyspark.sql import DataFrame

from podium.functions.expressions import edition_label
from podium.operators.approx import (
    approx_distinct,
    approx_percentiles,
    bernoulli_sample,
    heavy_hitters,
)


def approx_distinct_names_per_edition(entries: DataFrame) -> DataFrame:
    """(edition, names): estimated distinct athlete names per edition (1% rsd)."""
    return approx_distinct(entries, [edition_label().alias("edition")], "name", "names")


def approx_height_percentiles_by_sport(entries: DataFrame) -> DataFrame:
    """(sport, n, p50, p90): approximate median and 90th percentile of height."""
    return approx_percentiles(entries, ["sport"], "height", {"p50": 0.5, "p90": 0.9})


def sample_entries_by_edition(entries: DataFrame, fraction: float = 0.01,
                              seed: int = 7) -> DataFrame:
    """A Bernoulli sample of entries; each edition is represented in proportion."""
    return bernoulli_sample(entries, fraction, seed)


def approx_top_nocs(entries: DataFrame, support: float = 0.01) -> DataFrame:
    """(noc, entries): committees holding at least ``support`` of all entries."""
    return heavy_hitters(entries, "noc", support, "entries")


# The reports in plain SQL (see podium.plans.sql_context) -------------------

#: The heavy hitters are counted exactly, so their SQL statement is exact too.
APPROX_TOP_NOCS_SQL = """
SELECT noc, CAST(n AS DOUBLE) AS entries FROM (
  SELECT noc, count(*) AS n, sum(count(*)) OVER () AS total FROM e GROUP BY noc)
WHERE noc IS NOT NULL AND n >= 0.01 * total
"""
