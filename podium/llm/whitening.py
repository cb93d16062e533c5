"""Whitening of embeddings, with copies fitted and whitened once.

Identical vectors are grouped first. Their number, or one, is the weight of a
distinct vector in the fit, so a vector that a table repeats a million times costs
as much as any other. Covariances come from matrix products of centred vectors,
one partial product per task, added up on Spark. Only the sums and the square
matrix of the vectors' length reach the driver; their size does not depend on the
number of rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.llm.staging import staged

#: Directions with less than this share of all variance hold rounding errors only.
NO_VARIANCE = 1e-12


@dataclass(frozen=True)
class Moments:
    """Weighted moments of a column of vectors."""

    weight: int
    sums: list
    covariance: np.ndarray


@dataclass(frozen=True)
class Whitening:
    """Whitened rows and the fit behind them.

    ``rows`` has the columns of the input and ``whitened``, one number per
    component. ``explained`` is each component's share of the variance;
    ``identity_error`` the largest difference between the covariance of the
    whitened vectors and the identity.
    """

    rows: DataFrame
    fit: Moments
    explained: list[float]
    identity_error: float


def usable(vector: Column) -> Column:
    """Whether a vector is there and holds finite numbers only."""
    def finite(entry: Column) -> Column:
        return entry.isNotNull() & ~F.isnan(entry) & (F.abs(entry) < F.lit(float("inf")))
    return vector.isNotNull() & F.coalesce(F.forall(vector.cast("array<double>"), finite), F.lit(False))


def whiten(table: DataFrame, vector: str = "embedding", components: int = 8, count_copies: bool = True) -> Whitening:
    """Whiten the vectors of a table on their leading principal components.

    With ``count_copies`` every row weighs one in the fit, else every distinct
    vector does. Rows whose vector is NULL, or holds NULL, NaN or an infinite
    entry, are left out, and so are vectors of another length than the most
    frequent one. There are as many components as the vectors are long at most. A
    component without variance gives 0. Without vectors there are no rows. A column
    named ``whitened`` gives way to the new one.
    """
    rows = table.where(usable(F.col(vector)))
    lengths = rows.groupBy(F.size(vector).alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    size = lengths["size"] if lengths else 0
    kept = [name for name in table.columns if name.lower() != "whitened"]
    rows = rows.where(F.size(vector) == size).select(*kept)
    if not size:
        return Whitening(rows.withColumn("whitened", F.array().cast("array<double>")), Moments(0, [], np.zeros((0, 0))), [], 0.0)
    digest = F.struct(F.xxhash64(F.lit(1), vector).alias("a"), F.xxhash64(F.lit(2), vector).alias("b"))
    weight = F.count(F.lit(1)) if count_copies else F.lit(1).cast("long")
    distinct = staged(rows.groupBy(digest.alias("digest"), F.col(vector).alias("vector")).agg(weight.alias("weight")),
                      "distinct-vectors")

    fit = weighted_moments(distinct, "vector", size)
    values, directions = np.linalg.eigh(fit.covariance)
    order = np.argsort(-values, kind="stable")[:components]
    values, directions = values[order], directions[:, order]
    total = float(np.trace(fit.covariance))
    varied = values > NO_VARIANCE * total
    projection = directions * np.where(varied, 1 / np.sqrt(np.where(varied, values, 1)), 0)
    centre = _centre(fit)

    @F.pandas_udf("array<double>")
    def project(vectors: pd.Series) -> pd.Series:
        return pd.Series(list((_matrix(vectors, size) - centre) @ projection))

    whitened = staged(distinct.select("digest", "weight", project("vector").alias("whitened")), "whitened-vectors")
    left_over = weighted_moments(whitened, "whitened", len(values)).covariance - np.diag(varied.astype(float))
    known = {name.lower() for name in kept}
    key = next(name for name in ("digest", *(f"digest_{k}" for k in range(len(known) + 1))) if name not in known)
    joined = (rows.withColumn(key, digest).join(whitened.select(F.col("digest").alias(key), "whitened"), key)
              .select(*[rows[name] for name in kept], whitened["whitened"]))
    return Whitening(joined, fit, [float(value / total) if total else 0.0 for value in values],
                     float(np.abs(left_over).max(initial=0.0)))


def weighted_moments(table: DataFrame, column: str, size: int) -> Moments:
    """Moments of vectors of one length, each row counting ``weight`` times.

    Whole numbers are summed exactly. Vectors are centred before they are multiplied.
    """
    entries = table.select("weight", F.posexplode(column).alias("place", "entry"))
    sums = {row["place"]: row["total"] for row in entries.groupBy("place").agg(
        F.sum(F.col("entry") * F.col("weight")).alias("total")).collect()}
    weight = table.agg(F.coalesce(F.sum("weight"), F.lit(0))).first()[0]
    fit = Moments(weight, [sums.get(place, 0) for place in range(size)], np.zeros((size, size)))
    centre = _centre(fit)

    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        partial = np.zeros((size, size))
        for batch in batches:
            centred = _matrix(batch[column], size) - centre
            partial += (centred * batch["weight"].to_numpy()[:, None]).T @ centred
        yield pd.DataFrame({"line": range(size), "entries": list(partial)})

    partials = table.select(column, "weight").mapInPandas(products, "line int, entries array<double>")
    cells = (partials.select("line", F.posexplode("entries").alias("place", "entry"))
             .groupBy("line", "place").agg(F.sum("entry").alias("entry")).collect())
    for line, place, entry in cells:
        fit.covariance[line, place] = entry / weight if weight else 0.0
    return fit


def _centre(fit: Moments) -> np.ndarray:
    return np.array([total / fit.weight if fit.weight else 0.0 for total in fit.sums], float)


def _matrix(vectors: pd.Series, size: int) -> np.ndarray:
    return np.array(vectors.tolist(), float).reshape(len(vectors), size)
