"""Near-duplicate vectors by random-hyperplane hashing with exact verification.

The side of a random hyperplane on which a vector lies is one bit; two vectors
at an angle t agree in a bit with probability 1 - t/pi. The key of a hash table has
as many bits as it takes to number the vectors, so buckets do not fill up with
vectors that meet by chance as a table grows. There are as many hash tables as keep
the probability of missing a pair at the limit, in all of them, below ``MAX_MISSED``.

Vectors that share a bucket are compared exactly, in blocks: a bucket with many
members is cut into blocks of about ``BLOCK`` vectors, and every two blocks are
one unit of work, so that none grows with the bucket; small buckets are compared
many at a time. A block pair gives
back counts of links and one link to a representative per vector, not all
pairs. A pair that meets in several tables counts in the first of them alone.

Equal vectors take part as one, with their number as weight.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.llm.staging import staged
from podium.operators.graph import connected_components

MIN_COSINE = 0.98
MIN_BITS = 20
MAX_MISSED = 1e-6
BLOCK = 1000
SEED = 17


def key_sizes(vectors: int, min_cosine: float) -> tuple[int, int]:
    """(bits of a key, number of hash tables) for so many vectors."""
    bits = min(max(MIN_BITS, vectors.bit_length()), 62)
    met = (1 - math.acos(min(min_cosine, 1.0)) / math.pi) ** bits
    return bits, 1 if met == 1 else math.ceil(math.log(MAX_MISSED) / math.log1p(-met))


def hyperplane_keys(vectors: np.ndarray, bits: int, tables: int) -> np.ndarray:
    """One row of ``tables`` integer keys per row of ``vectors``."""
    planes = np.random.default_rng(SEED).standard_normal((vectors.shape[1], tables * bits))
    sides = (vectors @ planes > 0).reshape(len(vectors), tables, bits)
    return sides @ (1 << np.arange(bits, dtype=np.int64))


def _keys(vector: Column, bits: int, tables: int) -> Column:
    @F.pandas_udf("array<long>")
    def keys(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            out = pd.Series([None] * len(batch), dtype=object)
            for _, same in batch.groupby(batch.map(len)):
                for start in range(0, len(same), BLOCK):
                    part = same.iloc[start:start + BLOCK]
                    found = hyperplane_keys(np.stack(part.to_numpy()).astype(np.float64), bits, tables)
                    for at, row in zip(part.index, found):
                        out[at] = row
            yield out

    return keys(vector)


def compare_equal_blocks(rows: pd.DataFrame, unit: np.ndarray, keys: np.ndarray, at: np.ndarray,
                         min_cosine: float) -> pd.DataFrame:
    """Links within each of several buckets of one size; row k of ``at`` has the places of bucket k's members."""
    def column(name: str) -> np.ndarray:
        return rows[name].to_numpy()[at]

    near = unit[at] @ unit[at].transpose(0, 2, 1) >= min_cosine
    members = np.arange(at.shape[1])
    near[:, members, members] = False
    block, whole = column("block"), column("low")[:, 0] == column("high")[:, 0]
    near &= (block[:, :, None] != block[:, None, :]) | whole[:, None, None]
    some = near.any(axis=(1, 2))
    at, near = at[some], near[some]
    if not len(at):
        return pd.DataFrame({"id": [], "links": [], "near_id": []}, dtype="int64")
    table = column("t")[:, 0]
    for earlier in range(table.max()):
        key = keys[at, earlier]
        near &= (key[:, :, None] != key[:, None, :]) | (table <= earlier)[:, None, None]
    links = np.where(near, column("copies")[:, None, :], 0).sum(axis=2)
    label = np.tile(members, (len(at), 1))
    while True:
        lower = np.minimum(label, np.where(near, label[:, None, :], len(members)).min(axis=2))
        if (lower == label).all():
            break
        label = lower
    ids, linked = column("id"), near.any(axis=2)
    return pd.DataFrame({"id": ids[linked], "links": links[linked],
                         "near_id": np.take_along_axis(ids, label, axis=1)[linked]})


def compare_blocks(rows: pd.DataFrame, min_cosine: float) -> pd.DataFrame:
    """Links within blocks, or between two blocks, of any number of buckets.

    Returns (id, links, near_id) for every vector with a link found here first:
    the number of rows it links with, and the smallest id of its group here.
    """
    found = []
    for _, same in rows.groupby("dims"):
        same = same.assign(bucket=same.groupby(["label", "t", "key", "low", "high"]).ngroup())
        same = same.sort_values(["bucket", "id"], ignore_index=True)
        vectors = np.stack(same["vector"].to_numpy()).astype(np.float64)
        unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        keys = np.stack(same["keys"].to_numpy())
        _, starts, sizes = np.unique(same["bucket"], return_index=True, return_counts=True)
        for size in np.unique(sizes[sizes > 1]):
            alike = starts[sizes == size][:, None] + np.arange(size)
            step = max(1, BLOCK * BLOCK // (size * max(size, unit.shape[1])))
            found += [compare_equal_blocks(same, unit, keys, alike[k:k + step], min_cosine)
                      for k in range(0, len(alike), step)]
    return pd.concat(found) if found else pd.DataFrame({"id": [], "links": [], "near_id": []}, dtype="int64")


def near_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``vectors``.

    Reads ``vec_id``, ``embedding`` and ``label``. Vectors are compared if
    their labels are equal and not NULL and their lengths are equal. Those that
    are NULL, empty, all zero, or hold NULL, NaN or infinite components link
    with nothing: no links, and their own id as component. ``vec_id`` is taken
    as unique; a row that repeats another counts as a link of it.
    """
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    size = F.aggregate("embedding", F.lit(0.0), lambda s, x: s + F.abs(x.cast("double")))
    usable = F.coalesce(F.col("label").isNotNull() & F.col("vec_id").isNotNull() & ~bad & (size > 0),
                        F.lit(False))
    rows = vectors.select("vec_id", "label", "embedding", usable.alias("usable"))
    digest = [F.when(F.col("usable"), F.xxhash64(*more, "label", "embedding")).alias(name)
              for name, more in (("d1", ()), ("d2", (F.lit(1),)))]
    rows = rows.select("vec_id", "label", "embedding", *digest)
    groups = staged(rows.where("d1 IS NOT NULL").groupBy("d1", "d2")
                    .agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies")), "vector-groups")
    distinct = staged(rows.join(groups, (rows["vec_id"] == groups["id"]) & (rows["d1"] == groups["d1"]))
                      .dropDuplicates(["id"])
                      .select("id", "label", "copies", F.col("embedding").alias("vector"))
                      .withColumn("keys", _keys(F.col("vector"), *key_sizes(groups.count(), min_cosine))),
                      "distinct-vectors")

    bucket = ["label", "dims", "t", "key"]
    members = distinct.select("id", "label", F.size("vector").alias("dims"),
                              F.posexplode("keys").alias("t", "key"))
    shared = staged(members.groupBy(*bucket).agg(F.count(F.lit(1)).alias("members"))
                    .where("members > 1"), "shared-buckets")
    blocks = F.ceil(F.col("members") / BLOCK)
    placed = (members.join(shared, bucket)
              .withColumn("blocks", blocks)
              .withColumn("block", F.pmod(F.xxhash64("id"), "blocks"))
              .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
              .select("id", *bucket, "block", F.least("block", "other").alias("low"),
                      F.greatest("block", "other").alias("high")))
    compared = shared.agg(F.sum(F.col("members") * blocks)).first()[0] or 0
    found = (placed.join(distinct.drop("label"), "id")
             .groupBy(F.pmod(F.xxhash64(*bucket, "low", "high"), F.lit(compared // BLOCK + 1)))
             .applyInPandas(lambda part: compare_blocks(part, min_cosine),
                            "id long, links long, near_id long"))
    found = staged(found, "vector-links")
    linked = connected_components(found, "id", "near_id")
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    labelled = staged(groups.join(counts, "id", "left")
                      .join(linked, F.col("id") == linked["node"], "left")
                      .select(F.col("d1").alias("g1"), F.col("d2").alias("g2"),
                              (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                              F.coalesce("component", "id").alias("component_id")), "vector-labels")
    own = F.coalesce("component_id", "vec_id")
    return (rows.join(labelled, (rows["d1"] == labelled["g1"]) & (rows["d2"] == labelled["g2"]), "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    own.alias("component_id"), (F.col("vec_id") == own).alias("kept")))
