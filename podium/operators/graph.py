"""Connected components on DataFrames, by randomised contraction.

Every round each node picks, among itself and its neighbours, the node with the
smallest hash of that round, and merges into it. Links are rewritten to the
merged nodes, repeats and loops are dropped, and the next round works on what
is left. A fresh hash per round halves even a long sorted chain on average, so
the number of rounds grows with the logarithm of the longest chain, and a hub
with very many neighbours disappears in the first round.

A round is one grouped aggregation, which combines before the shuffle, and
equi-joins against tables with one row per node. Every intermediate table is
written to a folder of this run under the shared checkpoint root and read back:
a lost executor never replays more than one round, and both sides of each join
start from a shuffle of their own, which lets adaptive execution split a node
that holds a large share of all rows. Tables with one row per node grow with the
graph and are never broadcast, however small their files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.session import work_dir
from podium.sources.sinks import stage


def connected_components(edges: DataFrame, source: str, target: str,
                         max_rounds: int = 100) -> DataFrame:
    """(node, component) for every node with a link; component = smallest node reachable.

    ``edges`` holds links between two node columns of one type. Direction,
    repeats and links of a node to itself do not matter; links with a NULL end
    are ignored. Nodes without a link to another node are not returned.
    """
    run = work_dir(edges.sparkSession, "components", uuid.uuid4().hex)
    pairs = edges.select(F.col(source).alias("a"), F.col(target).alias("b")).where("a <> b")
    links = stage(pairs.union(pairs.select("b", "a")).distinct(), f"{run}/links-0")
    labels = None
    for n in range(max_rounds):
        own = F.struct(F.xxhash64("a", F.lit(n)).alias("h"), F.col("a").alias("node"))
        near = F.struct(F.xxhash64("b", F.lit(n)).alias("h"), F.col("b").alias("node"))
        merged = stage(links.groupBy("a").agg(F.min(near).alias("near"))
                       .select(F.col("a").alias("old"), F.least(own, "near")["node"].alias("new")),
                       f"{run}/merged-{n}")
        if labels is None:
            labels = merged.select(F.col("old").alias("node"), F.col("new").alias("label"))
        else:
            labels = stage(labels.join(merged.hint("merge"), labels["label"] == merged["old"], "left")
                           .select("node", F.coalesce("new", "label").alias("label")),
                           f"{run}/labels-{n}")
        left = merged.select(F.col("old").alias("a"), F.col("new").alias("new_a"))
        right = merged.select(F.col("old").alias("b"), F.col("new").alias("new_b"))
        links = stage(links.join(left.hint("merge"), "a").join(right.hint("merge"), "b").where("new_a <> new_b")
                      .select(F.col("new_a").alias("a"), F.col("new_b").alias("b")).distinct(),
                      f"{run}/links-{n + 1}")
        if links.isEmpty():
            break
    else:
        raise RuntimeError(f"components did not converge in {max_rounds} rounds")
    smallest = stage(labels.groupBy("label").agg(F.min("node").alias("component")),
                     f"{run}/smallest")
    return labels.join(smallest.hint("merge"), "label").select("node", "component")


def membership_components(memberships: DataFrame, member: str, group: str,
                          max_rounds: int = 100) -> DataFrame:
    """(member, component): component = smallest member reachable through shared groups.

    ``memberships`` holds one row per (member, group); repeats are harmless.
    Each group is represented by its smallest member, and each member links the
    smallest representative of its groups to the others. So only representatives
    take part in the search, and the links never grow with the square of a
    group's size. The smallest member of a component represents all its groups.
    """
    run = work_dir(memberships.sparkSession, "components", uuid.uuid4().hex)
    rows = memberships.select(F.col(member).alias("m"), F.col(group).alias("g"))
    first = rows.groupBy("g").agg(F.min("m").alias("first"))
    met = stage(rows.join(first.hint("merge"), "g", "left").select("m", "first"), f"{run}/met")
    own = stage(met.groupBy("m").agg(F.min("first").alias("own")), f"{run}/own")
    links = met.join(own.hint("merge"), "m").where("own <> first").select("own", "first")
    found = connected_components(links, "own", "first", max_rounds)
    return (own.join(found.hint("merge"), own["own"] == found["node"], "left")
            .select(F.col("m").alias(member), F.coalesce("component", "own", "m").alias("component")))
