"""Strength of committees from whom they beat in shared events."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MOST_STEPS = 200


def contest_results(entries: DataFrame) -> DataFrame:
    """(year, event, noc, place): each committee's best medal in an event, 3 for gold down to 0 for none."""
    place = F.when(F.col("medal") == "G", 3).when(F.col("medal") == "S", 2).when(F.col("medal") == "B", 1).otherwise(0)
    return entries.where("noc IS NOT NULL AND event IS NOT NULL").groupBy("year", "event", "noc").agg(
        F.max(place).alias("place"))


def committee_ratings(contests: DataFrame) -> DataFrame:
    """(noc, wins, losses, rating) of every committee.

    ``contests`` has the rows of :func:`contest_results` and is read twice. Two
    committees with different medals in an event have met, and the better one has
    won. Only medallists can win, so they alone are matched with the others.

    The meetings are counted per pair of committees on Spark. That table has a row
    per pair, some ten thousand at most for the few hundred committees there are,
    whatever the number of results, and is solved on the driver.
    """
    winners = contests.where("place > 0").withColumnsRenamed(
        {"noc": "winner", "place": "winning", "event": "won_event", "year": "won_year"})
    same_contest = (F.col("won_event") == F.col("event")) & F.col("won_year").eqNullSafe(F.col("year"))
    met = (winners.join(contests, same_contest & (F.col("winning") > F.col("place")))
           .groupBy("winner", "noc").agg(F.count(F.lit(1)).alias("n")).collect())
    nocs = sorted(row["noc"] for row in contests.select("noc").distinct().collect())
    place = {noc: k for k, noc in enumerate(nocs)}
    beaten = np.zeros((len(nocs), len(nocs)))
    for winner, loser, n in met:
        beaten[place[winner], place[loser]] = n
    rows = zip(nocs, beaten.sum(1).astype(int).tolist(), beaten.sum(0).astype(int).tolist(), strengths(beaten).tolist())
    return contests.sparkSession.createDataFrame(list(rows), "noc string, wins bigint, losses bigint, rating double")


def strengths(beaten: np.ndarray) -> np.ndarray:
    """The most likely strengths, where i beats j with probability s_i / (s_i + s_j).

    Every committee also has a win and a loss against one of strength 1. Newton's
    method on the logarithms, with steps halved until the likelihood grows.
    """
    meetings, wins = beaten + beaten.T, beaten.sum(1) + 1
    logs = np.zeros(len(beaten))

    def likelihood(at: np.ndarray) -> float:
        return wins @ at - (np.triu(meetings) * np.logaddexp(at[:, None], at)).sum() - 2 * np.logaddexp(at, 0).sum()

    for _ in range(MOST_STEPS):
        chance = 1 / (1 + np.exp(logs - logs[:, None]))
        alone = 1 / (1 + np.exp(-logs))
        slope = wins - (meetings * chance).sum(1) - 2 * alone
        bend = meetings * chance * (1 - chance)
        step = np.linalg.solve(np.diag(bend.sum(1) + 2 * alone * (1 - alone)) - bend, slope)
        if np.abs(step).max(initial=0) < 1e-13:
            break
        size, before = 1.0, likelihood(logs)
        while size > 1e-6 and likelihood(logs + size * step) < before - 1e-9 * abs(before):
            size /= 2
        logs = logs + size * step
    return np.exp(logs)
