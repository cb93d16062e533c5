"""Athlete-level views from the raw results: careers, top athletes, teammate networks."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.operators.graph import membership_components
from podium.operators.ranking import top_k_with_ties
from podium.operators.relational import count_when, in_even_parts
from podium.plans.quality import RESULT_ROW
from podium.session import work_dir
from podium.sources.sinks import stage

COLOURS = ("G", "S", "B")
#: Results that one task searches for repeats.
ROWS_AT_ONCE = 100_000


def athlete_careers(results: DataFrame, games: DataFrame) -> DataFrame:
    """(athlete_id, entries, games, first_year, last_year, medals, golds).

    Identical repeated result rows count once. Years come from the Games
    table, a small lookup joined map-side. Results are dealt by athlete into parts
    of about ``ROWS_AT_ONCE`` rows, so that the memory of a task that looks for
    repeats does not grow with them; nothing is moved after that.
    """
    years = games.select("game_id", "year")
    found = results.select(*RESULT_ROW)
    parts = in_even_parts(found, found.count(), ROWS_AT_ONCE, "athlete_id")
    rows = parts.distinct().join(years, "game_id", "left")
    return rows.groupBy("athlete_id").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count_distinct("game_id").alias("games"),
        F.min("year").alias("first_year"), F.max("year").alias("last_year"),
        count_when(F.col("medal").isin(*COLOURS)).alias("medals"),
        count_when(F.col("medal") == F.lit("G")).alias("golds"))


def athlete_medal_spans(results: DataFrame, games: DataFrame, min_games: int = 2) -> DataFrame:
    """(athlete_id, medal_games, first_medal_year, last_medal_year, span_years).

    Athletes who won a G, S or B medal at ``min_games`` or more different
    Games (by game id), with the years of their first and last medal. Medal
    rows are first reduced to distinct (athlete, game) pairs, so an athlete
    with many medals at one Games adds one row.
    """
    years = games.select("game_id", "year")
    wins = (results.where(F.col("medal").isin(*COLOURS))
            .select("athlete_id", "game_id").distinct()
            .join(years, "game_id", "left"))
    return (wins.groupBy("athlete_id")
            .agg(F.count(F.lit(1)).alias("medal_games"),
                 F.min("year").alias("first_medal_year"), F.max("year").alias("last_medal_year"))
            .where(F.col("medal_games") >= int(min_games))
            .withColumn("span_years", F.col("last_medal_year") - F.col("first_medal_year")))


def top_medal_athletes(results: DataFrame, games: DataFrame, athletes: DataFrame,
                       k: int = 10) -> DataFrame:
    """(athlete_id, name, medals, golds, rank): the k most decorated athletes, ties kept.

    The rank cut-off comes from the histogram of medal counts, so no task ever
    sorts all athletes; athletes without medals cannot outrank anyone with
    one, so they are dropped first. The name is the smallest non-NULL name on
    record.
    """
    careers = (athlete_careers(results, games).select("athlete_id", "medals", "golds")
               .where(F.col("medals") > 0))
    top = top_k_with_ties(careers, "medals", k)
    names = athletes.where(F.col("name").isNotNull()).select(F.col("id").alias("athlete_id"), "name")
    return (top.join(names, "athlete_id", "left")
            .groupBy("athlete_id", "medals", "golds", "rank").agg(F.min("name").alias("name"))
            .select("athlete_id", "name", "medals", "golds", "rank"))


def teammate_components(results: DataFrame) -> DataFrame:
    """(athlete_id, component, size): networks of athletes who shared a team entry.

    A team entry is a (game_id, event_id, team_id) group. Instead of linking
    every pair of its members, each athlete is linked to the group, which
    keeps the graph linear in the number of results even for a team with a
    very large squad.
    """
    edges = results.select("athlete_id", F.struct("game_id", "event_id", "team_id").alias("group"))
    run = work_dir(results.sparkSession, "components", uuid.uuid4().hex)
    labels = stage(membership_components(edges, "athlete_id", "group"), f"{run}/athletes")
    # Nearly all athletes can share one component: with the sizes in a table of
    # their own, adaptive execution can split that key of the join.
    sizes = stage(labels.groupBy("component").agg(F.count(F.lit(1)).alias("size")),
                  f"{run}/sizes")
    return labels.join(sizes, "component").select("athlete_id", "component", "size")


# The reports in plain SQL (see podium.plans.sql_context) -------------------

ATHLETE_CAREERS_SQL = """
SELECT d.athlete_id, count(*) AS entries, count(DISTINCT d.game_id) AS games,
       min(g.year) AS first_year, max(g.year) AS last_year,
       count(*) FILTER (WHERE d.medal IN ('G', 'S', 'B')) AS medals,
       count(*) FILTER (WHERE d.medal = 'G') AS golds
FROM (SELECT DISTINCT * FROM results) d LEFT JOIN games g ON g.game_id = d.game_id
GROUP BY d.athlete_id
"""

TOP_MEDAL_ATHLETES_SQL = """
SELECT c.athlete_id, (SELECT min(a.name) FROM athletes a WHERE a.id = c.athlete_id) AS name,
       c.medals, c.golds, c.rank
FROM (SELECT athlete_id, medals, golds,
             CAST(rank() OVER (ORDER BY medals DESC) AS INTEGER) AS rank
      FROM (""" + ATHLETE_CAREERS_SQL + """)) c
WHERE c.medals > 0 AND c.rank <= (SELECT k FROM params)
"""


def age_profile_by_sport(results: DataFrame, sports: DataFrame) -> DataFrame:
    """(sport, entries, aged, youngest, oldest, mean_age): competitor ages per sport.

    The published entries drop age, so this reads the raw results joined to
    the sports lookup. Rows whose sport id is
    unknown drop out; two sport ids with the same name are one sport.
    """
    names = sports.select("sport_id", "sport")
    return (results.select("sport_id", "age").join(names, "sport_id")
            .groupBy("sport")
            .agg(F.count(F.lit(1)).alias("entries"), F.count("age").alias("aged"),
                 F.min("age").alias("youngest"), F.max("age").alias("oldest"),
                 F.avg("age").alias("mean_age")))


ATHLETE_MEDAL_SPANS_SQL = """
SELECT athlete_id, count(*) AS medal_games, min(year) AS first_medal_year,
       max(year) AS last_medal_year, max(year) - min(year) AS span_years
FROM (SELECT DISTINCT r.athlete_id, r.game_id, g.year
      FROM results r LEFT JOIN games g ON g.game_id = r.game_id
      WHERE r.medal IN ('G', 'S', 'B'))
GROUP BY athlete_id HAVING count(*) >= 2
"""

AGE_PROFILE_BY_SPORT_SQL = """
SELECT s.sport, count(*) AS entries, count(r.age) AS aged, min(r.age) AS youngest,
       max(r.age) AS oldest, avg(r.age) AS mean_age
FROM results r JOIN sports s ON s.sport_id = r.sport_id
GROUP BY s.sport
"""
