"""Developments over the Games: committee changes, newcomers, title streaks, hosts and forecasts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from podium.functions.codes import recode
from podium.plans.ingest import REPORT_ENTRIES_RECODED_SQL
from podium.plans.lookups import EDITION_CHOICES_SQL, HOST_CITY_SQL, NOC_CHOICES_SQL, SUMMER
from podium.plans.medals import MEDAL_PROGRESSION_SQL, MEDAL_TABLE_SQL
from podium.plans.sql_context import recode_sql

COLOURS = ("G", "S", "B")
#: A forecast gives each Games this share of the weight of the Games after it.
FADING = 0.5


def athlete_committee_changes(results: DataFrame, games: DataFrame, teams: DataFrame) -> DataFrame:
    """(athlete_id, nocs, path): athletes who competed for more than one committee.

    Old and new codes of a country are one. ``path`` names the committees in
    the order of the athlete's first year for each.
    """
    codes = teams.where(F.col("noc").isNotNull()).select("team_id", recode("noc").alias("noc"))
    first = (results.select("athlete_id", "game_id", "team_id")
             .join(games.select("game_id", "year"), "game_id").join(codes, "team_id")
             .groupBy("athlete_id", "noc").agg(F.min("year").alias("year")))
    return (first.groupBy("athlete_id")
            .agg(F.count(F.lit(1)).alias("nocs"), F.sort_array(F.collect_list(F.struct("year", "noc"))).alias("stays"))
            .where("nocs > 1").select("athlete_id", "nocs", F.array_join("stays.noc", ">").alias("path")))


def athlete_turnover(results: DataFrame, games: DataFrame) -> DataFrame:
    """(season, year, athletes, newcomers, stayed) per Games.

    Newcomers had no earlier Games of the season; those who stayed were at the
    one before. Athletes are first counted by the year of their last Games, so
    all that follows handles a row per pair of Games.
    """
    starts = (results.select("athlete_id", "game_id").join(games.select("game_id", "season", "year"), "game_id")
              .select("season", "year", "athlete_id").distinct())
    last = F.lag("year").over(Window.partitionBy("season", "athlete_id").orderBy("year"))
    counted = (starts.withColumn("last", last).groupBy("season", "year", "last")
               .agg(F.count("athlete_id").alias("athletes")))
    returned = F.collect_list(F.when(F.col("last").isNotNull(), F.struct("last", "athletes")))
    per_games = counted.groupBy("season", "year").agg(
        F.sum("athletes").alias("athletes"),
        F.coalesce(F.sum(F.when(F.col("last").isNull(), F.col("athletes"))), F.lit(0)).alias("newcomers"),
        F.map_from_entries(returned).alias("returned"))
    return (per_games.withColumn("previous", F.lag("year").over(Window.partitionBy("season").orderBy("year")))
            .select("season", "year", "athletes", "newcomers",
                    F.coalesce(F.try_element_at("returned", F.col("previous")), F.lit(0)).alias("stayed")))


def event_title_streaks(entries: DataFrame) -> DataFrame:
    """(event, noc, longest, first_year, last_year): longest runs of gold medals.

    A run goes over successive years that held the event; of equally long ones
    the earliest counts.
    """
    won = F.collect_set(F.when(F.col("medal") == "G", F.col("noc")))
    held = (entries.where("event IS NOT NULL AND year IS NOT NULL").groupBy("event", "year").agg(won.alias("nocs"))
            .withColumn("holding", F.row_number().over(Window.partitionBy("event").orderBy("year"))))
    wins = held.select("event", "year", "holding", F.explode("nocs").alias("noc"))
    win = F.row_number().over(Window.partitionBy("event", "noc").orderBy("year"))
    runs = (wins.withColumn("run", F.col("holding") - win).groupBy("event", "noc", "run")
            .agg(F.count(F.lit(1)).alias("longest"), F.min("year").alias("first_year"),
                 F.max("year").alias("last_year")))
    best = F.max(F.struct("longest", (-F.col("first_year")).alias("earliness"), "first_year", "last_year"))
    return (runs.groupBy("event", "noc").agg(best.alias("best"))
            .select("event", "noc", "best.longest", "best.first_year", "best.last_year"))


def medals_by_games(entries: DataFrame) -> DataFrame:
    """(season, year, noc, medals) for every committee with entries at a Games; a team medal counts once."""
    place = F.when(F.col("event").isNotNull() & F.col("medal").isin(*COLOURS), F.struct("sport", "event", "medal"))
    return (entries.select("season", "year", "noc", place.alias("place")).distinct()
            .groupBy("season", "year", "noc").agg(F.count("place").alias("medals")))


def host_nation_medals(entries: DataFrame, hosts: DataFrame) -> DataFrame:
    """(season, year, noc, medals, other_games, other_average): hosts at home and elsewhere.

    ``entries`` need a ``season``. The average is over the other Games of the
    season at which the committee had entries.
    """
    at_home = (hosts.where(F.col("noc").isNotNull())
               .select("season", F.col("year").alias("host_year"), recode("noc").alias("noc")).distinct())
    away = F.col("year") != F.col("host_year")
    return (at_home.join(medals_by_games(entries), ["season", "noc"], "left")
            .groupBy("season", F.col("host_year"), "noc")
            .agg(F.coalesce(F.max(F.when(~away, F.col("medals"))), F.lit(0)).alias("medals"),
                 F.count_if(away).alias("other_games"),
                 F.avg(F.when(away, F.col("medals"))).alias("other_average"))
            .withColumnRenamed("host_year", "year"))


def medal_forecast(medals: DataFrame, season: str = SUMMER) -> DataFrame:
    """(noc, medals, expected, forecast): the latest Games, as predicted before them, and the next.

    ``medals`` has the rows of :func:`medals_by_games` and is read twice. A
    prediction is the mean of a committee's medals at all Games before, each
    weighing ``FADING`` times the one after it; Games without the committee
    count as none, so newcomers start at 0. ``expected`` uses nothing of the
    latest Games. Only the list of years, one per Games, comes to the driver.
    """
    rows = medals.where((F.col("season") == season) & F.col("noc").isNotNull() & F.col("year").isNotNull())
    years = sorted((row["year"] for row in rows.select("year").distinct().collect()), reverse=True)
    latest = F.col("year") == F.lit(years[0] if years else None)
    weights = {year: FADING ** age for age, year in enumerate(years)}
    weight = reduce(lambda other, year: F.when(F.col("year") == year, weights[year]).otherwise(other), years, F.lit(0.0))
    total = sum(weights.values())
    weighted = F.col("medals") * weight
    return rows.groupBy("noc").agg(
        F.coalesce(F.sum(F.when(latest, F.col("medals"))), F.lit(0)).alias("medals"),
        (F.coalesce(F.sum(F.when(~latest, weighted)), F.lit(0.0)) / ((total - 1) or 1.0)).alias("expected"),
        (F.sum(weighted) / (total or 1.0)).alias("forecast"))


# The reports in plain SQL (see podium.plans.sql_context) -------------------

ATHLETE_COMMITTEE_CHANGES_SQL = f"""
SELECT athlete_id, count(*) AS nocs, string_agg(noc, '>' ORDER BY first_year NULLS FIRST, noc) AS path
FROM (SELECT r.athlete_id, t.noc, min(g.year) AS first_year
      FROM results r JOIN games g ON g.game_id = r.game_id
      JOIN (SELECT team_id, {recode_sql('teams.noc')} AS noc FROM teams WHERE noc IS NOT NULL) t
        ON t.team_id = r.team_id
      GROUP BY r.athlete_id, t.noc)
GROUP BY athlete_id HAVING count(*) > 1
"""

ATHLETE_TURNOVER_SQL = """
starts AS (SELECT DISTINCT g.season, g.year, r.athlete_id
           FROM results r JOIN games g ON g.game_id = r.game_id),
held AS (SELECT season, year, lag(year) OVER (PARTITION BY season ORDER BY year) AS previous
         FROM (SELECT DISTINCT season, year FROM starts)),
debuts AS (SELECT season, athlete_id, min(year) AS year FROM starts GROUP BY season, athlete_id)
-- query
SELECT s.season, s.year, count(*) AS athletes, count(*) FILTER (WHERE d.year = s.year) AS newcomers,
       count(b.athlete_id) AS stayed
FROM starts s
JOIN held h ON h.season = s.season AND h.year = s.year
JOIN debuts d ON d.season = s.season AND d.athlete_id = s.athlete_id
LEFT JOIN starts b ON b.season = s.season AND b.athlete_id = s.athlete_id AND b.year = h.previous
GROUP BY s.season, s.year
"""

EVENT_TITLE_STREAKS_SQL = f"""
recoded AS ({REPORT_ENTRIES_RECODED_SQL}),
held AS (SELECT event, year, row_number() OVER (PARTITION BY event ORDER BY year) AS n
         FROM (SELECT DISTINCT event, year FROM recoded WHERE event IS NOT NULL AND year IS NOT NULL)),
wins AS (SELECT DISTINCT h.event, h.year, h.n, r.noc FROM held h
         JOIN recoded r ON r.event = h.event AND r.year = h.year WHERE r.medal = 'G' AND r.noc IS NOT NULL),
runs AS (SELECT a.event, a.noc, b.n - a.n + 1 AS longest, a.year AS first_year, b.year AS last_year
         FROM wins a JOIN wins b ON b.event = a.event AND b.noc = a.noc AND b.n >= a.n
         WHERE (SELECT count(*) FROM wins w WHERE w.event = a.event AND w.noc = a.noc AND w.n BETWEEN a.n AND b.n)
               = b.n - a.n + 1)
-- query
SELECT event, noc, longest, first_year, last_year FROM runs
QUALIFY row_number() OVER (PARTITION BY event, noc ORDER BY longest DESC, first_year) = 1
"""

HOST_NATION_MEDALS_SQL = f"""
rows_by_season AS (
  SELECT season, year, noc, sport, event, medal FROM published
  UNION ALL SELECT 'Summer', year, {recode_sql('late.noc')}, sport, event, medal FROM late),
won AS (SELECT season, year, noc, count(*) AS medals
        FROM (SELECT DISTINCT * FROM rows_by_season WHERE event IS NOT NULL AND medal IN ('G', 'S', 'B'))
        GROUP BY season, year, noc),
there AS (SELECT p.season, p.year, p.noc, coalesce(w.medals, 0) AS medals
          FROM (SELECT DISTINCT season, year, noc FROM rows_by_season) p
          LEFT JOIN won w ON w.season = p.season AND w.year = p.year AND w.noc = p.noc),
home AS (SELECT DISTINCT season, year, {recode_sql('hosts.noc')} AS noc FROM hosts WHERE noc IS NOT NULL)
-- query
SELECT h.season, h.year, h.noc,
       coalesce(max(t.medals) FILTER (WHERE t.year = h.year), 0) AS medals,
       count(*) FILTER (WHERE t.year <> h.year) AS other_games,
       avg(t.medals) FILTER (WHERE t.year <> h.year) AS other_average
FROM home h LEFT JOIN there t ON t.season = h.season AND t.noc = h.noc
GROUP BY h.season, h.year, h.noc
"""

DASHBOARD_SQL = f"""
SELECT 'edition_choices' AS page, label, CAST(NULL AS BIGINT) AS value FROM ({EDITION_CHOICES_SQL})
UNION ALL SELECT 'noc_choices', label, NULL FROM ({NOC_CHOICES_SQL})
UNION ALL SELECT 'host_city', city, NULL FROM ({HOST_CITY_SQL})
UNION ALL SELECT 'medal_table', noc, medals FROM ({MEDAL_TABLE_SQL})
UNION ALL SELECT 'medal_progression', edition, medals FROM ({MEDAL_PROGRESSION_SQL})
"""

REFRESHED_YEARS_SQL = """
SELECT g.year, count(*) FILTER (WHERE r.recorded_at < TIMESTAMP '2008-01-01' OR r.recorded_at IS NULL) AS rows_before,
       count(*) FILTER (WHERE r.recorded_at >= TIMESTAMP '2008-01-01') AS rows_added
FROM results r
JOIN games g ON r.game_id = g.game_id JOIN cities c ON g.city_id = c.city_id
JOIN sports s ON r.sport_id = s.sport_id JOIN teams t ON r.team_id = t.team_id
JOIN competitions v ON r.event_id = v.event_id JOIN athletes a ON r.athlete_id = a.id
GROUP BY g.year HAVING rows_added > 0
"""
