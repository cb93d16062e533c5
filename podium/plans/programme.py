"""Programme reports: which sports and events each Games held.

An *edition* is the label ``year-city``; a year can have two Summer hosts, so
the per-year reports list one row per host edition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from podium.functions.expressions import edition_label


def _of_year(entries: DataFrame, year: int) -> DataFrame:
    return entries.where(F.col("year") == F.lit(int(year)))


def edition_sports(entries: DataFrame, year: int) -> DataFrame:
    """Distinct (edition, sport, year) of a year, by edition then sport."""
    return (_of_year(entries, year)
            .select(edition_label().alias("edition"), "sport", "year").distinct()
            .orderBy(F.col("edition").asc_nulls_first(), F.col("sport").asc_nulls_first()))


def sport_names(entries: DataFrame, year: int) -> DataFrame:
    """Distinct sport names of a year, ascending (NULL is one value)."""
    return (_of_year(entries, year).select("sport").distinct()
            .orderBy(F.col("sport").asc_nulls_first()))


def event_catalog(entries: DataFrame) -> DataFrame:
    """Every distinct (edition, event, sport, year) ever held, by edition then sport."""
    return (entries.select(edition_label().alias("edition"), "event", "sport", "year").distinct()
            .orderBy(*[F.col(c).asc_nulls_first() for c in ("edition", "sport", "event", "year")]))


def edition_events(entries: DataFrame, year: int) -> DataFrame:
    """Distinct (edition, event, sport, year) of one year, unordered."""
    return (_of_year(entries, year)
            .select(edition_label().alias("edition"), "event", "sport", "year").distinct())


def edition_programme(entries: DataFrame, year: int) -> DataFrame:
    """(sport, event, year): one row per host edition and sport that held the event."""
    return edition_events(entries, year).select("sport", "event", "year")


def programme_by_sport(entries: DataFrame, year: int) -> DataFrame:
    """(sport, event) listing of a year's programme, by sport."""
    return (edition_programme(entries, year).select("sport", "event")
            .orderBy(F.col("sport").asc_nulls_first(), F.col("event").asc_nulls_first()))


def programme_multiplicity(entries: DataFrame, year: int) -> DataFrame:
    """(event, listings): how many programme rows of the year list each event.

    One row per distinct non-NULL event of the year, so its size is bounded by
    the year's programme, not by the number of entries.
    """
    return (edition_events(entries, year).where(F.col("event").isNotNull())
            .groupBy("event").agg(F.count(F.lit(1)).alias("listings")))


def events_per_year(entries: DataFrame) -> DataFrame:
    """(year as text, events): distinct events per year, all seasons and hosts together."""
    return (entries.groupBy(F.col("year").cast("string").alias("year"))
            .agg(F.count_distinct("event").alias("events"))
            .orderBy(F.col("year").asc_nulls_first()))


def sport_debuts(entries: DataFrame) -> DataFrame:
    """(sport, first_year, last_year, editions, events) per sport."""
    return (entries.where(F.col("sport").isNotNull() & F.col("year").isNotNull())
            .groupBy("sport")
            .agg(F.min("year").alias("first_year"), F.max("year").alias("last_year"),
                 F.count_distinct(edition_label()).alias("editions"),
                 F.count_distinct("event").alias("events")))


def event_programme_changes(seasoned: DataFrame) -> DataFrame:
    """(season, year, event, change): events added or dropped between consecutive Games.

    ``seasoned`` holds entries with a ``season`` column. Within each season the
    Games years are ordered and every year but the first is compared with the
    previous one. The per-year event sets are distinct values, so the joins
    run on the programme, never on the entries.
    """
    years = (seasoned.where(F.col("year").isNotNull()).select("season", "year").distinct())
    steps = (years.withColumn("prev", F.lag("year").over(Window.partitionBy("season")
                                                         .orderBy("year")))
             .where(F.col("prev").isNotNull()))
    held = (seasoned.where(F.col("year").isNotNull() & F.col("event").isNotNull())
            .select("season", "year", "event").distinct())
    now = held.join(steps, ["season", "year"])
    before = held.select("season", F.col("year").alias("prev"), "event")
    added = (now.join(before, ["season", "prev", "event"], "left_anti")
             .select("season", "year", "event", F.lit("added").alias("change")))
    dropped = (before.join(steps, ["season", "prev"])
               .join(held, ["season", "year", "event"], "left_anti")
               .select("season", "year", "event", F.lit("dropped").alias("change")))
    return added.unionByName(dropped)


# The reports in plain SQL (see podium.plans.sql_context) -------------------

EDITION_SPORTS_SQL = """
SELECT DISTINCT edition, sport, year FROM ed WHERE year = (SELECT year FROM params)
ORDER BY edition NULLS FIRST, sport NULLS FIRST
"""

SPORT_NAMES_SQL = """
SELECT DISTINCT sport FROM e WHERE year = (SELECT year FROM params) ORDER BY sport NULLS FIRST
"""

EVENT_CATALOG_SQL = """
SELECT DISTINCT edition, event, sport, year FROM ed
ORDER BY edition NULLS FIRST, sport NULLS FIRST
"""

EDITION_EVENTS_SQL = """
SELECT DISTINCT edition, event, sport, year FROM ed WHERE year = (SELECT year FROM params)
"""

EDITION_PROGRAMME_SQL = """
SELECT sport, event, year FROM (""" + EDITION_EVENTS_SQL + """)
"""

PROGRAMME_BY_SPORT_SQL = """
SELECT sport, event FROM (""" + EDITION_EVENTS_SQL + """) ORDER BY sport NULLS FIRST
"""

EVENTS_PER_YEAR_SQL = """
SELECT CAST(year AS VARCHAR) AS year, count(DISTINCT event) AS events FROM e
GROUP BY 1 ORDER BY 1 NULLS FIRST
"""

SPORT_DEBUTS_SQL = """
SELECT sport, min(year) AS first_year, max(year) AS last_year,
       count(DISTINCT edition) AS editions, count(DISTINCT event) AS events
FROM ed WHERE sport IS NOT NULL AND year IS NOT NULL GROUP BY sport
"""

EVENT_PROGRAMME_CHANGES_SQL = """
steps AS (
  SELECT season, year, lag(year) OVER (PARTITION BY season ORDER BY year) AS prev
  FROM (SELECT DISTINCT season, year FROM seasoned WHERE year IS NOT NULL)),
held AS (SELECT DISTINCT season, year, event FROM seasoned
         WHERE year IS NOT NULL AND event IS NOT NULL)
-- query
SELECT s.season, s.year, h.event, 'added' AS change
FROM steps s JOIN held h ON h.season = s.season AND h.year = s.year
WHERE s.prev IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM held x WHERE x.season = s.season AND x.year = s.prev AND x.event = h.event)
UNION ALL
SELECT s.season, s.year, h.event, 'dropped' AS change
FROM steps s JOIN held h ON h.season = s.season AND h.year = s.prev
WHERE NOT EXISTS (
  SELECT 1 FROM held x WHERE x.season = s.season AND x.year = s.year AND x.event = h.event)
"""
