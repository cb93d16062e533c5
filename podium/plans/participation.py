"""Participation reports: entries, committees and gender balance over time.

"Entries" are rows of the entries table, one per athlete per event, so a person
in three events counts three times. Each report is a single grouped aggregation
with conditional counts, so the entries are scanned once however many measures
a report shows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.functions.expressions import edition_label, medal_passes, percent_share, round_half_up
from podium.operators.relational import count_values_with_null, count_when
from podium.plans.sql_context import round2_sql

MALE, FEMALE = "M", "F"


def _gender_counts() -> list:
    return [count_when(F.col("gender") == MALE).alias("males"),
            count_when(F.col("gender") == FEMALE).alias("females")]


def _of_year(entries: DataFrame, year: int) -> DataFrame:
    return entries.where(F.col("year") == F.lit(int(year)))


def entries_by_noc(entries: DataFrame, year: int) -> DataFrame:
    """(noc, entries): a year's entries with a known event per committee."""
    return (_of_year(entries, year).groupBy("noc")
            .agg(F.count("event").alias("entries"))
            .orderBy(F.desc("entries"), F.col("noc").asc_nulls_first()))


def edition_totals(entries: DataFrame, year: int) -> DataFrame:
    """(events, entries, nocs) of a year; one row, zeros when the year has none."""
    return _of_year(entries, year).agg(
        count_values_with_null("event").alias("events"),
        F.count(F.lit(1)).alias("entries"),
        count_values_with_null("noc").alias("nocs"))


def _per_edition(entries: DataFrame, measure, name: str) -> DataFrame:
    return (entries.groupBy(edition_label().alias("edition")).agg(measure.alias(name))
            .orderBy(F.col("edition").asc_nulls_first()))


def entries_per_edition(entries: DataFrame) -> DataFrame:
    """(edition, entries): entries with a non-NULL name per edition."""
    return _per_edition(entries, F.count("name"), "entries")


def nocs_per_edition(entries: DataFrame) -> DataFrame:
    """(edition, nocs): distinct committees per edition."""
    return _per_edition(entries, F.count_distinct("noc"), "nocs")


def sports_per_edition(entries: DataFrame) -> DataFrame:
    """(edition, sports): distinct sports per edition."""
    return _per_edition(entries, F.count_distinct("sport"), "sports")


def event_entries_per_edition(entries: DataFrame) -> DataFrame:
    """(edition, event_entries): entries with a known event per edition."""
    return _per_edition(entries, F.count("event"), "event_entries")


def chart_series_max(entries: DataFrame) -> DataFrame:
    """(series, edition, value): bar-chart series, largest value per labelled edition.

    Both series (named entries and entries with an event) come from one
    aggregation per edition, then split into one row per series; each edition
    label has one row per series, so its largest value is that row's.
    """
    counts = (entries.groupBy(edition_label().alias("edition"))
              .agg(F.count("name").alias("entries"), F.count("event").alias("event_entries"))
              .where(F.col("edition").isNotNull()))
    series = F.explode(F.array(
        F.struct(F.lit("entries").alias("series"), F.col("entries").alias("value")),
        F.struct(F.lit("event_entries").alias("series"), F.col("event_entries").alias("value"))))
    return (counts.select("edition", series.alias("s"))
            .select("s.series", "edition", "s.value"))


def gender_breakdown(entries: DataFrame) -> DataFrame:
    """(edition, males, females, pct_male, pct_female), shares rounded to 2 decimals."""
    counts = (entries.where(F.col("gender").isin(MALE, FEMALE))
              .groupBy(edition_label().alias("edition")).agg(*_gender_counts()))
    return (counts.select(
        "edition", "males", "females",
        round_half_up(percent_share("males", "females")).alias("pct_male"),
        round_half_up(percent_share("females", "males")).alias("pct_female"))
        .orderBy(F.col("edition").asc_nulls_first()))


def _split(counts: DataFrame, *keys: str) -> DataFrame:
    return counts.select(*keys, "males", "females",
                         percent_share("males", "females").alias("pct_male"),
                         percent_share("females", "males").alias("pct_female"))


def team_gender_split(entries: DataFrame, noc: str, year: int) -> DataFrame:
    """(males, females, pct_male, pct_female) of one team; one row, zeros when absent."""
    rows = entries.where((F.col("noc") == F.lit(noc)) & (F.col("year") == F.lit(int(year))))
    return _split(rows.agg(*_gender_counts()))


def team_gender_split_all(entries: DataFrame) -> DataFrame:
    """(noc, year, males, females, pct_male, pct_female) for every team in one job."""
    rows = entries.where(F.col("noc").isNotNull() & F.col("year").isNotNull())
    return _split(rows.groupBy("noc", "year").agg(*_gender_counts()), "noc", "year")


def gender_by_sport(entries: DataFrame) -> DataFrame:
    """(year, sport, males, females, pct_female) with the share rounded to 2 decimals."""
    counts = (entries.where(F.col("gender").isin(MALE, FEMALE))
              .groupBy("year", "sport").agg(*_gender_counts()))
    return counts.withColumn("pct_female",
                             round_half_up(percent_share("females", "males")))


def edition_summary(entries: DataFrame) -> DataFrame:
    """One overview row per edition, all counts from one scan of the entries.

    Entries are first counted per committee and event, so the distinct counts,
    which multiply their input, work on far fewer rows.
    """
    totals = ("males", "females", "medal_rows")
    teams = entries.groupBy(edition_label().alias("edition"), "noc", "sport", "event").agg(
        F.count(F.lit(1)).alias("entries"), *_gender_counts(),
        count_when(medal_passes("Any")).alias("medal_rows"))
    return teams.groupBy("edition").agg(
        F.sum("entries").alias("entries"),
        F.count_distinct("noc").alias("nocs"),
        F.count_distinct("sport").alias("sports"),
        F.count_distinct("event").alias("events"),
        *[F.sum(name).alias(name) for name in totals])


def noc_summary(entries: DataFrame) -> DataFrame:
    """(noc, entries, editions, first_year, last_year, medal_rows) per committee code."""
    return entries.groupBy("noc").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count_distinct(edition_label()).alias("editions"),
        F.min("year").alias("first_year"), F.max("year").alias("last_year"),
        count_when(medal_passes("Any")).alias("medal_rows"))


def team_sizes(entries: DataFrame) -> DataFrame:
    """(year, event, noc, entries, athletes): squad size per event and year."""
    return (entries.where(F.col("year").isNotNull() & F.col("event").isNotNull()
                          & F.col("noc").isNotNull())
            .groupBy("year", "event", "noc")
            .agg(F.count(F.lit(1)).alias("entries"),
                 F.count_distinct("name").alias("athletes")))


def body_stats_by_sport(entries: DataFrame) -> DataFrame:
    """(sport, gender, entries, measured, avg_height, avg_weight) over M and F entries."""
    return (entries.where(F.col("gender").isin(MALE, FEMALE))
            .groupBy("sport", "gender")
            .agg(F.count(F.lit(1)).alias("entries"), F.count("height").alias("measured"),
                 F.avg("height").alias("avg_height"), F.avg("weight").alias("avg_weight")))


def entries_by_season(seasoned: DataFrame) -> DataFrame:
    """(season, year, entries, nocs): published rows by their Games' season.

    ``seasoned`` holds entries with a ``season`` column (late editions are
    Summer Games).
    """
    return (seasoned.groupBy("season", "year")
            .agg(F.count(F.lit(1)).alias("entries"), F.count_distinct("noc").alias("nocs")))


# The reports in plain SQL (see podium.plans.sql_context) -------------------

def _pct(part: str, other: str, rounded: bool) -> str:
    expr = (f"CASE WHEN {part} + {other} = 0 THEN 0.0 "
            f"ELSE CAST({part} AS DOUBLE) / CAST({part} + {other} AS DOUBLE) * 100 END")
    return round2_sql(expr) if rounded else expr


_GENDER_COUNTS_SQL = ("count(*) FILTER (WHERE gender = 'M') AS males, "
                      "count(*) FILTER (WHERE gender = 'F') AS females")

ENTRIES_BY_NOC_SQL = """
SELECT noc, count(event) AS entries FROM e WHERE year = (SELECT year FROM params)
GROUP BY noc ORDER BY entries DESC, noc NULLS FIRST
"""

EDITION_TOTALS_SQL = """
SELECT count(DISTINCT event)
         + CASE WHEN count(*) FILTER (WHERE event IS NULL) > 0 THEN 1 ELSE 0 END AS events,
       count(*) AS entries,
       count(DISTINCT noc)
         + CASE WHEN count(*) FILTER (WHERE noc IS NULL) > 0 THEN 1 ELSE 0 END AS nocs
FROM e WHERE year = (SELECT year FROM params)
"""

ENTRIES_PER_EDITION_SQL = """
SELECT edition, count(name) AS entries FROM ed GROUP BY edition ORDER BY edition NULLS FIRST
"""

NOCS_PER_EDITION_SQL = """
SELECT edition, count(DISTINCT noc) AS nocs FROM ed GROUP BY edition ORDER BY edition NULLS FIRST
"""

SPORTS_PER_EDITION_SQL = """
SELECT edition, count(DISTINCT sport) AS sports FROM ed
GROUP BY edition ORDER BY edition NULLS FIRST
"""

EVENT_ENTRIES_PER_EDITION_SQL = """
SELECT edition, count(event) AS event_entries FROM ed
GROUP BY edition ORDER BY edition NULLS FIRST
"""

CHART_SERIES_MAX_SQL = """
SELECT series, edition, max(value) AS value FROM (
  SELECT 'entries' AS series, edition, count(name) AS value FROM ed GROUP BY edition
  UNION ALL
  SELECT 'event_entries', edition, count(event) FROM ed GROUP BY edition)
WHERE edition IS NOT NULL GROUP BY series, edition
"""

GENDER_BREAKDOWN_SQL = f"""
SELECT edition, males, females, {_pct('males', 'females', True)} AS pct_male,
       {_pct('females', 'males', True)} AS pct_female
FROM (SELECT edition, {_GENDER_COUNTS_SQL} FROM ed WHERE gender IN ('M', 'F') GROUP BY edition)
ORDER BY edition NULLS FIRST
"""

TEAM_GENDER_SPLIT_SQL = f"""
SELECT males, females, {_pct('males', 'females', False)} AS pct_male,
       {_pct('females', 'males', False)} AS pct_female
FROM (SELECT {_GENDER_COUNTS_SQL} FROM e
      WHERE noc = (SELECT noc FROM params) AND year = (SELECT year FROM params))
"""

TEAM_GENDER_SPLIT_ALL_SQL = f"""
SELECT noc, year, males, females, {_pct('males', 'females', False)} AS pct_male,
       {_pct('females', 'males', False)} AS pct_female
FROM (SELECT noc, year, {_GENDER_COUNTS_SQL} FROM e
      WHERE noc IS NOT NULL AND year IS NOT NULL GROUP BY noc, year)
"""

GENDER_BY_SPORT_SQL = f"""
SELECT year, sport, males, females, {_pct('females', 'males', True)} AS pct_female
FROM (SELECT year, sport, {_GENDER_COUNTS_SQL} FROM e WHERE gender IN ('M', 'F')
      GROUP BY year, sport)
"""

EDITION_SUMMARY_SQL = f"""
SELECT edition, count(*) AS entries, count(DISTINCT noc) AS nocs,
       count(DISTINCT sport) AS sports, count(DISTINCT event) AS events,
       {_GENDER_COUNTS_SQL},
       count(*) FILTER (WHERE medal IS NOT NULL AND medal <> 'null') AS medal_rows
FROM ed GROUP BY edition
"""

NOC_SUMMARY_SQL = """
SELECT noc, count(*) AS entries, count(DISTINCT edition) AS editions,
       min(year) AS first_year, max(year) AS last_year,
       count(*) FILTER (WHERE medal IS NOT NULL AND medal <> 'null') AS medal_rows
FROM ed GROUP BY noc
"""

TEAM_SIZES_SQL = """
SELECT year, event, noc, count(*) AS entries, count(DISTINCT name) AS athletes
FROM e WHERE year IS NOT NULL AND event IS NOT NULL AND noc IS NOT NULL
GROUP BY year, event, noc
"""

BODY_STATS_BY_SPORT_SQL = """
SELECT sport, gender, count(*) AS entries, count(height) AS measured,
       avg(height) AS avg_height, avg(weight) AS avg_weight
FROM e WHERE gender IN ('M', 'F') GROUP BY sport, gender
"""

ENTRIES_BY_SEASON_SQL = """
SELECT season, year, count(*) AS entries, count(DISTINCT noc) AS nocs
FROM seasoned GROUP BY season, year
"""
