"""Choices and captions offered to report users.

These read the published ``games`` and ``nocs`` tables (small lookups) and
return DataFrames; a dashboard collects them to fill its drop-downs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.functions.expressions import concat_label, medal_rank, medal_word, split_label

SUMMER = "Summer"


def edition_choices(games: DataFrame, season: str = SUMMER) -> DataFrame:
    """(label) 'year city' for every Games of the season, chronological, not de-duplicated."""
    return (games.where(F.col("season") == F.lit(season))
            .select(concat_label("year", "city", sep=" ").alias("label"), "year")
            .orderBy(F.col("year").asc_nulls_first(), F.col("label").asc_nulls_first())
            .select("label"))


def default_edition(games: DataFrame, n: int = 10, season: str = SUMMER) -> DataFrame:
    """(label) of the n-th (1-based) edition choice by year then label; no row if fewer."""
    if n < 1:
        raise ValueError("n is 1-based")
    return (games.where(F.col("season") == F.lit(season))
            .select(concat_label("year", "city", sep=" ").alias("label"), "year")
            .orderBy(F.col("year").asc_nulls_first(), F.col("label").asc_nulls_first())
            .offset(n - 1).limit(1).select("label"))


def default_year(games: DataFrame, n: int = 10, season: str = SUMMER) -> int | None:
    """Year of the default edition, as the reports' default parameter."""
    row = (games.where(F.col("season") == F.lit(season))
           .select("year", concat_label("year", "city", sep=" ").alias("label"))
           .orderBy(F.col("year").asc_nulls_first(), F.col("label").asc_nulls_first())
           .offset(n - 1).limit(1).first())
    return None if row is None else row["year"]


def noc_choices(nocs: DataFrame) -> DataFrame:
    """(label) 'code, region' for every committee row, ascending."""
    return (nocs.select(concat_label("noc", "region", sep=", ").alias("label"))
            .orderBy(F.col("label").asc_nulls_first()))


def parse_noc_choice(nocs: DataFrame) -> DataFrame:
    """(label, noc, region) with a choice label split back at its commas, untrimmed."""
    labels = nocs.select(concat_label("noc", "region", sep=", ").alias("label"))
    return labels.select("label", split_label("label", ",", 0).alias("noc"),
                         split_label("label", ",", 1).alias("region"))


def host_city(games: DataFrame, year: int, season: str = SUMMER) -> DataFrame:
    """(city) hosting the season's Games of a year; the first by code point if two."""
    return (games.where((F.col("year") == F.lit(int(year))) & (F.col("season") == F.lit(season)))
            .groupBy("year").agg(F.min("city").alias("city")).select("city"))


def medal_words(entries: DataFrame) -> DataFrame:
    """(medal, word, rank) for each distinct medal value of the entries."""
    return (entries.select("medal").distinct()
            .select("medal", medal_word("medal").alias("word"),
                    medal_rank("medal").alias("rank")))


# The reports in plain SQL (see podium.plans.sql_context) -------------------

_CHOICES = "SELECT CAST(year AS VARCHAR) || ' ' || city AS label, year FROM games_pub WHERE season = 'Summer'"

EDITION_CHOICES_SQL = f"""
SELECT label FROM ({_CHOICES}) ORDER BY year NULLS FIRST, label NULLS FIRST
"""

DEFAULT_EDITION_SQL = f"""
SELECT label FROM ({_CHOICES}) ORDER BY year NULLS FIRST, label NULLS FIRST
LIMIT 1 OFFSET (SELECT n FROM params) - 1
"""

NOC_CHOICES_SQL = """
SELECT noc || ', ' || region AS label FROM nocs_pub ORDER BY label NULLS FIRST
"""

PARSE_NOC_CHOICE_SQL = """
SELECT label, split_part(label, ',', 1) AS noc, split_part(label, ',', 2) AS region
FROM (SELECT noc || ', ' || region AS label FROM nocs_pub)
"""

HOST_CITY_SQL = """
SELECT min(city) AS city FROM games_pub
WHERE year = (SELECT year FROM params) AND season = 'Summer' HAVING count(*) > 0
"""

MEDAL_WORD_SQL = """
SELECT DISTINCT medal,
       CASE medal WHEN 'G' THEN 'gold' WHEN 'S' THEN 'silver' WHEN 'B' THEN 'bronze'
                  WHEN 'Any' THEN 'Any' ELSE 'no' END AS word,
       CASE medal WHEN 'G' THEN 1 WHEN 'S' THEN 2 WHEN 'B' THEN 3 END AS rank
FROM e
"""
