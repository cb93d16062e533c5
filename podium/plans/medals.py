"""Medal reports over the entries (published entries plus late editions).

"Medal rows" of a year are the entries of that year whose medal passes the
chosen filter (:func:`podium.functions.expressions.medal_passes`). Three reports
count "medals" differently, on purpose:

* :func:`medalists_by_noc`     - medal rows, so every member of a team counts;
* :func:`medal_events_by_noc`  - distinct events with a medal;
* :func:`medal_table`          - distinct (event, colour) podium places, so a
  team counts once per event and colour.

Winners lists (:func:`event_podiums`, :func:`event_winners`) pair each medal
row with the programme rows of its event. Rather than materialising that join,
the programme is reduced to a multiplicity per event (how many host editions
and sports listed it) and each winner's name is repeated that many times; the
result is the same and nothing is multiplied before the final aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from podium.functions.expressions import (
    check_medal,
    edition_label,
    medal_passes,
    medal_rank,
)
from podium.operators.ranking import rank_by_value, top_k_with_ties
from podium.operators.relational import count_values_with_null, joined_with_repeats
from podium.plans.programme import programme_multiplicity
from podium.plans.sql_context import recode_sql

COLOURS = ("G", "S", "B")


def medal_rows(entries: DataFrame, year: int, medal: str) -> DataFrame:
    """Entries of ``year`` whose medal passes ``medal``."""
    return entries.where((F.col("year") == F.lit(int(year))) & medal_passes(medal))


def medalists(entries: DataFrame, year: int, medal: str = "Any") -> DataFrame:
    """Every medal-winning entry of a year, all ten columns, ordered by committee."""
    rows = medal_rows(entries, year, medal)
    return rows.orderBy(F.col("noc").asc_nulls_first(),
                        *[F.col(c).asc_nulls_first() for c in rows.columns if c != "noc"])


def medalists_by_noc(entries: DataFrame, year: int, medal: str = "Any") -> DataFrame:
    """(noc, medals): medal rows per committee, so each team member counts."""
    return (medal_rows(entries, year, medal).groupBy("noc")
            .agg(F.count("medal").alias("medals"))
            .orderBy(F.desc("medals"), F.col("noc").asc_nulls_first()))


def medal_events_by_noc(entries: DataFrame, year: int, medal: str = "Any") -> DataFrame:
    """(noc, medals): distinct events in which a committee won a passing medal."""
    return (medal_rows(entries, year, medal).groupBy("noc")
            .agg(F.count_distinct("event").alias("medals"))
            .orderBy(F.desc("medals"), F.col("noc").asc_nulls_first()))


def medal_event_total(entries: DataFrame, year: int, medal: str = "Any") -> DataFrame:
    """(events): distinct event values among the medal rows, NULL counted once."""
    return medal_rows(entries, year, medal).agg(count_values_with_null("event").alias("events"))


def _podium_places(rows: DataFrame, medal: str, keys: list[str]) -> DataFrame:
    """Distinct podium places: (keys..., event, medal) for Any, (keys..., sport, event) otherwise."""
    place = ["event", "medal"] if medal == "Any" else ["sport", "event"]
    return rows.where(F.col("event").isNotNull()).select(*keys, *place).distinct()


def medal_table(entries: DataFrame, year: int, medal: str = "Any") -> DataFrame:
    """(noc, medals): a team counts once per event and colour; NULL noc scores 0."""
    places = _podium_places(medal_rows(entries, year, medal), medal, ["noc"])
    return (places.groupBy("noc").agg(F.count("noc").alias("medals"))
            .orderBy(F.desc("medals"), F.col("noc").asc_nulls_first()))


def _winners(entries: DataFrame, year: int, medal: str, group: list[str]) -> DataFrame:
    rows = medal_rows(entries, year, medal).where(F.col("event").isNotNull())
    per_name = rows.groupBy(*group, "name").agg(F.count(F.lit(1)).alias("copies"))
    times = programme_multiplicity(entries, year)
    return (per_name.join(times, "event")
            .groupBy(*group)
            .agg(joined_with_repeats(F.col("name"), F.col("copies") * F.col("listings"))
                 .alias("winners")))


def event_podiums(entries: DataFrame, year: int) -> DataFrame:
    """(event, noc, medal, winners) for every medal of a year (medal 'Any').

    Listed by event, then G, S, B with other values first.
    """
    out = _winners(entries, year, "Any", ["event", "noc", "medal"])
    return out.orderBy(F.col("event").asc_nulls_first(), medal_rank("medal").asc_nulls_first(),
                       F.col("medal").asc_nulls_first(), F.col("noc").asc_nulls_first())


def event_winners(entries: DataFrame, year: int, medal: str = "G") -> DataFrame:
    """(sport, event, noc, winners) for one colour; sport comes from the medal row."""
    check_medal(medal, COLOURS)
    return _winners(entries, year, medal, ["sport", "event", "noc"])


def medal_progression(entries: DataFrame, noc: str, medal: str = "Any") -> DataFrame:
    """(edition, medals): one committee's distinct medal events per edition."""
    rows = entries.where((F.col("noc") == F.lit(noc)) & medal_passes(medal))
    return (rows.groupBy(edition_label().alias("edition"))
            .agg(F.count_distinct("event").alias("medals"))
            .orderBy(F.col("edition").asc_nulls_first()))


def medal_progression_all_nocs(entries: DataFrame, medal: str = "Any") -> DataFrame:
    """(noc, edition, medals) for every committee in one job."""
    rows = entries.where(F.col("noc").isNotNull() & medal_passes(medal))
    return (rows.groupBy("noc", edition_label().alias("edition"))
            .agg(F.count_distinct("event").alias("medals")))


def medal_table_all_editions(entries: DataFrame, medal: str = "Any") -> DataFrame:
    """(year, noc, medals): the medal table of every year in one job."""
    rows = entries.where(F.col("year").isNotNull() & medal_passes(medal))
    places = _podium_places(rows, medal, ["year", "noc"])
    return places.groupBy("year", "noc").agg(F.count("noc").alias("medals"))


def _ranked_tables(entries: DataFrame, medal: str) -> DataFrame:
    return medal_table_all_editions(entries, medal).where(F.col("noc").isNotNull())


def cumulative_medals_by_noc(entries: DataFrame, medal: str = "Any") -> DataFrame:
    """(year, noc, medals, cumulative): running medal total of each committee.

    The window is partitioned by committee, so a partition holds one row per
    year that committee won something: bounded by the number of Games.
    """
    w = (Window.partitionBy("noc").orderBy("year")
         .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    return (_ranked_tables(entries, medal)
            .withColumn("cumulative", F.sum("medals").over(w).cast("bigint")))


def medal_rank_by_edition(entries: DataFrame, medal: str = "Any") -> DataFrame:
    """(year, noc, medals, rank): competition rank within each year's table."""
    return (rank_by_value(_ranked_tables(entries, medal), "medals", ["year"])
            .select("year", "noc", "medals", "rank"))


def top_nocs_per_edition(entries: DataFrame, medal: str = "Any", k: int = 10) -> DataFrame:
    """The committees ranked k or better in each year's table, ties kept."""
    return (top_k_with_ties(_ranked_tables(entries, medal), "medals", k, ["year"])
            .select("year", "noc", "medals", "rank"))


def medal_share_by_noc(entries: DataFrame, medal: str = "Any") -> DataFrame:
    """(year, noc, medals, share): share in percent of the year's medals.

    The year's total is a window sum over the aggregated medal table, whose
    year partitions hold one row per committee.
    """
    table = medal_table_all_editions(entries, medal)
    total = F.sum("medals").over(Window.partitionBy("year"))
    return (table.withColumn("total", total)
            .where(F.col("noc").isNotNull())
            .select("year", "noc", "medals",
                    F.coalesce(F.try_divide(F.col("medals").cast("double"),
                                            F.col("total").cast("double")) * F.lit(100.0),
                               F.lit(0.0)).alias("share")))


def medals_by_sport_noc(entries: DataFrame) -> DataFrame:
    """(sport, noc, gold, silver, bronze, total): all-time table per sport.

    A team counts once per (year, event, colour).
    """
    places = (entries.where(F.col("year").isNotNull() & F.col("event").isNotNull()
                            & F.col("noc").isNotNull() & F.col("medal").isin(*COLOURS))
              .select("sport", "noc", "medal", "year", "event").distinct())
    counts = [F.count(F.when(F.col("medal") == c, F.lit(1))).alias(n)
              for c, n in zip(COLOURS, ("gold", "silver", "bronze"))]
    return (places.groupBy("sport", "noc").agg(*counts)
            .withColumn("total", F.col("gold") + F.col("silver") + F.col("bronze")))


def podium_anomalies(entries: DataFrame) -> DataFrame:
    """(year, city, event, golds, silvers, bronzes) of podiums that look wrong.

    More than one gold or silver committee, or more than two bronze ones.
    """
    places = (entries.where(F.col("year").isNotNull() & F.col("city").isNotNull()
                            & F.col("event").isNotNull() & F.col("noc").isNotNull()
                            & F.col("medal").isin(*COLOURS))
              .select("year", "city", "event", "medal", "noc").distinct())
    counts = [F.count(F.when(F.col("medal") == c, F.lit(1))).alias(n)
              for c, n in zip(COLOURS, ("golds", "silvers", "bronzes"))]
    return (places.groupBy("year", "city", "event").agg(*counts)
            .where((F.col("golds") > 1) | (F.col("silvers") > 1) | (F.col("bronzes") > 2)))


__all__ = [
    "cumulative_medals_by_noc", "event_podiums", "event_winners", "medal_event_total",
    "medal_events_by_noc", "medal_progression", "medal_progression_all_nocs",
    "medal_rank_by_edition", "medal_rows", "medal_share_by_noc", "medal_table",
    "medal_table_all_editions", "medalists", "medalists_by_noc", "medals_by_sport_noc",
    "podium_anomalies", "top_nocs_per_edition",
]


def medal_table_by_region(entries: DataFrame, nocs: DataFrame) -> DataFrame:
    """(year, region, gold, silver, bronze, total): medal tables rolled up to regions.

    A committee counts in the first of its regions by name; committees without
    one share the row with a NULL region. A team counts once per event and colour.
    """
    regions = nocs.groupBy("noc").agg(F.min("region").alias("region"))
    won = (entries.where(F.col("medal").isin("G", "S", "B") & F.col("noc").isNotNull() & F.col("event").isNotNull())
           .select("year", "noc", "sport", "event", "medal").distinct()
           .groupBy("year", "noc").agg(*[F.count_if(F.col("medal") == colour).alias(name) for colour, name
                                         in (("G", "gold"), ("S", "silver"), ("B", "bronze"))]))
    return (won.join(regions, "noc", "left").groupBy("year", "region")
            .agg(*[F.sum(name).alias(name) for name in ("gold", "silver", "bronze")])
            .withColumn("total", F.col("gold") + F.col("silver") + F.col("bronze")))


def medal_subtotals(entries: DataFrame, nocs: DataFrame) -> DataFrame:
    """(level, season, region, sport, gold, silver, bronze, total): medals with all subtotals.

    ``level`` names the columns that a row is about, ``all`` for the grand total;
    the others are NULL. ``entries`` need a ``season``. Medals are counted by season,
    region and sport first, so the eight levels are made from that small table.
    """
    by, names = ("season", "region", "sport"), {"gold": "G", "silver": "S", "bronze": "B"}
    regions = nocs.groupBy("noc").agg(F.min("region").alias("region"))
    counted = (entries.where(F.col("medal").isin(*names.values()) & F.col("noc").isNotNull() & F.col("event").isNotNull())
               .select("season", "year", "noc", "sport", "event", "medal").distinct()
               .groupBy("season", "noc", "sport")
               .agg(*[F.count_if(F.col("medal") == letter).alias(name) for name, letter in names.items()])
               .join(regions, "noc", "left").groupBy(*by).agg(*[F.sum(name).alias(name) for name in names]))
    level = F.concat_ws(",", *[F.when(F.grouping(name) == 0, F.lit(name)) for name in by])
    totals = counted.cube(*by).agg(level.alias("level"), *[F.sum(name).alias(name) for name in names])
    return totals.where("gold IS NOT NULL").select(
        F.when(F.col("level") == "", "all").otherwise(F.col("level")).alias("level"), *by, *names,
        (F.col("gold") + F.col("silver") + F.col("bronze")).alias("total"))


# The reports in plain SQL (see podium.plans.sql_context) -------------------

MEDAL_SUBTOTALS_SQL = f"""
won AS (
  SELECT DISTINCT season, year, noc, sport, event, medal FROM (
    SELECT season, year, noc, sport, event, medal FROM published
    UNION ALL SELECT 'Summer', year, {recode_sql('late.noc')}, sport, event, medal FROM late)
  WHERE noc IS NOT NULL AND event IS NOT NULL AND medal IN ('G', 'S', 'B')),
placed AS (SELECT w.*, (SELECT min(region) FROM nocs_pub n WHERE n.noc = w.noc) AS region FROM won w)
-- query
SELECT CASE GROUPING(season, region, sport)
         WHEN 0 THEN 'season,region,sport' WHEN 1 THEN 'season,region' WHEN 2 THEN 'season,sport' WHEN 3 THEN 'season'
         WHEN 4 THEN 'region,sport' WHEN 5 THEN 'region' WHEN 6 THEN 'sport' ELSE 'all' END AS level,
       season, region, sport, count(*) FILTER (WHERE medal = 'G') AS gold,
       count(*) FILTER (WHERE medal = 'S') AS silver, count(*) FILTER (WHERE medal = 'B') AS bronze, count(*) AS total
FROM placed GROUP BY CUBE (season, region, sport) HAVING count(*) > 0
"""

MEDALISTS_SQL = """
SELECT * FROM medal_rows ORDER BY noc NULLS FIRST
"""

MEDALISTS_BY_NOC_SQL = """
SELECT noc, count(medal) AS medals FROM medal_rows
GROUP BY noc ORDER BY medals DESC, noc NULLS FIRST
"""

MEDAL_EVENTS_BY_NOC_SQL = """
SELECT noc, count(DISTINCT event) AS medals FROM medal_rows
GROUP BY noc ORDER BY medals DESC, noc NULLS FIRST
"""

MEDAL_EVENT_TOTAL_SQL = """
SELECT count(DISTINCT event)
       + CASE WHEN count(*) FILTER (WHERE event IS NULL) > 0 THEN 1 ELSE 0 END AS events
FROM medal_rows
"""

MEDAL_TABLE_SQL = """
SELECT noc, count(noc) AS medals FROM (
  SELECT DISTINCT noc, event,
         CASE WHEN (SELECT medal FROM params) = 'Any' THEN medal ELSE sport END AS place
  FROM medal_rows WHERE event IS NOT NULL)
GROUP BY noc ORDER BY medals DESC, noc NULLS FIRST
"""

_PROGRAMME_CTE = """
prog AS (SELECT DISTINCT CAST(year AS VARCHAR) || '-' || city AS edition, event, sport, year
         FROM e WHERE year = (SELECT year FROM params))
-- query
"""

EVENT_PODIUMS_SQL = _PROGRAMME_CTE + """
SELECT m.event, m.noc, m.medal, coalesce(string_agg(m.name, ',' ORDER BY m.name), '') AS winners
FROM medal_rows m JOIN prog p ON p.event = m.event
GROUP BY m.event, m.noc, m.medal
"""

EVENT_WINNERS_SQL = _PROGRAMME_CTE + """
SELECT m.sport, m.event, m.noc, coalesce(string_agg(m.name, ',' ORDER BY m.name), '') AS winners
FROM medal_rows m JOIN prog p ON p.event = m.event
GROUP BY m.sport, m.event, m.noc
"""

MEDAL_PROGRESSION_SQL = """
SELECT CAST(year AS VARCHAR) || '-' || city AS edition, count(DISTINCT event) AS medals
FROM passing WHERE noc = (SELECT noc FROM params)
GROUP BY 1 ORDER BY 1 NULLS FIRST
"""

MEDAL_PROGRESSION_ALL_NOCS_SQL = """
SELECT noc, CAST(year AS VARCHAR) || '-' || city AS edition, count(DISTINCT event) AS medals
FROM passing WHERE noc IS NOT NULL GROUP BY 1, 2
"""

MEDAL_TABLE_ALL_EDITIONS_SQL = """
SELECT year, noc, medals FROM medal_tables
"""

CUMULATIVE_MEDALS_BY_NOC_SQL = """
SELECT year, noc, medals,
       CAST(sum(medals) OVER (PARTITION BY noc ORDER BY year
            RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cumulative
FROM medal_tables WHERE noc IS NOT NULL
"""

MEDAL_RANK_BY_EDITION_SQL = """
SELECT year, noc, medals,
       CAST(rank() OVER (PARTITION BY year ORDER BY medals DESC) AS INTEGER) AS rank
FROM medal_tables WHERE noc IS NOT NULL
"""

TOP_NOCS_PER_EDITION_SQL = """
SELECT * FROM (""" + MEDAL_RANK_BY_EDITION_SQL + """) WHERE rank <= (SELECT k FROM params)
"""

MEDAL_SHARE_BY_NOC_SQL = """
SELECT t.year, t.noc, t.medals,
       CASE WHEN y.total = 0 THEN 0.0
            ELSE CAST(t.medals AS DOUBLE) / CAST(y.total AS DOUBLE) * 100 END AS share
FROM medal_tables t
JOIN (SELECT year, sum(medals) AS total FROM medal_tables GROUP BY year) y ON y.year = t.year
WHERE t.noc IS NOT NULL
"""

MEDALS_BY_SPORT_NOC_SQL = """
SELECT sport, noc,
       count(*) FILTER (WHERE medal = 'G') AS gold,
       count(*) FILTER (WHERE medal = 'S') AS silver,
       count(*) FILTER (WHERE medal = 'B') AS bronze,
       count(*) AS total
FROM (SELECT DISTINCT sport, noc, medal, year, event FROM e
      WHERE year IS NOT NULL AND event IS NOT NULL AND noc IS NOT NULL
        AND medal IN ('G', 'S', 'B'))
GROUP BY sport, noc
"""

PODIUM_ANOMALIES_SQL = """
SELECT * FROM (
  SELECT year, city, event,
         count(DISTINCT noc) FILTER (WHERE medal = 'G') AS golds,
         count(DISTINCT noc) FILTER (WHERE medal = 'S') AS silvers,
         count(DISTINCT noc) FILTER (WHERE medal = 'B') AS bronzes
  FROM e WHERE year IS NOT NULL AND city IS NOT NULL AND event IS NOT NULL
  GROUP BY year, city, event)
WHERE golds > 1 OR silvers > 1 OR bronzes > 2
"""
