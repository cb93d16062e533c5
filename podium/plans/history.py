"""What was known when: medal tables as of past dates, and changes between publications."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from podium.functions.codes import recode
from podium.operators.as_of import as_of_join
from podium.plans.sql_context import recode_sql
from podium.sources.schemas import ENTRY_COLUMNS

COLOURS = {"gold": "G", "silver": "S", "bronze": "B"}


def medal_table_changes(joined: DataFrame) -> DataFrame:
    """(year, noc, known_at, gold, silver, bronze): podium places by the moment they became known.

    ``joined`` has the columns of :func:`podium.plans.ingest.star_join`. A place is
    one colour in one event of a sport and becomes known with its first result.
    """
    places = (joined.withColumn("noc", recode("team_noc"))
              .where(F.col("medal").isin(*COLOURS.values()) & F.col("noc").isNotNull() & F.col("event").isNotNull())
              .groupBy("year", "noc", "sport", "event", "medal").agg(F.min("recorded_at").alias("known_at")))
    return places.groupBy("year", "noc", "known_at").agg(
        *[F.count_if(F.col("medal") == letter).alias(name) for name, letter in COLOURS.items()])


def medal_table_as_of(changes: DataFrame, dates: list[date]) -> DataFrame:
    """(as_of, year, noc, gold, silver, bronze, total): every medal table as known at the start of each date, UTC.

    ``changes`` has the rows of :func:`medal_table_changes` and is read twice.
    """
    so_far = Window.partitionBy("year", "noc").orderBy("known_at")
    totals = changes.where("known_at IS NOT NULL").select(
        "year", "noc", "known_at", *[F.sum(name).over(so_far).alias(name) for name in COLOURS])
    days = F.array(*[F.lit(day) for day in sorted(set(dates))]).cast("array<date>")
    asked = (changes.select("year", "noc").distinct().withColumn("as_of", F.explode(days))
             .withColumn("midnight", F.timestamp_seconds(F.unix_date("as_of").cast("long") * 86_400)))
    return (as_of_join(asked, totals, ["year", "noc"], "midnight", "known_at").where("gold IS NOT NULL")
            .select("as_of", "year", "noc", *COLOURS, (F.col("gold") + F.col("silver") + F.col("bronze")).alias("total")))


def _of_years(years: list[int | None]) -> Column:
    known = F.col("year").isin([year for year in years if year is not None])
    return known | F.col("year").isNull() if None in years else known


def differing_years(rows: DataFrame) -> list[int | None]:
    """The years whose entries are not the same on side 0 and side 1 of ``rows``.

    Counting the entries reads the year alone. The other columns are read and hashed
    only for years that have as many entries on both sides.
    """
    counts = rows.groupBy("year").agg(F.sum(F.col("side") * 2 - 1).alias("more")).collect()
    hashed = F.xxhash64(*[F.coalesce(F.col(name).cast("string"), F.lit("\x00")) for name in ENTRY_COLUMNS])
    share = F.when(F.col("side") == 0, -hashed.cast("decimal(20,0)")).otherwise(hashed.cast("decimal(20,0)"))
    hashes = (rows.where(_of_years([row["year"] for row in counts if row["more"] == 0]))
              .groupBy("year").agg(F.sum(share).alias("hashes")).where("hashes <> 0"))
    return [row["year"] for row in counts if row["more"] != 0] + [row["year"] for row in hashes.collect()]


def entries_changes(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """The ten entry columns, before, after: entries whose number of copies differs between two publications.

    Entries are equal when all columns are, NULLs included. Years whose entries
    have the same number and sum of hashes in both are left out before anything is
    shuffled, so comparing with a publication of the day before costs little more
    than reading both. One row per year reaches the driver. The other entries are
    shuffled as one JSON text each, which compresses to little more than half of ten columns.
    """
    sides = [table.select(*ENTRY_COLUMNS, F.lit(side).alias("side")) for side, table in enumerate((earlier, later))]
    rows = sides[0].unionAll(sides[1])
    concerned = _of_years(differing_years(rows))
    # Adding zero turns -0.0 into 0.0, which is the same weight.
    values = [F.col(name) + 0.0 if name == "weight" else F.col(name) for name in ENTRY_COLUMNS]
    packed = F.to_json(F.array(*[value.cast("string") for value in values]))
    changed = (rows.where(concerned).groupBy(packed.alias("entry"))
               .agg(F.count_if(F.col("side") == 0).alias("before"), F.count_if(F.col("side") == 1).alias("after"))
               .where("before <> after")
               .select(F.from_json("entry", "array<string>").alias("entry"), "before", "after"))
    return changed.select(*[F.get("entry", F.lit(at)).cast(rows.schema[name].dataType).alias(name)
                            for at, name in enumerate(ENTRY_COLUMNS)], "before", "after")


# The reports in plain SQL (see podium.plans.sql_context) -------------------

MEDAL_TABLE_AS_OF_SQL = f"""
dates AS (SELECT make_date(y, 1, 1) AS as_of FROM range(2001, 2026) r(y)),
known AS (
  SELECT g.year, {recode_sql('t.noc')} AS noc, s.sport, v.event, r.medal, r.recorded_at
  FROM results r
  JOIN games g ON r.game_id = g.game_id JOIN cities c ON g.city_id = c.city_id
  JOIN sports s ON r.sport_id = s.sport_id JOIN teams t ON r.team_id = t.team_id
  JOIN competitions v ON r.event_id = v.event_id JOIN athletes a ON r.athlete_id = a.id
  WHERE t.noc IS NOT NULL AND v.event IS NOT NULL AND r.medal IN ('G', 'S', 'B'))
-- query
SELECT as_of, year, noc, count(*) FILTER (WHERE medal = 'G') AS gold, count(*) FILTER (WHERE medal = 'S') AS silver,
       count(*) FILTER (WHERE medal = 'B') AS bronze, count(*) AS total
FROM (SELECT DISTINCT as_of, year, noc, sport, event, medal FROM dates
      JOIN known ON recorded_at::TIMESTAMP < as_of::TIMESTAMP)
GROUP BY as_of, year, noc
"""
