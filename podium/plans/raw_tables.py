"""Raw tables made better: cleaned once for all later jobs, and late editions in the raw layout.

Both jobs publish tables in the layout of the raw sources and can hand them to any
other job as :class:`~podium.sources.tables.SourceTables`: :func:`cleaned_source` and
:func:`source_with_late_editions`.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.functions.expressions import spelling_key, trim_space
from podium.plans.ingest import entries_table, late_editions
from podium.plans.lookups import SUMMER
from podium.plans.quality import LOOKUP_CHECKS, RESULT_ROW, lookup_flags
from podium.session import work_dir
from podium.sources import schemas, sinks
from podium.sources.tables import SourceTables

CLEANED = ("results", "athletes", "sports", "competitions")
#: The id columns of the raw tables, by table.
IDS = {"results": ["athlete_id", "game_id", "sport_id", "team_id", "event_id"], "athletes": ["id"],
       "games": ["game_id", "city_id"], "cities": ["city_id"], "sports": ["sport_id"],
       "teams": ["team_id"], "competitions": ["event_id"]}


# Cleaning --------------------------------------------------------------------

def kept_ids(lookup: DataFrame, key: str, name: str) -> DataFrame:
    """(key, kept): the smallest id among the rows whose names differ in case and outer blanks only.

    A row without a name keeps its id.
    """
    spelled = lookup.select(key, spelling_key(name).alias("spelling"))
    first = spelled.where("spelling IS NOT NULL").groupBy("spelling").agg(F.min(key).alias("first"))
    return (spelled.join(first, "spelling", "left").groupBy(key)
            .agg(F.min(F.coalesce("first", key)).alias("kept")))


def one_row_per_athlete(athletes: DataFrame) -> DataFrame:
    """Of each athlete's rows the one with the most values known, the greatest of equals."""
    values = [name for name in athletes.columns if name != "id"]
    known = reduce(Column.__add__, [F.col(name).isNotNull().cast("int") for name in values])
    return (athletes.groupBy("id").agg(F.max(F.struct(known.alias("known"), *values)).alias("best"))
            .select("id", *[F.col("best")[name].alias(name) for name in values]))


def clean_medal(medal: Column) -> Column:
    """``G``, ``S`` or ``B`` however it is written, and NULL for anything else."""
    letter = F.upper(trim_space(medal))
    return F.when(letter.isin("G", "S", "B"), letter)


def clean_raw_tables(tables: SourceTables, root: str) -> DataFrame:
    """Publish cleaned results, athletes, sports and competitions under ``root``; return the results.

    Results that miss a lookup go to the table ``quarantine``, with the lookups they
    miss. Sports and events listed under several ids get the smallest of them, medals
    are G, S, B or NULL, and rows that then differ in their recording time alone
    become one with the earliest. Cleaning cleaned tables changes nothing.
    """
    t = tables
    flagged = sinks.stage(lookup_flags(t.results, t.athletes, t.games, t.cities, t.sports, t.teams, t.competitions),
                          work_dir(t.spark, "results-with-lookup-flags", uuid.uuid4().hex))
    missing = F.concat_ws(",", *[F.when(F.col(f"missing_{name}"), name) for name in LOOKUP_CHECKS])
    sinks.publish(flagged.select(*RESULT_ROW, missing.alias("missing")).where("missing != ''"), f"{root}/quarantine")

    sport_ids, event_ids = kept_ids(t.sports, "sport_id", "sport"), kept_ids(t.competitions, "event_id", "event")
    sinks.publish(one_row_per_athlete(t.athletes), f"{root}/athletes")
    sinks.publish(t.sports.join(sport_ids.where("sport_id = kept"), "sport_id", "left_semi"), f"{root}/sports")
    sinks.publish(t.competitions.join(event_ids.where("event_id = kept"), "event_id", "left_semi"),
                  f"{root}/competitions")

    whole = flagged.where(missing == "").select(*RESULT_ROW)
    renumbered = (whole.join(sport_ids.withColumnRenamed("kept", "sport"), "sport_id")
                  .join(event_ids.withColumnRenamed("kept", "event"), "event_id")
                  .select("athlete_id", "game_id", F.col("sport").alias("sport_id"), "team_id",
                          F.col("event").alias("event_id"), "age", clean_medal(F.col("medal")).alias("medal"),
                          "recorded_at"))
    cleaned = renumbered.groupBy(*RESULT_ROW[:-1]).agg(F.min("recorded_at").alias("recorded_at"))
    return sinks.publish(cleaned, f"{root}/results")


def cleaned_source(tables: SourceTables, root: str) -> SourceTables:
    """``tables`` with those that :func:`clean_raw_tables` published under ``root``."""
    return tables.with_frames({name: sinks.read_table(tables.spark, f"{root}/{name}") for name in CLEANED})


# Late editions in the raw layout ---------------------------------------------

def first_free_id(tables: SourceTables) -> int:
    """An id above all ids of the raw tables, whatever they number."""
    greatest = [tables.table(name).select(F.array_max(F.array(*ids)).alias("id")) for name, ids in IDS.items()]
    return (reduce(DataFrame.unionAll, greatest).agg(F.max("id")).first()[0] or 0) + 1


def host_cities(late: DataFrame) -> DataFrame:
    """(year, city): each city of a year once, in its most frequent spelling, the first of equals."""
    return (late.groupBy("year", spelling_key("city").alias("spelling"), "city").agg(F.count(F.lit(1)).alias("rows"))
            .groupBy("year", "spelling").agg(F.min(F.struct(-F.col("rows"), "city"))["city"].alias("city"))
            .select("year", "city"))


def _same(left: DataFrame, right: DataFrame, columns: list[str]) -> Column:
    """Equality of columns in which NULL equals NULL."""
    return reduce(Column.__and__, [left[name].eqNullSafe(right[name]) for name in columns])


def late_editions_to_raw(tables: SourceTables, root: str) -> DataFrame:
    """Publish the late editions as raw tables under ``root``, and return their published entries.

    Each late row becomes one row of ``results``. Sports, teams and events known by
    exactly the same name or code are used again; the other lookup tables, and names
    not known yet, get new rows with ids that no raw table has. Rows with the same
    name, gender, height and weight share an athlete. Ages are unknown, and results
    count as recorded on the last day of their year. A rerun replaces all these tables.
    """
    t, first = tables, first_free_id(tables)
    late = late_editions(t.late_entries)

    def publish(name: str, rows: DataFrame) -> DataFrame:
        declared = schemas.SOURCES[name]
        return sinks.publish(rows.select(*[F.col(f.name).cast(f.dataType) for f in declared]), f"{root}/{name}")

    new_id = F.monotonically_increasing_id() + first

    def known_and_new(name: str, key: str, value: str, *more: Column) -> DataFrame:
        """The lookup table with a new row for each late value that it lacks."""
        known, values = t.table(name), late.select(value).distinct()
        unknown = values.join(known, _same(values, known, [value]), "left_anti")
        return known.unionByName(publish(name, unknown.select(new_id.alias(key), value, *more)))

    sports = known_and_new("sports", "sport_id", "sport")
    competitions = known_and_new("competitions", "event_id", "event")
    teams = known_and_new("teams", "team_id", "noc", F.coalesce("noc", F.lit("")).alias("team"))
    athletes = publish("athletes", late.select("name", "gender", "height", "weight").distinct()
                       .select(new_id.alias("id"), "*"))
    hosts = sinks.stage(host_cities(late).select(new_id.alias("city_id"), "*"),
                        work_dir(t.spark, "late-host-cities", uuid.uuid4().hex))
    cities = publish("cities", hosts.withColumn("country", F.lit(None)))
    games = publish("games", hosts.select(F.col("city_id").alias("game_id"), "year", F.lit(SUMMER).alias("season"),
                                          "city_id"))

    rows = late.withColumn("spelling", spelling_key("city"))
    for lookup, columns in (
            (hosts.select(F.col("city_id").alias("game_id"), "year", spelling_key("city").alias("spelling")),
             ["year", "spelling"]),
            (sports.groupBy("sport").agg(F.min("sport_id").alias("sport_id")), ["sport"]),
            (competitions.groupBy("event").agg(F.min("event_id").alias("event_id")), ["event"]),
            (teams.groupBy("noc").agg(F.min("team_id").alias("team_id")), ["noc"]),
            (athletes.withColumnRenamed("id", "athlete_id"), ["name", "gender", "height", "weight"])):
        rows = rows.join(lookup, _same(rows, lookup, columns)).drop(*[lookup[name] for name in columns])
    results = publish("results", rows.withColumn("age", F.lit(None)).withColumn(
        "recorded_at", F.make_date("year", F.lit(12), F.lit(31))))
    # All athletes of these results are new, so the known ones need not be read.
    entries = entries_table(results, athletes, games, cities, sports, teams, competitions)
    return sinks.publish(entries, f"{root}/entries")


def source_with_late_editions(tables: SourceTables, root: str) -> SourceTables:
    """``tables`` with the rows that :func:`late_editions_to_raw` published, and no flat late editions."""
    both = {name: tables.table(name).unionByName(sinks.read_table(tables.spark, f"{root}/{name}")) for name in IDS}
    return tables.with_frames({**both, "late_entries": tables.late_entries.where(F.lit(False))})


# The results in plain SQL (see podium.plans.sql_context) -----------------------

CLEAN_RAW_TABLES_SQL = """
sport_ids AS (
  SELECT sport_id, min(sport_id) OVER (PARTITION BY lower(trim(sport))) AS kept FROM sports),
event_ids AS (
  SELECT event_id, CASE WHEN event IS NULL THEN event_id
                        ELSE min(event_id) OVER (PARTITION BY lower(trim(event))) END AS kept
  FROM competitions),
-- query
SELECT r.athlete_id, r.game_id, s.kept AS sport_id, r.team_id, v.kept AS event_id, r.age,
       CASE WHEN upper(trim(r.medal)) IN ('G', 'S', 'B') THEN upper(trim(r.medal)) END AS clean_medal,
       min(r.recorded_at) AS recorded_at
FROM results r
JOIN sport_ids s ON r.sport_id = s.sport_id
JOIN event_ids v ON r.event_id = v.event_id
WHERE r.athlete_id IN (SELECT id FROM athletes)
  AND r.team_id IN (SELECT team_id FROM teams)
  AND r.game_id IN (SELECT game_id FROM games JOIN cities USING (city_id))
GROUP BY r.athlete_id, r.game_id, s.kept, r.team_id, v.kept, r.age, clean_medal
"""

LATE_EDITIONS_TO_RAW_SQL = """
spellings AS (
  SELECT year, lower(trim(city)) AS spelling, city,
         row_number() OVER (PARTITION BY year, lower(trim(city)) ORDER BY count(*) DESC, city) AS place
  FROM late GROUP BY year, city),
-- query
SELECT l.name, l.medal, s.city, coalesce((SELECT new FROM code_map WHERE old = l.noc), l.noc) AS noc,
       l.year, l.sport, l.event, l.gender, l.height, l.weight
FROM late l
JOIN spellings s ON s.place = 1 AND s.year = l.year AND s.spelling IS NOT DISTINCT FROM lower(trim(l.city))
"""
