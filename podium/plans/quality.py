"""Data-quality checks around ingestion.

The star join of the published entries silently drops results whose lookups
are missing, and the sources carry repeated rows, unknown medal markers, old
committee codes and unreadable measurements. These jobs make all of that
visible before (or after) publishing.

Lookup presence is computed with left joins against the *distinct keys* of
each lookup, so a result row is never multiplied by a repeated lookup key.
The five fixed lookups are broadcast after a size probe; athlete ids grow with
the data and are joined with a shuffle.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.functions.codes import CODE_MAP, RECODE_STEPS, recode_exact, recode_substring
from podium.functions.expressions import is_number_text, name_key
from podium.operators.relational import broadcast_all_bounded, broadcast_if_bounded, union_by_name
from podium.session import work_dir
from podium.sources.sinks import stage

RESULT_ROW = ["athlete_id", "game_id", "sport_id", "team_id", "event_id", "age", "medal",
              "recorded_at"]
LOOKUP_CHECKS = ["athlete", "game", "city", "sport", "team", "event"]
KNOWN_MEDALS = ("G", "S", "B", "null", "NA")


def _found(keys: DataFrame, key: str, flag: str) -> DataFrame:
    return keys.select(key).distinct().withColumn(flag, F.lit(True))


def lookup_flags(results: DataFrame, athletes: DataFrame, games: DataFrame, cities: DataFrame,
                 sports: DataFrame, teams: DataFrame, competitions: DataFrame) -> DataFrame:
    """Results with one boolean per lookup: ``missing_<name>`` is true when it fails."""
    city_ids = _found(cities, "city_id", "_city")
    game_keys = (games.select("game_id", "city_id")
                 .join(city_ids, "city_id", "left")
                 .groupBy("game_id")
                 .agg(F.max(F.coalesce(F.col("_city"), F.lit(False))).alias("_city"))
                 .withColumn("_game", F.lit(True)))
    game_keys, sport_ids, team_ids, event_ids = broadcast_all_bounded(
        game_keys, _found(sports, "sport_id", "_sport"), _found(teams, "team_id", "_team"),
        _found(competitions, "event_id", "_event"))
    athlete_ids = _found(athletes.select(F.col("id").alias("athlete_id")), "athlete_id",
                         "_athlete")
    flagged = (results
               .join(game_keys, "game_id", "left")
               .join(sport_ids, "sport_id", "left")
               .join(team_ids, "team_id", "left")
               .join(event_ids, "event_id", "left")
               .join(athlete_ids, "athlete_id", "left"))
    missing = {
        "athlete": F.col("_athlete").isNull(),
        "game": F.col("_game").isNull(),
        "city": F.col("_game").isNotNull() & ~F.coalesce(F.col("_city"), F.lit(False)),
        "sport": F.col("_sport").isNull(),
        "team": F.col("_team").isNull(),
        "event": F.col("_event").isNull(),
    }
    return flagged.select(*RESULT_ROW, *[m.alias(f"missing_{n}") for n, m in missing.items()])


def orphan_results(results: DataFrame, athletes: DataFrame, games: DataFrame,
                   cities: DataFrame, sports: DataFrame, teams: DataFrame,
                   competitions: DataFrame) -> DataFrame:
    """Result rows the star join drops, with ``missing`` naming the failed lookups."""
    flagged = lookup_flags(results, athletes, games, cities, sports, teams, competitions)
    missing = F.concat_ws(",", *[F.when(F.col(f"missing_{n}"), F.lit(n)) for n in LOOKUP_CHECKS])
    return (flagged.select(*RESULT_ROW, missing.alias("missing"))
            .where(F.col("missing") != ""))


def duplicate_results(results: DataFrame) -> DataFrame:
    """Distinct result rows delivered more than once, with their number of copies."""
    return (results.groupBy(*RESULT_ROW).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def validate_results(results: DataFrame, athletes: DataFrame, games: DataFrame,
                     cities: DataFrame, sports: DataFrame, teams: DataFrame,
                     competitions: DataFrame) -> DataFrame:
    """(check, rows): the nine control totals of the raw results, always all nine.

    Rows are first grouped by their full contents (the lookup flags are a
    function of the row, so they group along), which yields both the repeat
    count and a much smaller input for the totals.
    """
    flagged = lookup_flags(results, athletes, games, cities, sports, teams, competitions)
    flags = [f"missing_{n}" for n in LOOKUP_CHECKS]
    unknown = F.col("medal").isNotNull() & ~F.col("medal").isin(*KNOWN_MEDALS)
    grouped = (flagged.withColumn("unknown_medal", unknown)
               .groupBy(*RESULT_ROW, *flags, "unknown_medal")
               .agg(F.count(F.lit(1)).alias("copies")))

    def copies_where(c: Column) -> Column:
        return F.coalesce(F.sum(F.when(c, F.col("copies"))), F.lit(0)).cast("bigint")

    totals = grouped.agg(
        F.coalesce(F.sum("copies"), F.lit(0)).cast("bigint").alias("total"),
        *[copies_where(F.col(f)).alias(f) for f in flags],
        (F.coalesce(F.sum("copies"), F.lit(0)) - F.count(F.lit(1))).cast("bigint")
        .alias("repeated"),
        copies_where(F.col("unknown_medal")).alias("unknown_medal"))
    names = ["total", *flags, "repeated", "unknown_medal"]
    return totals.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("check"), F.col(n).alias("rows")) for n in names
    ])).alias("c")).select("c.check", "c.rows")


def quarantine_late_rows(late: DataFrame) -> DataFrame:
    """Late-edition rows that fail validation, unchanged, with the failed rules.

    Rules in order: 'name' (NULL or blank), 'height' and 'weight' (present,
    not 'NA', and not a decimal number once trimmed).
    """
    def bad_number(c: str) -> Column:
        return (F.col(c).isNotNull() & (F.col(c) != F.lit("NA"))
                & ~F.coalesce(is_number_text(c), F.lit(False)))

    rules = [
        F.when(F.col("name").isNull() | (F.trim(F.col("name")) == ""), F.lit("name")),
        F.when(bad_number("height"), F.lit("height")),
        F.when(bad_number("weight"), F.lit("weight")),
    ]
    return (late.select(*late.columns, F.concat_ws(",", *rules).alias("reason"))
            .where(F.col("reason") != ""))


def unmapped_codes(entries: DataFrame, nocs: DataFrame) -> DataFrame:
    """(noc, entries): codes used by entries that the committee table does not list."""
    used = (entries.where(F.col("noc").isNotNull()).groupBy("noc")
            .agg(F.count(F.lit(1)).alias("entries")))
    known = nocs.select("noc").distinct()
    return used.join(known, "noc", "left_anti")


def code_mapping_audit(teams: DataFrame, noc_regions: DataFrame, late: DataFrame) -> DataFrame:
    """(source, code, recoded, changed, rows) for every raw code of each source."""
    codes = union_by_name(
        teams.select(F.lit("teams").alias("source"), F.col("noc").alias("code")),
        noc_regions.select(F.lit("noc_regions").alias("source"), F.col("noc").alias("code")),
        late.select(F.lit("late_entries").alias("source"), F.col("noc").alias("code")))
    counted = (codes.where(F.col("code").isNotNull()).groupBy("source", "code")
               .agg(F.count(F.lit(1)).alias("rows")))
    return counted.select("source", "code", recode_exact("code").alias("recoded"),
                          (recode_exact("code") != F.col("code")).alias("changed"), "rows")


def noc_code_conflicts(entries: DataFrame) -> DataFrame:
    """(old, new, old_rows, new_rows): old and new code of one country both in use."""
    spark = entries.sparkSession
    pairs = spark.createDataFrame(
        sorted((old, new) for old, new in CODE_MAP.items() if old != new),
        "old string, new string")
    used = (entries.where(F.col("noc").isNotNull()).groupBy("noc")
            .agg(F.count(F.lit(1)).alias("n")))
    return (F.broadcast(pairs)
            .join(used.select(F.col("noc").alias("old"), F.col("n").alias("old_rows")), "old")
            .join(used.select(F.col("noc").alias("new"), F.col("n").alias("new_rows")), "new")
            .select("old", "new", "old_rows", "new_rows"))


def recode_codes_substring(teams: DataFrame, noc_regions: DataFrame, late: DataFrame) -> DataFrame:
    """(code, substring, exact, same): both recode modes side by side on every code."""
    codes = (union_by_name(teams.select(F.col("noc").alias("code")),
                           noc_regions.select(F.col("noc").alias("code")),
                           late.select(F.col("noc").alias("code")))
             .where(F.col("code").isNotNull()).distinct())
    return (codes.select("code", recode_substring("code").alias("substring"),
                         recode_exact("code").alias("exact"))
            .withColumn("same", F.col("substring") == F.col("exact")))


def late_entries_athlete_match(late: DataFrame, athletes: DataFrame) -> DataFrame:
    """(name_key, late_rows, athletes): late names linked to known athlete records.

    Both sides are aggregated by name key before the join, so the join sees
    one row per key on each side.
    """
    late_keys = (late.where(F.col("name").isNotNull())
                 .groupBy(name_key("name").alias("name_key"))
                 .agg(F.count(F.lit(1)).alias("late_rows")))
    known = (athletes.where(F.col("name").isNotNull())
             .groupBy(name_key("name").alias("name_key"))
             .agg(F.count_distinct("id").alias("athletes")))
    return (late_keys.join(known, "name_key", "left")
            .select("name_key", "late_rows",
                    F.coalesce(F.col("athletes"), F.lit(0)).cast("bigint").alias("athletes")))


def late_recorded_results(results: DataFrame, games: DataFrame, days: int = 30) -> DataFrame:
    """(game_id, year, rows, late_rows, first_recorded, last_recorded) per Games.

    First the per-Games bounds are aggregated (partial aggregation map-side);
    the small bounds table is then broadcast back to count late rows, so a
    Games holding a large share of all rows is never gathered in one task.
    """
    bounds = (results.groupBy("game_id")
              .agg(F.min("recorded_at").alias("first_recorded"),
                   F.max("recorded_at").alias("last_recorded")))
    bounds = broadcast_if_bounded(
        stage(bounds, work_dir(results.sparkSession, "games-bounds", uuid.uuid4().hex)))
    late_after = F.unix_micros("recorded_at") - F.unix_micros("first_recorded")
    window_micros = int(days) * 86_400 * 1_000_000
    late_counts = (results.select("game_id", "recorded_at")
                   .join(bounds, "game_id")
                   .groupBy("game_id")
                   .agg(F.count(F.lit(1)).alias("rows"),
                        F.count(F.when(late_after > F.lit(window_micros), F.lit(1))).alias("late_rows"),
                        F.min("first_recorded").alias("first_recorded"),
                        F.max("last_recorded").alias("last_recorded")))
    years = games.groupBy("game_id").agg(F.min("year").alias("year"))
    return late_counts.join(years, "game_id", "left").select(
        "game_id", "year", "rows", "late_rows", "first_recorded", "last_recorded")


def repeated_athletes(results: DataFrame, athletes: DataFrame, games: DataFrame, cities: DataFrame,
                      sports: DataFrame, teams: DataFrame, competitions: DataFrame) -> DataFrame:
    """(id, copies, versions, results, extra_rows): athletes listed more than once.

    Each further row of an athlete repeats all of the athlete's results in the
    published entries; ``extra_rows`` says how many rows that adds.
    """
    row = F.struct("name", "gender", "height", "weight")
    repeated = (athletes.groupBy("id").agg(F.count(F.lit(1)).alias("copies"),
                                           F.size(F.collect_set(row)).cast("bigint").alias("versions"))
                .where("copies > 1"))
    entered = (results.join(games.join(cities, "city_id", "left_semi"), "game_id", "left_semi")
               .join(sports, "sport_id", "left_semi").join(teams, "team_id", "left_semi")
               .join(competitions, "event_id", "left_semi")
               .groupBy(F.col("athlete_id").alias("id")).agg(F.count(F.lit(1)).alias("results")))
    found = F.coalesce("results", F.lit(0)).cast("bigint")
    return repeated.join(entered, "id", "left").select(
        "id", "copies", "versions", found.alias("results"), ((F.col("copies") - 1) * found).alias("extra_rows"))


# The reports in plain SQL (see podium.plans.sql_context) -------------------

_MISSING_SQL = """concat_ws(',',
  CASE WHEN NOT EXISTS (SELECT 1 FROM athletes a WHERE a.id = r.athlete_id) THEN 'athlete' END,
  CASE WHEN NOT EXISTS (SELECT 1 FROM games g WHERE g.game_id = r.game_id) THEN 'game' END,
  CASE WHEN EXISTS (SELECT 1 FROM games g WHERE g.game_id = r.game_id)
        AND NOT EXISTS (SELECT 1 FROM games g JOIN cities c ON c.city_id = g.city_id
                        WHERE g.game_id = r.game_id) THEN 'city' END,
  CASE WHEN NOT EXISTS (SELECT 1 FROM sports s WHERE s.sport_id = r.sport_id) THEN 'sport' END,
  CASE WHEN NOT EXISTS (SELECT 1 FROM teams t WHERE t.team_id = r.team_id) THEN 'team' END,
  CASE WHEN NOT EXISTS (SELECT 1 FROM competitions v WHERE v.event_id = r.event_id)
       THEN 'event' END)"""

ORPHAN_RESULTS_SQL = f"""
SELECT * FROM (SELECT r.*, {_MISSING_SQL} AS missing FROM results r) WHERE missing <> ''
"""

DUPLICATE_RESULTS_SQL = """
SELECT athlete_id, game_id, sport_id, team_id, event_id, age, medal, recorded_at,
       count(*) AS copies
FROM results GROUP BY ALL HAVING count(*) > 1
"""

VALIDATE_RESULTS_SQL = f"""
m AS (SELECT r.*, {_MISSING_SQL} AS missing FROM results r)
-- query
SELECT 'total' AS "check", count(*) AS rows FROM results
UNION ALL SELECT 'missing_athlete', count(*) FILTER (WHERE list_contains(string_split(missing, ','), 'athlete')) FROM m
UNION ALL SELECT 'missing_game', count(*) FILTER (WHERE list_contains(string_split(missing, ','), 'game')) FROM m
UNION ALL SELECT 'missing_city', count(*) FILTER (WHERE list_contains(string_split(missing, ','), 'city')) FROM m
UNION ALL SELECT 'missing_sport', count(*) FILTER (WHERE list_contains(string_split(missing, ','), 'sport')) FROM m
UNION ALL SELECT 'missing_team', count(*) FILTER (WHERE list_contains(string_split(missing, ','), 'team')) FROM m
UNION ALL SELECT 'missing_event', count(*) FILTER (WHERE list_contains(string_split(missing, ','), 'event')) FROM m
UNION ALL SELECT 'repeated', (SELECT count(*) FROM results)
                             - (SELECT count(*) FROM (SELECT DISTINCT * FROM results))
UNION ALL SELECT 'unknown_medal', count(*) FILTER (
  WHERE medal IS NOT NULL AND medal NOT IN ('G', 'S', 'B', 'null', 'NA')) FROM results
"""

_NUMBER = r"regexp_matches(trim({c}), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$')"

QUARANTINE_LATE_ROWS_SQL = f"""
SELECT * FROM (
  SELECT *, concat_ws(',',
    CASE WHEN name IS NULL OR trim(name) = '' THEN 'name' END,
    CASE WHEN height IS NOT NULL AND height <> 'NA' AND NOT {_NUMBER.format(c='height')}
         THEN 'height' END,
    CASE WHEN weight IS NOT NULL AND weight <> 'NA' AND NOT {_NUMBER.format(c='weight')}
         THEN 'weight' END) AS reason
  FROM late_entries)
WHERE reason <> ''
"""

UNMAPPED_CODES_SQL = """
SELECT noc, count(*) AS entries FROM e
WHERE noc IS NOT NULL AND NOT EXISTS (SELECT 1 FROM nocs_pub n WHERE n.noc = e.noc)
GROUP BY noc
"""

CODE_MAPPING_AUDIT_SQL = """
SELECT source, code, coalesce(m.new, code) AS recoded, coalesce(m.new, code) <> code AS changed,
       rows
FROM (SELECT source, code, count(*) AS rows FROM (
        SELECT 'teams' AS source, noc AS code FROM teams
        UNION ALL SELECT 'noc_regions', noc FROM noc_regions
        UNION ALL SELECT 'late_entries', noc FROM late_entries)
      WHERE code IS NOT NULL GROUP BY source, code) c
LEFT JOIN code_map m ON m.old = c.code
"""

NOC_CODE_CONFLICTS_SQL = """
used AS (SELECT noc, count(*) AS n FROM e WHERE noc IS NOT NULL GROUP BY noc)
-- query
SELECT p.old, p.new, o.n AS old_rows, w.n AS new_rows
FROM (SELECT DISTINCT old, new FROM code_map WHERE old <> new) p
JOIN used o ON o.noc = p.old JOIN used w ON w.noc = p.new
"""


def _substring_recode_sql(col: str) -> str:
    expr = col
    for old, new in RECODE_STEPS:
        expr = f"replace({expr}, '{old}', '{new}')"
    return expr


RECODE_CODES_SUBSTRING_SQL = f"""
SELECT code, {_substring_recode_sql('code')} AS substring,
       coalesce((SELECT new FROM code_map WHERE old = code), code) AS exact,
       {_substring_recode_sql('code')} = coalesce((SELECT new FROM code_map WHERE old = code), code)
         AS same
FROM (SELECT DISTINCT code FROM (
        SELECT noc AS code FROM teams UNION ALL SELECT noc FROM noc_regions
        UNION ALL SELECT noc FROM late_entries) WHERE code IS NOT NULL)
"""

LATE_ENTRIES_ATHLETE_MATCH_SQL = r"""
SELECT l.name_key, l.late_rows, coalesce(a.athletes, 0) AS athletes
FROM (SELECT lower(trim(regexp_replace(name, '\s+', ' ', 'g'))) AS name_key,
             count(*) AS late_rows
      FROM late_entries WHERE name IS NOT NULL GROUP BY 1) l
LEFT JOIN (SELECT lower(trim(regexp_replace(name, '\s+', ' ', 'g'))) AS name_key,
                  count(DISTINCT id) AS athletes
           FROM athletes WHERE name IS NOT NULL GROUP BY 1) a ON a.name_key = l.name_key
"""

LATE_RECORDED_RESULTS_SQL = """
SELECT b.game_id, (SELECT min(g.year) FROM games g WHERE g.game_id = b.game_id) AS year,
       b.rows, b.late_rows, b.first_recorded, b.last_recorded
FROM (SELECT r.game_id, count(*) AS rows,
             count(*) FILTER (WHERE epoch_us(r.recorded_at) - epoch_us(f.first_recorded)
                                    > CAST(30 AS BIGINT) * 86400 * 1000000) AS late_rows,
             min(r.recorded_at) AS first_recorded, max(r.recorded_at) AS last_recorded
      FROM results r
      JOIN (SELECT game_id, min(recorded_at) AS first_recorded FROM results GROUP BY game_id) f
        ON f.game_id = r.game_id
      GROUP BY r.game_id) b
"""
