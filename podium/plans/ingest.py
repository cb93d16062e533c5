"""The ingestion job: raw result files and lookups -> published tables.

Three tables are published, each replacing its previous contents:

* ``games``   - (year, season, city, country): every Games with its host;
* ``nocs``    - the committee-to-region lookup with codes recoded;
* ``entries`` - one row per athlete in one event at one Games, ten columns.

The reports read ``entries`` plus the later editions, which arrive already flat
(:func:`append_editions`).

Join plan of the star join: the five lookup tables are small and fixed (tens to
about a thousand rows), so Spark broadcasts each by its size and they are
joined map-side without moving the fact rows. Only the athletes join shuffles,
because athletes grow with the results. It runs while the fact rows still hold
short ids; the names of cities, sports and events, many times as long, are joined
after it and never cross the network. The committee code is as short as its id and
is joined first, so that a report's filter on it drops rows before the shuffle; a
report's year and medal filter the scan itself. Adaptive execution splits the
partitions of athletes with many entries.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.functions.codes import recode
from podium.functions.expressions import parse_height, parse_weight
from podium.operators.relational import union_positional
from podium.sources import sinks
from podium.sources.file_checks import check_parquet_columns
from podium.sources.schemas import ENTRY_COLUMNS, RESULT_FILE
from podium.sources.tables import SourceTables, scan_csv_shards

RESULT_COLUMNS = [f.name for f in RESULT_FILE.fields if f.name != "age"]


# Ingest --------------------------------------------------------------------

def results_table(results: DataFrame) -> DataFrame:
    """Stacked results without age (nor the recording time), rows as delivered.

    Nothing is de-duplicated, trimmed or re-cased; repeated rows stay repeated.
    """
    return results.select(*RESULT_COLUMNS)


def read_result_files(spark: SparkSession, paths: list[str], fmt: str = "csv") -> DataFrame:
    """Read the per-Games result files as one table, failing on a mismatched header.

    CSV files are read in one scan with the declared schema and a header check;
    Parquet files have their footer columns checked against the schema.
    """
    if fmt == "csv":
        return results_table(scan_csv_shards(spark, paths, RESULT_FILE))
    for path in paths:
        check_parquet_columns(spark, path, RESULT_FILE)
    return results_table(spark.read.schema(RESULT_FILE).parquet(*paths))


def ingest_results(tables: SourceTables) -> DataFrame:
    """The results source as the published pipeline stacks it (age dropped)."""
    if tables.fmt == "parquet":
        path = tables.path("results")
        for one in (path if isinstance(path, list) else [path]):
            check_parquet_columns(tables.spark, one, RESULT_FILE)
    return results_table(tables.results)


# Lookups -------------------------------------------------------------------

def games_table(games: DataFrame, cities: DataFrame) -> DataFrame:
    """(year, season, city, country) per Games; a Games without a city row drops out."""
    return games.join(cities.select("city_id", "city", "country"), "city_id").select("year", "season", "city", "country")


def noc_table(noc_regions: DataFrame, substring: bool = False) -> DataFrame:
    """Every committee-region row with its code recoded; codes are not made unique."""
    return noc_regions.withColumn("noc", recode("noc", substring))


# Entries -------------------------------------------------------------------

def star_join(results: DataFrame, athletes: DataFrame, games: DataFrame, cities: DataFrame,
              sports: DataFrame, teams: DataFrame, competitions: DataFrame,
              by_year: bool = False) -> DataFrame:
    """Inner join of results to all six lookups, keeping every column reports may need.

    Orphan results drop out; a lookup key listed twice multiplies its rows.
    Output columns: the result ids, medal, age, recorded_at, year, season,
    city, sport, raw team code, event, name, gender, height, weight. Each lookup
    is joined straight from its files, whose size tells Spark whether to
    broadcast it. With ``by_year`` the rows are clustered by year for a write,
    also while they are short.
    """
    joined = (results
              .join(teams.select("team_id", F.col("noc").alias("team_noc")), "team_id")
              .join(athletes.select(F.col("id").alias("athlete_id"), "name", "gender",
                                    "height", "weight"), "athlete_id")
              .join(games.select("game_id", "year", "season", "city_id"), "game_id"))
    if by_year:
        joined = sinks.clustered_for(joined, ["year"])
    return (joined
            .join(cities.select("city_id", "city"), "city_id").drop("city_id")
            .join(sports.select("sport_id", "sport"), "sport_id")
            .join(competitions.select("event_id", "event"), "event_id"))


def entries_table(results: DataFrame, athletes: DataFrame, games: DataFrame,
                  cities: DataFrame, sports: DataFrame, teams: DataFrame,
                  competitions: DataFrame, substring: bool = False,
                  keep_season: bool = False, by_year: bool = False) -> DataFrame:
    """The published entries: star join, ten columns, committee code recoded."""
    joined = star_join(results, athletes, games, cities, sports, teams, competitions, by_year)
    cols = [F.col(c) for c in ENTRY_COLUMNS if c != "noc"]
    cols.insert(3, recode("team_noc", substring).alias("noc"))
    if keep_season:
        cols.append(F.col("season"))
    return joined.select(*cols)


def late_editions(late: DataFrame, strict: bool = False, recode_codes: bool = False) -> DataFrame:
    """Flat late-edition rows with height and weight read as numbers.

    Height is truncated toward zero; text that is not a number gives NULL
    (or fails the job when ``strict``). Codes are kept as delivered unless
    ``recode_codes``.
    """
    return late.select(
        "name", "medal", "city",
        recode("noc").alias("noc") if recode_codes else F.col("noc"),
        "year", "sport", "event", "gender",
        parse_height("height", strict).alias("height"),
        parse_weight("weight", strict).alias("weight"),
    )


def append_editions(entries: DataFrame, *late: DataFrame) -> DataFrame:
    """Published entries plus already-cast late editions, repeats kept."""
    return union_positional(entries.select(*ENTRY_COLUMNS),
                            *[df.select(*ENTRY_COLUMNS) for df in late])


#: Most game ids turned into a literal filter on the results scan.
MAX_PUSHED_GAMES = 1000


def default_edition_year(games: DataFrame, cities: DataFrame, n: int) -> DataFrame:
    """One-row (year) of the n-th Summer edition by year then 'year city' label."""
    labelled = (games.join(cities.select("city_id", "city"), "city_id")
                .where(F.col("season") == F.lit("Summer"))
                .select("year", F.concat(F.col("year").cast("string"), F.lit(" "), F.col("city"))
                        .alias("label")))
    return (labelled.orderBy(F.col("year").asc_nulls_first(), F.col("label").asc_nulls_first())
            .offset(n - 1).limit(1).select("year"))


def year_and_games(games: DataFrame, cities: DataFrame, year: int | None, n: int = 10,
                   limit: int = MAX_PUSHED_GAMES) -> tuple[int | None, list[int] | None]:
    """The report year (given, or the n-th Summer edition's) and its game ids, in one job.

    Returns (None, None) when there is no n-th edition; the id list is None
    when the year has more than ``limit`` Games (then nothing is pushed down).
    """
    chosen = (default_edition_year(games, cities, n) if year is None
              else games.sparkSession.range(1).select(F.lit(int(year)).alias("year")))
    rows = (games.join(chosen, "year", "right").select("year", "game_id").distinct()
            .limit(limit + 2).collect())
    if not rows:
        return None, None
    ids = sorted(r["game_id"] for r in rows if r["game_id"] is not None)
    return rows[0]["year"], (None if len(ids) > limit else ids)


def games_of_year(games: DataFrame, year: int, limit: int = MAX_PUSHED_GAMES) -> list[int] | None:
    """The game ids of a year's Games (all seasons), or None when more than ``limit``.

    One small job over the Games lookup, reading at most ``limit + 1`` ids.
    """
    rows = (games.where(F.col("year") == F.lit(int(year))).select("game_id").distinct()
            .limit(limit + 1).collect())
    return None if len(rows) > limit else sorted(r["game_id"] for r in rows)


@dataclass
class Entries:
    """Builders of the entries tables from one source folder.

    With ``year`` set, only that year's entries are built: the year's game ids
    become a literal ``IN`` filter on the results scan, which Parquet uses to
    skip row groups of other Games (results arrive per Games, so their row
    groups cover few game ids), and the late editions are filtered on year.
    Rows of other years would be dropped by the Games join anyway, so the
    result is the same, only cheaper. When the sources name an already
    published entries table, that table is read instead of the star join, and
    a year filter prunes its year partitions.
    """

    tables: SourceTables
    year: int | None = None
    game_ids: list[int] | None = None

    def _results(self) -> DataFrame:
        results = self.tables.results
        if self.year is None:
            return results
        ids = self.game_ids
        if ids is None:
            ids = games_of_year(self.tables.games, self.year)
        return results if ids is None else results.where(F.col("game_id").isin(ids))

    def published(self, keep_season: bool = False) -> DataFrame:
        t = self.tables
        if t.published_entries and not keep_season:
            stored = read_published_entries(t.spark, t.published_entries)
            if self.year is not None:
                stored = stored.where(F.col("year") == F.lit(int(self.year)))
            return stored
        return self.of(self._results(), keep_season)

    def of(self, results: DataFrame, keep_season: bool = False, by_year: bool = False) -> DataFrame:
        """The published entries of some results, clustered by year for a write if asked.

        All athletes are never broadcast: their files are small for what they need
        in memory. One year has few results, so there Spark decides.
        """
        t = self.tables
        athletes = t.athletes.hint("merge") if self.year is None else t.athletes
        return entries_table(results, athletes, t.games, t.cities, t.sports, t.teams,
                             t.competitions, keep_season=keep_season, by_year=by_year)

    def late(self, strict: bool = False, recode_codes: bool = False) -> DataFrame:
        late = self.tables.late_entries
        if self.year is not None:
            late = late.where(F.col("year") == F.lit(int(self.year)))
        return late_editions(late, strict, recode_codes)

    def for_reports(self, recode_late: bool = False, strict: bool = False) -> DataFrame:
        """The entries the reports read: published rows plus the late editions."""
        return append_editions(self.published(), self.late(strict, recode_late))


def report_entries(tables: SourceTables, recode_late: bool = False,
                   year: int | None = None) -> DataFrame:
    """Shorthand for ``Entries(tables, year).for_reports()``."""
    return Entries(tables, year).for_reports(recode_late=recode_late)


# Publishing ----------------------------------------------------------------

@dataclass(frozen=True)
class PublishedPaths:
    """Where the ingestion job writes its three tables."""

    root: str

    @property
    def games(self) -> str:
        return f"{self.root}/games"

    @property
    def nocs(self) -> str:
        return f"{self.root}/nocs"

    @property
    def entries(self) -> str:
        return f"{self.root}/entries"


def publish_tables(tables: SourceTables, out_root: str,
                   partition_entries_by_year: bool = False) -> DataFrame:
    """Publish games, nocs and entries, each replacing its previous contents.

    Returns (table, rows) with the row count of each table as written. Readers
    keep the previous contents of a table until its new ones are complete, and a
    rerun after a stop, at any point, leaves exactly the same three tables.
    """
    spark = tables.spark
    paths = PublishedPaths(out_root)
    partition = ["year"] if partition_entries_by_year else None
    counts = [
        ("games", sinks.publish_counted(games_table(tables.games, tables.cities), paths.games)),
        ("nocs", sinks.publish_counted(noc_table(tables.noc_regions), paths.nocs)),
        ("entries", sinks.publish_counted(Entries(tables).of(tables.results, by_year=partition_entries_by_year),
                                          paths.entries, partition, clustered=True)),
    ]
    return spark.createDataFrame(counts, "table string, rows bigint")


def read_published_entries(spark: SparkSession, path: str) -> DataFrame:
    """Published entries in the canonical column order (a year partition column moves last)."""
    return sinks.read_table(spark, path).select(*ENTRY_COLUMNS)


def replace_editions(spark: SparkSession, store: str, batch: DataFrame) -> DataFrame:
    """Replace, in an entries table stored by year, the years present in ``batch``.

    Other years keep their rows. The write overwrites only the batch's year
    partitions, so running it again with the same batch changes nothing.
    Returns the stored table after the refresh.
    """
    sinks.replace_partitions(batch.select(*ENTRY_COLUMNS), store, ["year"])
    return read_published_entries(spark, store)


def refresh_entries(tables: SourceTables, store: str, since: datetime) -> DataFrame:
    """Bring an entries table stored by year up to date with results recorded at or after ``since``.

    The years that got new entries are built anew from all their results and
    replace the stored ones, so a rerun, also after a stop part way, adds nothing
    twice; other years stay untouched. Returns (year, rows_before, rows_added).
    """
    spark, new = tables.spark, F.col("recorded_at") >= F.lit(since)
    added = dict(map(tuple, Entries(tables).of(tables.results.where(new)).groupBy("year").count().collect()))
    games = tables.games.where(F.col("year").isin(list(added))).select("game_id").distinct().collect()
    concerned = tables.results.where(F.col("game_id").isin([row["game_id"] for row in games]))
    if added:
        sinks.replace_partitions(Entries(tables).of(concerned, by_year=True), store, ["year"], clustered=True)
    stored = read_published_entries(spark, store).where(F.col("year").isin(list(added)))
    rows = [(year, total - added[year], added[year]) for year, total in stored.groupBy("year").count().collect()]
    return spark.createDataFrame(rows, "year int, rows_before bigint, rows_added bigint")


def store_entries_by_year(entries: DataFrame, store: str, clustered: bool = False) -> None:
    """(Re)write the whole entries table partitioned by year; ``clustered`` entries are clustered by it already."""
    sinks.write_parquet_overwrite(entries.select(*ENTRY_COLUMNS), store, ["year"], clustered)


def write_bucketed_entries(spark: SparkSession, entries: DataFrame, location: str,
                           by_noc: str = "entries_bucketed_by_noc",
                           by_year: str = "entries_bucketed_by_year",
                           buckets: int = 10) -> DataFrame:
    """Save the entries twice as catalog tables bucketed by noc and by year.

    Returns the noc-bucketed table read back through the catalog. The entries
    are built once for each write: that moves only short ids, which is less than
    staging the long rows in between.
    """
    sinks.save_bucketed_table(entries, by_noc, "noc", buckets, f"{location}/{by_noc}")
    sinks.save_bucketed_table(entries, by_year, "year", buckets, f"{location}/{by_year}")
    return spark.table(by_noc).select(*ENTRY_COLUMNS)


# The reports in plain SQL (see podium.plans.sql_context) -------------------

INGEST_RESULTS_SQL = """
SELECT athlete_id, game_id, sport_id, team_id, event_id, medal FROM results
"""

PUBLISH_GAMES_SQL = """
SELECT year, season, city, country FROM games_pub
"""

PUBLISH_NOCS_SQL = """
SELECT noc, region, notes FROM nocs_pub
"""

PUBLISHED_ENTRIES_SQL = """
SELECT name, medal, city, noc, year, sport, event, gender, height, weight FROM published
"""

PUBLISH_TABLES_SQL = """
SELECT 'games' AS "table", (SELECT count(*) FROM games_pub) AS rows
UNION ALL SELECT 'nocs', (SELECT count(*) FROM nocs_pub)
UNION ALL SELECT 'entries', (SELECT count(*) FROM published)
"""

REPORT_ENTRIES_SQL = """
SELECT * FROM e
"""

REPORT_ENTRIES_RECODED_SQL = """
SELECT name, medal, city, noc, year, sport, event, gender, height, weight FROM published
UNION ALL
SELECT name, medal, city, coalesce((SELECT new FROM code_map WHERE old = late.noc), late.noc),
       year, sport, event, gender, height, weight
FROM late
"""
