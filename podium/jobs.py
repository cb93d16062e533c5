"""Ready-to-run jobs: each takes ``(spark, source_dir)`` and returns a DataFrame.

``source_dir`` is a folder holding the raw sources as ``<name>.parquet``
(results, athletes, games, cities, sports, competitions, teams, noc_regions,
late_entries), or a :class:`~podium.sources.tables.SourceTables` describing a
delivery laid out otherwise. Parameters default to the tenth Summer edition in
chronological order, any medal, and the committee ``GBR``.

Jobs that write (publishing, quarantine, bucketed copies, streaming, the
report bundle) write under ``out_dir``; by default a folder named after the
job inside the shared checkpoint folder (see
:func:`podium.session.work_dir`). They return what they wrote, read back.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.functions.expressions import check_medal
from podium.operators.relational import union_positional
from podium.plans import (
    bundle,
    careers,
    explore,
    history,
    ingest,
    lookups,
    matching,
    medals,
    models,
    name_sketches,
    participation,
    programme,
    quality,
    ratings,
    raw_tables,
    timetable,
    trends,
)
from podium.session import work_dir
from podium.sources import sinks
from podium.sources.tables import SourceTables
from podium.streaming import aggregates as streaming_aggregates
from podium.streaming import ingest as streaming_ingest
from podium.streaming import podiums as streaming_podiums

#: A folder of source tables, or a delivery described as :class:`SourceTables`.
Source = str | SourceTables

DEFAULT_NOC = "GBR"
DEFAULT_MEDAL = "Any"
DEFAULT_EDITION_INDEX = 10
#: Dates on which to look back at the medal tables.
DEFAULT_DATES = [date(year, 1, 1) for year in range(2001, 2026)]
#: Results recorded from here on are new to the published entries.
DEFAULT_SINCE = datetime(2008, 1, 1, tzinfo=timezone.utc)


def _tables(spark: SparkSession, source_dir: Source) -> SourceTables:
    """The sources of a folder, or a delivery already described as :class:`SourceTables`."""
    if isinstance(source_dir, SourceTables):
        return source_dir
    return SourceTables(spark, source_dir)


def _raw_tables(spark: SparkSession, source_dir: Source) -> SourceTables:
    """The source tables for jobs that publish: never an earlier publication."""
    t = _tables(spark, source_dir)
    return t.with_frames({})


def _source_key(source_dir: Source) -> str:
    return source_dir.root if isinstance(source_dir, SourceTables) else source_dir


def _entries(spark: SparkSession, source_dir: Source, recode_late: bool = False,
             year: int | None = None) -> DataFrame:
    return ingest.report_entries(_tables(spark, source_dir), recode_late=recode_late, year=year)


def _year_entries(spark: SparkSession, source_dir: Source, year: int | None) -> tuple[int, DataFrame]:
    """The report year (given or default) and the entries built for that year only.

    One small job over the Games lookup finds both the year and its game ids.
    """
    t = _tables(spark, source_dir)
    if t.published_entries:
        y = _resolve_year(spark, t, year)
        return y, ingest.Entries(t, y).for_reports()
    y, ids = ingest.year_and_games(t.games, t.cities, year, DEFAULT_EDITION_INDEX)
    if y is None:
        raise ValueError("no default edition: fewer Summer Games than the default index")
    return y, ingest.Entries(t, y, ids).for_reports()


def _seasoned(spark: SparkSession, source_dir: Source, recode_late: bool = False) -> DataFrame:
    """Published entries with the Games' season, plus late editions as Summer Games."""
    e = ingest.Entries(_tables(spark, source_dir))
    return e.published(keep_season=True).unionByName(
        e.late(recode_codes=recode_late).withColumn("season", F.lit(lookups.SUMMER)))


def _games(spark: SparkSession, source_dir: Source) -> DataFrame:
    t = _tables(spark, source_dir)
    if t.published_games:
        return sinks.read_table(spark, t.published_games)
    return ingest.games_table(t.games, t.cities)


def _nocs(spark: SparkSession, source_dir: Source) -> DataFrame:
    t = _tables(spark, source_dir)
    return sinks.read_table(spark, t.published_nocs) if t.published_nocs else ingest.noc_table(t.noc_regions)


def _resolve_year(spark: SparkSession, source_dir: Source, year: int | None) -> int:
    """The given year, or the default edition's year (tenth Summer Games)."""
    if year is not None:
        return int(year)
    found = lookups.default_year(_games(spark, source_dir), DEFAULT_EDITION_INDEX)
    if found is None:
        raise ValueError("no default edition: fewer Summer Games than the default index")
    return int(found)


def _out(spark: SparkSession, name: str, out_dir: str | None,
         source_dir: Source = "") -> str:
    """``out_dir``, or a folder for this job and source folder in the work directory.

    Keying the default by source folder keeps the checkpoints of streaming jobs
    over different deliveries apart.
    """
    if out_dir:
        return out_dir
    source_key = hashlib.sha1(_source_key(source_dir).rstrip("/").encode()).hexdigest()[:12]
    return work_dir(spark, "podium", name, source_key)


def _scratch(spark: SparkSession, name: str) -> str:
    """A folder of this run alone, so that results of earlier runs stay readable."""
    return work_dir(spark, "podium", name, uuid.uuid4().hex)


# Ingestion and publishing --------------------------------------------------

def ingest_results(spark: SparkSession, source_dir: Source) -> DataFrame:
    """Stacked results without age; fails on a source whose columns differ from the schema."""
    t = _tables(spark, source_dir)
    t = SourceTables(spark, t.root, t.fmt, True, t.paths, t.schema_overrides,
                     t.published_entries)
    return ingest.ingest_results(t)


def publish_games(spark: SparkSession, source_dir: Source, out_dir: str | None = None) -> DataFrame:
    """Write the Games table (replacing it) and return it."""
    path = _out(spark, "games", out_dir, source_dir)
    return sinks.publish(_games(spark, _raw_tables(spark, source_dir)), path)


def publish_nocs(spark: SparkSession, source_dir: Source, out_dir: str | None = None) -> DataFrame:
    """Write the committee table with recoded codes (replacing it) and return it."""
    path = _out(spark, "nocs", out_dir, source_dir)
    return sinks.publish(_nocs(spark, _raw_tables(spark, source_dir)), path)


def publish_entries(spark: SparkSession, source_dir: Source, out_dir: str | None = None) -> DataFrame:
    """Write the wide entries table (replacing it) and return it."""
    path = _out(spark, "entries", out_dir, source_dir)
    return sinks.publish(ingest.Entries(_raw_tables(spark, source_dir)).published(), path)


def publish_tables(spark: SparkSession, source_dir: Source, out_dir: str | None = None,
                   partition_entries_by_year: bool = True) -> DataFrame:
    """The ingestion job: publish games, nocs and entries; (table, rows) per table.

    Entries are stored partitioned by year, so reports of one year read one
    partition of the published table.
    """
    return ingest.publish_tables(_raw_tables(spark, source_dir),
                                 _out(spark, "published", out_dir, source_dir),
                                 partition_entries_by_year)


def append_late_editions(spark: SparkSession, source_dir: Source,
                         strict: bool = False) -> DataFrame:
    """Entries for the reports: published entries plus the cast late editions.

    With ``strict``, a late height or weight that is not a number fails the job
    instead of becoming NULL.
    """
    return ingest.Entries(_tables(spark, source_dir)).for_reports(strict=strict)


def append_late_editions_recoded(spark: SparkSession, source_dir: Source,
                                 strict: bool = False) -> DataFrame:
    """As append_late_editions, with the late editions' codes recoded too."""
    return ingest.Entries(_tables(spark, source_dir)).for_reports(recode_late=True, strict=strict)


def replace_editions(spark: SparkSession, source_dir: Source, out_dir: str | None = None) -> DataFrame:
    """Replace the years of the late batch in the store of published entries.

    The store is built from the raw tables only where there is no complete one, so
    years that earlier batches replaced keep their rows.
    """
    t = _raw_tables(spark, source_dir)
    e = ingest.Entries(t)
    store = _entries_store(spark, _out(spark, "entries_by_year", out_dir, source_dir),
                           lambda: e.of(t.results, by_year=True))
    return ingest.replace_editions(spark, store, e.late())


def _entries_store(spark: SparkSession, root: str, first: Callable[[], DataFrame]) -> str:
    """The folder of a store of entries by year, filled with ``first`` where that was not done to the end.

    The entries that ``first`` builds are clustered by year.
    The table ``complete`` is written beside the store once all years are there.
    """
    if not sinks.is_written(spark, f"{root}/complete"):
        ingest.store_entries_by_year(first(), f"{root}/entries", clustered=True)
        sinks.publish(spark.range(1), f"{root}/complete")
    return f"{root}/entries"


def refresh_published_entries(spark: SparkSession, source_dir: Source, since: datetime = DEFAULT_SINCE,
                              out_dir: str | None = None) -> DataFrame:
    """Add the results recorded since the last publication to the entries stored by year.

    The earlier publication is made first where there is no complete one.
    """
    t = _raw_tables(spark, source_dir)
    earlier = t.results.where(~F.coalesce(F.col("recorded_at") >= F.lit(since), F.lit(False)))
    store = _entries_store(spark, _out(spark, "refreshed_entries", out_dir, source_dir),
                           lambda: ingest.Entries(t).of(earlier, by_year=True))
    return ingest.refresh_entries(t, store, since)


def write_bucketed_entries(spark: SparkSession, source_dir: Source,
                           out_dir: str | None = None) -> DataFrame:
    """Save entries bucketed by noc and by year; return the noc-bucketed table."""
    published = ingest.Entries(_raw_tables(spark, source_dir)).published()
    return ingest.write_bucketed_entries(spark, published, _out(spark, "bucketed", out_dir, source_dir))


def quarantine_late_rows(spark: SparkSession, source_dir: Source,
                         out_dir: str | None = None) -> DataFrame:
    """Write late rows that fail validation to a quarantine table and return them."""
    path = _out(spark, "quarantine_late_rows", out_dir, source_dir)
    return sinks.publish(quality.quarantine_late_rows(_tables(spark, source_dir).late_entries), path)


def orphan_results(spark: SparkSession, source_dir: Source, out_dir: str | None = None) -> DataFrame:
    """Write the results the star join drops, with the failed lookups, and return them."""
    t = _tables(spark, source_dir)
    path = _out(spark, "orphan_results", out_dir, source_dir)
    return sinks.publish(quality.orphan_results(
        t.results, t.athletes, t.games, t.cities, t.sports, t.teams, t.competitions), path)


def clean_raw_tables(spark: SparkSession, source_dir: Source, out_dir: str | None = None) -> DataFrame:
    """Write the raw results and their lookups cleaned of repeats and variants; return the results."""
    return raw_tables.clean_raw_tables(_raw_tables(spark, source_dir),
                                       _out(spark, "cleaned", out_dir, source_dir))


def late_editions_to_raw(spark: SparkSession, source_dir: Source, out_dir: str | None = None) -> DataFrame:
    """Write the late editions as raw tables and return the entries published from them."""
    return raw_tables.late_editions_to_raw(_raw_tables(spark, source_dir),
                                           _out(spark, "late_raw", out_dir, source_dir))


def validate_results(spark: SparkSession, source_dir: Source) -> DataFrame:
    """Control totals of the raw results: the nine checks."""
    t = _tables(spark, source_dir)
    return quality.validate_results(t.results, t.athletes, t.games, t.cities, t.sports,
                                    t.teams, t.competitions)


def duplicate_results(spark: SparkSession, source_dir: Source) -> DataFrame:
    """Result rows delivered more than once, with their copies."""
    return quality.duplicate_results(_tables(spark, source_dir).results)


def repeated_athletes(spark: SparkSession, source_dir: Source) -> DataFrame:
    """Athletes listed more than once, and the rows they add to the published entries."""
    t = _tables(spark, source_dir)
    return quality.repeated_athletes(t.results, t.athletes, t.games, t.cities, t.sports, t.teams, t.competitions)


def medal_table_by_region(spark: SparkSession, source_dir: Source) -> DataFrame:
    """Medal tables of all years by region, each committee in one region."""
    return medals.medal_table_by_region(append_late_editions_recoded(spark, source_dir), _nocs(spark, source_dir))


def medal_subtotals(spark: SparkSession, source_dir: Source) -> DataFrame:
    """Medals by season, region and sport, with every subtotal up to the grand total."""
    return medals.medal_subtotals(_seasoned(spark, source_dir, recode_late=True), _nocs(spark, source_dir))


def medal_table_as_of(spark: SparkSession, source_dir: Source, dates: list[date] | None = None) -> DataFrame:
    """Every medal table as it was known on given dates."""
    t = _tables(spark, source_dir)
    joined = ingest.star_join(t.results, t.athletes, t.games, t.cities, t.sports, t.teams, t.competitions)
    changes = sinks.stage(history.medal_table_changes(joined), _scratch(spark, "medal_table_changes"))
    return history.medal_table_as_of(changes, DEFAULT_DATES if dates is None else dates)


# Lookups -------------------------------------------------------------------

def edition_choices(spark: SparkSession, source_dir: Source) -> DataFrame:
    """'year city' labels of the Summer editions."""
    return lookups.edition_choices(_games(spark, source_dir))


def default_edition(spark: SparkSession, source_dir: Source, n: int = DEFAULT_EDITION_INDEX) -> DataFrame:
    """The n-th Summer edition label."""
    return lookups.default_edition(_games(spark, source_dir), n)


def noc_choices(spark: SparkSession, source_dir: Source) -> DataFrame:
    """'code, region' labels of the committees."""
    return lookups.noc_choices(_nocs(spark, source_dir))


def parse_noc_choice(spark: SparkSession, source_dir: Source) -> DataFrame:
    """Committee labels split back into code and region."""
    return lookups.parse_noc_choice(_nocs(spark, source_dir))


def host_city(spark: SparkSession, source_dir: Source, year: int | None = None) -> DataFrame:
    """Host city of the year's Summer Games."""
    return lookups.host_city(_games(spark, source_dir), _resolve_year(spark, source_dir, year))


def medal_word(spark: SparkSession, source_dir: Source) -> DataFrame:
    """Caption word and podium rank of each medal value in the entries."""
    return lookups.medal_words(_entries(spark, source_dir))


# Medal reports -------------------------------------------------------------

def medalists(spark: SparkSession, source_dir: Source, year: int | None = None,
              medal: str = DEFAULT_MEDAL) -> DataFrame:
    """Medal-winning entries of a year."""
    y, entries = _year_entries(spark, source_dir, year)
    return medals.medalists(entries, y, medal)


def medalists_by_noc(spark: SparkSession, source_dir: Source, year: int | None = None,
                     medal: str = DEFAULT_MEDAL) -> DataFrame:
    """Medal rows per committee for a year."""
    y, entries = _year_entries(spark, source_dir, year)
    return medals.medalists_by_noc(entries, y, medal)


def medal_events_by_noc(spark: SparkSession, source_dir: Source, year: int | None = None,
                        medal: str = DEFAULT_MEDAL) -> DataFrame:
    """Distinct medal events per committee for a year."""
    y, entries = _year_entries(spark, source_dir, year)
    return medals.medal_events_by_noc(entries, y, medal)


def medal_event_total(spark: SparkSession, source_dir: Source, year: int | None = None,
                      medal: str = DEFAULT_MEDAL) -> DataFrame:
    """Events that awarded a passing medal in a year."""
    y, entries = _year_entries(spark, source_dir, year)
    return medals.medal_event_total(entries, y, medal)


def medal_table(spark: SparkSession, source_dir: Source, year: int | None = None,
                medal: str = DEFAULT_MEDAL) -> DataFrame:
    """The medal table of a year, a team counting once per event and colour."""
    y, entries = _year_entries(spark, source_dir, year)
    return medals.medal_table(entries, y, medal)


def event_podiums(spark: SparkSession, source_dir: Source, year: int | None = None) -> DataFrame:
    """Winners per event, committee and colour for a year."""
    y, entries = _year_entries(spark, source_dir, year)
    return medals.event_podiums(entries, y)


def event_winners(spark: SparkSession, source_dir: Source, year: int | None = None,
                  medal: str = "G") -> DataFrame:
    """Winners of one colour per sport, event and committee for a year."""
    y, entries = _year_entries(spark, source_dir, year)
    return medals.event_winners(entries, y, medal)


def medal_progression(spark: SparkSession, source_dir: Source, noc: str = DEFAULT_NOC,
                      medal: str = DEFAULT_MEDAL) -> DataFrame:
    """One committee's medal events per edition."""
    return medals.medal_progression(_entries(spark, source_dir), noc, medal)


def medal_progression_all_nocs(spark: SparkSession, source_dir: Source,
                               medal: str = DEFAULT_MEDAL) -> DataFrame:
    """Medal progression of every committee."""
    return medals.medal_progression_all_nocs(_entries(spark, source_dir), medal)


def medal_table_all_editions(spark: SparkSession, source_dir: Source,
                             medal: str = DEFAULT_MEDAL) -> DataFrame:
    """Medal tables of every year."""
    return medals.medal_table_all_editions(_entries(spark, source_dir), medal)


def cumulative_medals_by_noc(spark: SparkSession, source_dir: Source,
                             medal: str = DEFAULT_MEDAL) -> DataFrame:
    """Running medal totals of every committee."""
    return medals.cumulative_medals_by_noc(_entries(spark, source_dir), medal)


def medal_rank_by_edition(spark: SparkSession, source_dir: Source,
                          medal: str = DEFAULT_MEDAL) -> DataFrame:
    """Committee ranks within each year's medal table."""
    return medals.medal_rank_by_edition(_entries(spark, source_dir), medal)


def top_nocs_per_edition(spark: SparkSession, source_dir: Source, medal: str = DEFAULT_MEDAL,
                         k: int = 10) -> DataFrame:
    """Top-k committees of each year's medal table, ties kept."""
    return medals.top_nocs_per_edition(_entries(spark, source_dir), medal, k)


def medal_share_by_noc(spark: SparkSession, source_dir: Source,
                       medal: str = DEFAULT_MEDAL) -> DataFrame:
    """Each committee's share of the year's medals."""
    return medals.medal_share_by_noc(_entries(spark, source_dir), medal)


def medals_by_sport_noc(spark: SparkSession, source_dir: Source) -> DataFrame:
    """All-time medal table per sport and committee."""
    return medals.medals_by_sport_noc(_entries(spark, source_dir))


def podium_anomalies(spark: SparkSession, source_dir: Source) -> DataFrame:
    """Events whose podium has too many committees for a colour."""
    return medals.podium_anomalies(_entries(spark, source_dir))


# Participation -------------------------------------------------------------

def entries_by_noc(spark: SparkSession, source_dir: Source, year: int | None = None) -> DataFrame:
    """Entries per committee for a year."""
    y, entries = _year_entries(spark, source_dir, year)
    return participation.entries_by_noc(entries, y)


def edition_totals(spark: SparkSession, source_dir: Source, year: int | None = None) -> DataFrame:
    """Events, entries and committees of a year."""
    y, entries = _year_entries(spark, source_dir, year)
    return participation.edition_totals(entries, y)


def entries_per_edition(spark: SparkSession, source_dir: Source) -> DataFrame:
    """Named entries per edition."""
    return participation.entries_per_edition(_entries(spark, source_dir))


def nocs_per_edition(spark: SparkSession, source_dir: Source) -> DataFrame:
    """Distinct committees per edition."""
    return participation.nocs_per_edition(_entries(spark, source_dir))


def sports_per_edition(spark: SparkSession, source_dir: Source) -> DataFrame:
    """Distinct sports per edition."""
    return participation.sports_per_edition(_entries(spark, source_dir))


def event_entries_per_edition(spark: SparkSession, source_dir: Source) -> DataFrame:
    """Entries with a known event per edition."""
    return participation.event_entries_per_edition(_entries(spark, source_dir))


def chart_series_max(spark: SparkSession, source_dir: Source) -> DataFrame:
    """Per-edition bar-chart series."""
    return participation.chart_series_max(_entries(spark, source_dir))


def gender_breakdown(spark: SparkSession, source_dir: Source) -> DataFrame:
    """Male and female entries per edition with shares."""
    return participation.gender_breakdown(_entries(spark, source_dir))


def team_gender_split(spark: SparkSession, source_dir: Source, noc: str = DEFAULT_NOC,
                      year: int | None = None) -> DataFrame:
    """Gender make-up of one committee's team in a year."""
    y, entries = _year_entries(spark, source_dir, year)
    return participation.team_gender_split(entries, noc, y)


def team_gender_split_all(spark: SparkSession, source_dir: Source) -> DataFrame:
    """Gender make-up of every team in every year."""
    return participation.team_gender_split_all(_entries(spark, source_dir))


def gender_by_sport(spark: SparkSession, source_dir: Source) -> DataFrame:
    """Gender balance per sport and year."""
    return participation.gender_by_sport(_entries(spark, source_dir))


def edition_summary(spark: SparkSession, source_dir: Source) -> DataFrame:
    """One overview row per edition."""
    return participation.edition_summary(_entries(spark, source_dir))


def noc_summary(spark: SparkSession, source_dir: Source) -> DataFrame:
    """One profile row per committee code."""
    return participation.noc_summary(_entries(spark, source_dir))


def team_sizes(spark: SparkSession, source_dir: Source) -> DataFrame:
    """Squad sizes per event and year."""
    return participation.team_sizes(_entries(spark, source_dir))


def body_stats_by_sport(spark: SparkSession, source_dir: Source) -> DataFrame:
    """Height and weight of entrants per sport and gender."""
    return participation.body_stats_by_sport(_entries(spark, source_dir))


def entries_by_season(spark: SparkSession, source_dir: Source) -> DataFrame:
    """Entries and committees per season and year."""
    return participation.entries_by_season(_seasoned(spark, source_dir))


# Programme -----------------------------------------------------------------

def edition_sports(spark: SparkSession, source_dir: Source, year: int | None = None) -> DataFrame:
    """Sports of a year per host edition."""
    y, entries = _year_entries(spark, source_dir, year)
    return programme.edition_sports(entries, y)


def sport_names(spark: SparkSession, source_dir: Source, year: int | None = None) -> DataFrame:
    """Distinct sports of a year."""
    y, entries = _year_entries(spark, source_dir, year)
    return programme.sport_names(entries, y)


def event_catalog(spark: SparkSession, source_dir: Source) -> DataFrame:
    """Every event ever held."""
    return programme.event_catalog(_entries(spark, source_dir))


def edition_events(spark: SparkSession, source_dir: Source, year: int | None = None) -> DataFrame:
    """Events of a year per host edition and sport."""
    y, entries = _year_entries(spark, source_dir, year)
    return programme.edition_events(entries, y)


def edition_programme(spark: SparkSession, source_dir: Source, year: int | None = None) -> DataFrame:
    """The programme of a year as (sport, event, year) rows."""
    y, entries = _year_entries(spark, source_dir, year)
    return programme.edition_programme(entries, y)


def programme_by_sport(spark: SparkSession, source_dir: Source, year: int | None = None) -> DataFrame:
    """Printable programme of a year by sport."""
    y, entries = _year_entries(spark, source_dir, year)
    return programme.programme_by_sport(entries, y)


def events_per_year(spark: SparkSession, source_dir: Source) -> DataFrame:
    """Distinct events per year."""
    return programme.events_per_year(_entries(spark, source_dir))


def sport_debuts(spark: SparkSession, source_dir: Source) -> DataFrame:
    """First and last appearance of each sport."""
    return programme.sport_debuts(_entries(spark, source_dir))


def event_programme_changes(spark: SparkSession, source_dir: Source) -> DataFrame:
    """Events added or dropped between consecutive Games of a season."""
    return programme.event_programme_changes(_seasoned(spark, source_dir))


# Quality and codes ---------------------------------------------------------

def unmapped_codes(spark: SparkSession, source_dir: Source) -> DataFrame:
    """Codes in the entries missing from the committee table."""
    return quality.unmapped_codes(_entries(spark, source_dir), _nocs(spark, source_dir))


def code_mapping_audit(spark: SparkSession, source_dir: Source) -> DataFrame:
    """Raw codes per source and what the recode makes of them."""
    t = _tables(spark, source_dir)
    return quality.code_mapping_audit(t.teams, t.noc_regions, t.late_entries)


def noc_code_conflicts(spark: SparkSession, source_dir: Source) -> DataFrame:
    """Old and new codes of one country both present in the entries."""
    return quality.noc_code_conflicts(_entries(spark, source_dir))


def recode_codes_substring(spark: SparkSession, source_dir: Source) -> DataFrame:
    """Both recode modes on every code in the data."""
    t = _tables(spark, source_dir)
    return quality.recode_codes_substring(t.teams, t.noc_regions, t.late_entries)


def late_entries_athlete_match(spark: SparkSession, source_dir: Source) -> DataFrame:
    """Late-edition names linked to athlete records."""
    t = _tables(spark, source_dir)
    return quality.late_entries_athlete_match(t.late_entries, t.athletes)


def late_entries_fuzzy_match(spark: SparkSession, source_dir: Source) -> DataFrame:
    """Late-edition names linked to the nearest athlete records, up to two misspelt letters away."""
    t = _tables(spark, source_dir)
    named = sinks.stage(matching.named_athletes(t.athletes), _scratch(spark, "named_athletes"))
    return matching.late_entries_fuzzy_match(t.late_entries, named)


def late_recorded_results(spark: SparkSession, source_dir: Source) -> DataFrame:
    """Per Games, result rows recorded more than 30 days after the first."""
    t = _tables(spark, source_dir)
    return quality.late_recorded_results(t.results, t.games)


# Athletes ------------------------------------------------------------------

def athlete_careers(spark: SparkSession, source_dir: Source) -> DataFrame:
    """Career summary per athlete id."""
    t = _tables(spark, source_dir)
    return careers.athlete_careers(t.results, t.games)


def top_medal_athletes(spark: SparkSession, source_dir: Source, k: int = 10) -> DataFrame:
    """The k most decorated athletes, ties kept."""
    t = _tables(spark, source_dir)
    return careers.top_medal_athletes(t.results, t.games, t.athletes, k)


def athlete_medal_spans(spark: SparkSession, source_dir: Source) -> DataFrame:
    """Athletes with medals at two or more Games and the span of their medal years."""
    t = _tables(spark, source_dir)
    return careers.athlete_medal_spans(t.results, t.games)


def age_profile_by_sport(spark: SparkSession, source_dir: Source) -> DataFrame:
    """Competitor ages per sport from the raw results."""
    t = _tables(spark, source_dir)
    return careers.age_profile_by_sport(t.results, t.sports)


def teammate_components(spark: SparkSession, source_dir: Source) -> DataFrame:
    """Networks of athletes linked by shared team entries."""
    return careers.teammate_components(_tables(spark, source_dir).results)


# Exploration ---------------------------------------------------------------

def approx_distinct_names_per_edition(spark: SparkSession, source_dir: Source) -> DataFrame:
    """Estimated distinct names per edition."""
    return explore.approx_distinct_names_per_edition(_entries(spark, source_dir))


def approx_height_percentiles_by_sport(spark: SparkSession, source_dir: Source) -> DataFrame:
    """Approximate height median and 90th percentile per sport."""
    return explore.approx_height_percentiles_by_sport(_entries(spark, source_dir))


def sample_entries_by_edition(spark: SparkSession, source_dir: Source,
                              fraction: float = 0.01) -> DataFrame:
    """A one-percent Bernoulli sample of the entries."""
    return explore.sample_entries_by_edition(_entries(spark, source_dir), fraction)


def approx_top_nocs(spark: SparkSession, source_dir: Source) -> DataFrame:
    """Committees holding at least 1% of all entries."""
    return explore.approx_top_nocs(_entries(spark, source_dir))


def edition_name_sketches(spark: SparkSession, source_dir: Source, out_dir: str | None = None) -> DataFrame:
    """Estimated distinct names for every span of Games years, from one stored sketch per year."""
    store = _out(spark, "name_sketches", out_dir, source_dir)
    name_sketches.add_new_years(_entries(spark, source_dir), store)
    return name_sketches.names_by_span(name_sketches.stored_sketches(spark, store))


# Streaming -----------------------------------------------------------------

def _results_landing(spark: SparkSession, source_dir: Source) -> str:
    """Result files of a source folder as a stream source.

    A glob rather than the dataset path, so that a single file, a folder of
    part files and newly landed ``results-<batch>.parquet`` files all match, but
    neighbours such as ``results_old.parquet`` do not.
    """
    if isinstance(source_dir, SourceTables):
        path = source_dir.path("results")
        if isinstance(path, list):
            raise ValueError("a stream reads one landing folder or glob, not a list of files")
        return path
    return f"{source_dir.rstrip('/')}/results{{,-*}}.parquet"


def stream_results_ingest(spark: SparkSession, source_dir: Source,
                          out_dir: str | None = None) -> DataFrame:
    """Append landed result rows to the results table exactly once; return the table."""
    root = _out(spark, "stream_results_ingest", out_dir, source_dir)
    return streaming_ingest.ingest_landed_results(
        spark, _results_landing(spark, source_dir), f"{root}/table", f"{root}/checkpoint")


def stream_medal_table(spark: SparkSession, source_dir: Source, out_dir: str | None = None) -> DataFrame:
    """Live medal table per year and committee over streamed results (any medal)."""
    root = _out(spark, "stream_medal_table", out_dir, source_dir)
    results = streaming_ingest.read_result_stream(spark, _results_landing(spark, source_dir))
    entries = streaming_aggregates.streamed_entries(_tables(spark, source_dir), results)
    query = streaming_aggregates.run_complete(
        streaming_aggregates.live_medal_table(entries), f"{root}/table", f"{root}/checkpoint")
    streaming_aggregates.stream_and_wait(query)
    return sinks.read_table(spark, f"{root}/table")


def stream_edition_counts(spark: SparkSession, source_dir: Source,
                          out_dir: str | None = None) -> DataFrame:
    """Live named-entry counts per edition over streamed results."""
    root = _out(spark, "stream_edition_counts", out_dir, source_dir)
    results = streaming_ingest.read_result_stream(spark, _results_landing(spark, source_dir))
    entries = streaming_aggregates.streamed_entries(_tables(spark, source_dir), results)
    query = streaming_aggregates.run_complete(
        streaming_aggregates.live_edition_counts(entries), f"{root}/table", f"{root}/checkpoint")
    streaming_aggregates.stream_and_wait(query)
    return sinks.read_table(spark, f"{root}/table")


def stream_daily_volume_watermarked(spark: SparkSession, source_dir: Source,
                                    out_dir: str | None = None) -> DataFrame:
    """Result rows per Games and recording day, rows later than 30 days dropped."""
    root = _out(spark, "stream_daily_volume", out_dir, source_dir)
    results = streaming_ingest.read_result_stream(spark, _results_landing(spark, source_dir))
    query = streaming_aggregates.run_change_log(
        streaming_aggregates.daily_volume(results), f"{root}/log", f"{root}/checkpoint")
    streaming_aggregates.stream_and_wait(query)
    return streaming_aggregates.latest_from_change_log(spark, f"{root}/log",
                                                       ["game_id", "day"], ["rows"])


def stream_podium_corrections(spark: SparkSession, source_dir: Source, out_dir: str | None = None) -> DataFrame:
    """Late results that put a further committee on a podium, kept up to date while results arrive."""
    root, t = _out(spark, "stream_podium_corrections", out_dir, source_dir), _tables(spark, source_dir)
    results = streaming_ingest.read_result_stream(spark, _results_landing(spark, source_dir))
    streaming_aggregates.stream_and_wait(streaming_podiums.run_podium_corrections(
        streaming_podiums.podium_places(results, t.games, t.teams), f"{root}/table", f"{root}/checkpoint"))
    return sinks.read_table(spark, f"{root}/table")


# Models and the reporting job ----------------------------------------------

def medal_likelihood_model(spark: SparkSession, source_dir: Source) -> DataFrame:
    """Train on published entries; medal probability of every late-edition entry."""
    e = ingest.Entries(_tables(spark, source_dir))
    staging = _out(spark, "medal_model_training", None, source_dir)
    return models.medal_likelihood_of_late_editions(e.published(), e.late(), staging=staging)


def gender_imputation_model(spark: SparkSession, source_dir: Source) -> DataFrame:
    """Imputed gender, with confidence, of every athlete whose gender is missing."""
    t = _tables(spark, source_dir)
    staging = _out(spark, "gender_model_features", None, source_dir)
    return models.impute_gender(t.athletes, t.results, t.competitions, staging=staging)


def report_bundle(spark: SparkSession, source_dir: Source, year: int | None = None,
                  medal: str = DEFAULT_MEDAL, noc: str = DEFAULT_NOC,
                  out_dir: str | None = None) -> DataFrame:
    """Write every report for one year, medal and committee; (report, rows) per report."""
    return bundle.report_bundle(spark, _entries(spark, source_dir), _out(spark, "reports", out_dir, source_dir),
                                _resolve_year(spark, source_dir, year), medal, noc)


# Developments over the Games -----------------------------------------------

def committee_ratings(spark: SparkSession, source_dir: Source) -> DataFrame:
    """Strength of every committee by whom it beat in shared events."""
    contests = ratings.contest_results(append_late_editions_recoded(spark, source_dir))
    return ratings.committee_ratings(sinks.stage(contests, _scratch(spark, "contest_results")))


def events_entered_together(spark: SparkSession, source_dir: Source, one_in: int = 10_000) -> DataFrame:
    """Sets of events that athletes often enter at the same Games."""
    t = _tables(spark, source_dir)
    programmes = timetable.athlete_programmes(t.results, t.games, t.competitions)
    staged = sinks.stage(programmes, _scratch(spark, "athlete_programmes"))
    return timetable.events_entered_together(staged, one_in)


def athlete_committee_changes(spark: SparkSession, source_dir: Source) -> DataFrame:
    """Athletes who competed for more than one committee, in order."""
    t = _tables(spark, source_dir)
    return trends.athlete_committee_changes(t.results, t.games, t.teams)


def athlete_turnover(spark: SparkSession, source_dir: Source) -> DataFrame:
    """Newcomers and returning athletes of each Games."""
    t = _tables(spark, source_dir)
    return trends.athlete_turnover(t.results, t.games)


def event_title_streaks(spark: SparkSession, source_dir: Source) -> DataFrame:
    """Each committee's longest run of gold medals in an event."""
    return trends.event_title_streaks(_entries(spark, source_dir, recode_late=True))


def host_nation_medals(spark: SparkSession, source_dir: Source) -> DataFrame:
    """Medals of the host committees at home and at other Games."""
    return trends.host_nation_medals(_seasoned(spark, source_dir, recode_late=True),
                                     _tables(spark, source_dir).hosts)


def medal_forecast(spark: SparkSession, source_dir: Source) -> DataFrame:
    """Each committee's medals at the next Summer Games, and a check against the latest."""
    counted = sinks.stage(trends.medals_by_games(_seasoned(spark, source_dir, recode_late=True)),
                          _scratch(spark, "medals_by_games"))
    return trends.medal_forecast(counted)


def dashboard_from_published(spark: SparkSession, source_dir: Source, edition: str | None = None,
                             medal: str = "G", committee: str = "GBR, UK",
                             out_dir: str | None = None) -> DataFrame:
    """(page, label, value): the dashboard's pages, from published tables and late editions alone.

    ``edition`` and ``committee`` are labels as the dashboard offers them. The
    raw tables are read only to publish games, nocs and entries beforehand.
    """
    check_medal(medal)
    raw = _raw_tables(spark, source_dir)
    paths = ingest.PublishedPaths(_out(spark, "dashboard_tables", out_dir, source_dir))
    publish_tables(spark, raw, paths.root)
    t = SourceTables(spark, raw.root, raw.fmt, raw.check_columns, raw.paths, raw.schema_overrides,
                     paths.entries, paths.games, paths.nocs)
    year = _resolve_year(spark, t, int(edition.split(" ")[0]) if edition else None)
    none = F.lit(None)
    pages = [("edition_choices", edition_choices(spark, t), "label", none),
             ("noc_choices", noc_choices(spark, t), "label", none),
             ("host_city", host_city(spark, t, year), "city", none),
             ("medal_table", medal_table(spark, t, year, medal), "noc", F.col("medals")),
             ("medal_progression", medal_progression(spark, t, committee.split(",")[0], medal), "edition",
              F.col("medals"))]
    return union_positional(*[rows.select(F.lit(page).alias("page"), F.col(label).alias("label"),
                                          value.cast("long").alias("value"))
                              for page, rows, label, value in pages])
