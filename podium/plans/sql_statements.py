"""Plain SQL statements of the registered reports, keyed by report name.

Each statement is the report's SQL body (kept beside its Spark code) in the
shared context of :mod:`podium.plans.sql_context`, with the parameters the
ready-to-run jobs of :mod:`podium.jobs` use by default.
"""

from __future__ import annotations

from podium.plans import (
    careers,
    explore,
    history,
    ingest,
    lookups,
    medals,
    participation,
    programme,
    quality,
    raw_tables,
    trends,
)
from podium.plans.sql_context import statement_sql
from podium.streaming import aggregates as streaming
from podium.streaming import podiums

#: Report name -> (SQL body, parameters other than the defaults).
BODIES: dict[str, tuple[str, dict]] = {
    "ingest_results": (ingest.INGEST_RESULTS_SQL, {}),
    "publish_games": (ingest.PUBLISH_GAMES_SQL, {}),
    "publish_nocs": (ingest.PUBLISH_NOCS_SQL, {}),
    "publish_entries": (ingest.PUBLISHED_ENTRIES_SQL, {}),
    "publish_tables": (ingest.PUBLISH_TABLES_SQL, {}),
    "append_late_editions": (ingest.REPORT_ENTRIES_SQL, {}),
    "append_late_editions_recoded": (ingest.REPORT_ENTRIES_RECODED_SQL, {}),
    "replace_editions": (ingest.REPORT_ENTRIES_SQL, {}),
    "write_bucketed_entries": (ingest.PUBLISHED_ENTRIES_SQL, {}),
    "quarantine_late_rows": (quality.QUARANTINE_LATE_ROWS_SQL, {}),
    "orphan_results": (quality.ORPHAN_RESULTS_SQL, {}),
    "validate_results": (quality.VALIDATE_RESULTS_SQL, {}),
    "duplicate_results": (quality.DUPLICATE_RESULTS_SQL, {}),
    "clean_raw_tables": (raw_tables.CLEAN_RAW_TABLES_SQL, {}),
    "late_editions_to_raw": (raw_tables.LATE_EDITIONS_TO_RAW_SQL, {}),
    "edition_choices": (lookups.EDITION_CHOICES_SQL, {}),
    "default_edition": (lookups.DEFAULT_EDITION_SQL, {}),
    "noc_choices": (lookups.NOC_CHOICES_SQL, {}),
    "parse_noc_choice": (lookups.PARSE_NOC_CHOICE_SQL, {}),
    "host_city": (lookups.HOST_CITY_SQL, {}),
    "medal_word": (lookups.MEDAL_WORD_SQL, {}),
    "medalists": (medals.MEDALISTS_SQL, {}),
    "medalists_by_noc": (medals.MEDALISTS_BY_NOC_SQL, {}),
    "medal_events_by_noc": (medals.MEDAL_EVENTS_BY_NOC_SQL, {}),
    "medal_event_total": (medals.MEDAL_EVENT_TOTAL_SQL, {}),
    "medal_table": (medals.MEDAL_TABLE_SQL, {}),
    "event_podiums": (medals.EVENT_PODIUMS_SQL, {}),
    "event_winners": (medals.EVENT_WINNERS_SQL, {"medal": "G"}),
    "medal_progression": (medals.MEDAL_PROGRESSION_SQL, {}),
    "medal_progression_all_nocs": (medals.MEDAL_PROGRESSION_ALL_NOCS_SQL, {}),
    "medal_table_all_editions": (medals.MEDAL_TABLE_ALL_EDITIONS_SQL, {}),
    "cumulative_medals_by_noc": (medals.CUMULATIVE_MEDALS_BY_NOC_SQL, {}),
    "medal_rank_by_edition": (medals.MEDAL_RANK_BY_EDITION_SQL, {}),
    "top_nocs_per_edition": (medals.TOP_NOCS_PER_EDITION_SQL, {}),
    "medal_share_by_noc": (medals.MEDAL_SHARE_BY_NOC_SQL, {}),
    "medals_by_sport_noc": (medals.MEDALS_BY_SPORT_NOC_SQL, {}),
    "medal_subtotals": (medals.MEDAL_SUBTOTALS_SQL, {}),
    "medal_table_as_of": (history.MEDAL_TABLE_AS_OF_SQL, {}),
    "podium_anomalies": (medals.PODIUM_ANOMALIES_SQL, {}),
    "entries_by_noc": (participation.ENTRIES_BY_NOC_SQL, {}),
    "edition_totals": (participation.EDITION_TOTALS_SQL, {}),
    "entries_per_edition": (participation.ENTRIES_PER_EDITION_SQL, {}),
    "nocs_per_edition": (participation.NOCS_PER_EDITION_SQL, {}),
    "sports_per_edition": (participation.SPORTS_PER_EDITION_SQL, {}),
    "event_entries_per_edition": (participation.EVENT_ENTRIES_PER_EDITION_SQL, {}),
    "chart_series_max": (participation.CHART_SERIES_MAX_SQL, {}),
    "gender_breakdown": (participation.GENDER_BREAKDOWN_SQL, {}),
    "team_gender_split": (participation.TEAM_GENDER_SPLIT_SQL, {}),
    "team_gender_split_all": (participation.TEAM_GENDER_SPLIT_ALL_SQL, {}),
    "gender_by_sport": (participation.GENDER_BY_SPORT_SQL, {}),
    "edition_summary": (participation.EDITION_SUMMARY_SQL, {}),
    "noc_summary": (participation.NOC_SUMMARY_SQL, {}),
    "team_sizes": (participation.TEAM_SIZES_SQL, {}),
    "body_stats_by_sport": (participation.BODY_STATS_BY_SPORT_SQL, {}),
    "entries_by_season": (participation.ENTRIES_BY_SEASON_SQL, {}),
    "edition_sports": (programme.EDITION_SPORTS_SQL, {}),
    "sport_names": (programme.SPORT_NAMES_SQL, {}),
    "event_catalog": (programme.EVENT_CATALOG_SQL, {}),
    "edition_events": (programme.EDITION_EVENTS_SQL, {}),
    "edition_programme": (programme.EDITION_PROGRAMME_SQL, {}),
    "programme_by_sport": (programme.PROGRAMME_BY_SPORT_SQL, {}),
    "events_per_year": (programme.EVENTS_PER_YEAR_SQL, {}),
    "sport_debuts": (programme.SPORT_DEBUTS_SQL, {}),
    "event_programme_changes": (programme.EVENT_PROGRAMME_CHANGES_SQL, {}),
    "unmapped_codes": (quality.UNMAPPED_CODES_SQL, {}),
    "code_mapping_audit": (quality.CODE_MAPPING_AUDIT_SQL, {}),
    "noc_code_conflicts": (quality.NOC_CODE_CONFLICTS_SQL, {}),
    "recode_codes_substring": (quality.RECODE_CODES_SUBSTRING_SQL, {}),
    "late_entries_athlete_match": (quality.LATE_ENTRIES_ATHLETE_MATCH_SQL, {}),
    "late_recorded_results": (quality.LATE_RECORDED_RESULTS_SQL, {}),
    "athlete_careers": (careers.ATHLETE_CAREERS_SQL, {}),
    "top_medal_athletes": (careers.TOP_MEDAL_ATHLETES_SQL, {}),
    "age_profile_by_sport": (careers.AGE_PROFILE_BY_SPORT_SQL, {}),
    "athlete_medal_spans": (careers.ATHLETE_MEDAL_SPANS_SQL, {}),
    "athlete_committee_changes": (trends.ATHLETE_COMMITTEE_CHANGES_SQL, {}),
    "athlete_turnover": (trends.ATHLETE_TURNOVER_SQL, {}),
    "event_title_streaks": (trends.EVENT_TITLE_STREAKS_SQL, {}),
    "host_nation_medals": (trends.HOST_NATION_MEDALS_SQL, {}),
    "dashboard_from_published": (trends.DASHBOARD_SQL, {"medal": "G"}),
    "refresh_published_entries": (trends.REFRESHED_YEARS_SQL, {}),
    "approx_top_nocs": (explore.APPROX_TOP_NOCS_SQL, {}),
    "stream_results_ingest": (ingest.INGEST_RESULTS_SQL, {}),
    "stream_medal_table": (streaming.LIVE_MEDAL_TABLE_SQL, {}),
    "stream_podium_corrections": (podiums.PODIUM_CORRECTIONS_SQL, {}),
    "stream_edition_counts": (streaming.LIVE_EDITION_COUNTS_SQL, {}),
}


def statement(name: str, **params) -> str:
    """The runnable SQL statement of a report, with optional parameters."""
    body, defaults = BODIES[name]
    return statement_sql(body, **{**defaults, **params})


def statements() -> dict[str, str]:
    """Every SQL statement at the jobs' default parameters."""
    return {name: statement(name) for name in BODIES}
