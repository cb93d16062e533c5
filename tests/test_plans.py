"""Physical plans: pushed filters, broadcast lookups, single scans, no Python or products."""

from __future__ import annotations

import pytest

from conftest import data_dir
from podium import jobs
from podium.operators.relational import probe_size
from podium.plans.ingest import Entries
from podium.sources.tables import SourceTables


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.001")


def test_year_filter_reaches_the_scans(spark, folder):
    plan = plan_of(jobs.medal_table(spark, folder, year=1996))
    assert "EqualTo(year,1996)" in plan
    assert "BroadcastHashJoin" in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def scan_schemas(plan: str, table: str) -> list[str]:
    """ReadSchema of every scan of ``table`` in a plan's text."""
    out = []
    for line in plan.splitlines():
        if "FileScan parquet" in line and f"{table}.parquet" in line:
            out.append(line.split("ReadSchema: ")[1])
    return out


def test_projection_is_pruned_at_the_scan(spark, folder):
    plan = plan_of(jobs.nocs_per_edition(spark, folder))
    schemas = scan_schemas(plan, "results")
    assert schemas and all("age" not in s and "recorded_at" not in s and "medal" not in s
                           for s in schemas)


def test_reports_scan_each_source_once(spark, folder):
    for name in ("gender_breakdown", "edition_summary", "edition_totals"):
        plan = plan_of(getattr(jobs, name)(spark, folder))
        assert plan.count("results.parquet") == 1, name


def test_no_python_in_report_plans(spark, folder):
    for name in ("medal_table", "event_podiums", "gender_breakdown", "validate_results",
                 "medal_rank_by_edition", "recode_codes_substring"):
        plan = plan_of(getattr(jobs, name)(spark, folder))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name


def test_probe_reports_a_proven_bound(spark):
    small = probe_size(spark.range(10).selectExpr("cast(id as string) as s"), max_rows=100)
    assert small.rows == 10 and small.within
    big = probe_size(spark.range(1000), max_rows=100)
    assert big.rows == 101 and not big.within


def test_year_reports_push_game_ids_into_the_results_scan(spark, folder):
    plan = plan_of(jobs.medal_table(spark, folder, year=1956))
    results_scans = [line for line in plan.splitlines()
                     if "FileScan parquet" in line and "results.parquet" in line]
    assert results_scans and all("In(game_id," in line for line in results_scans)


READ_ONLY_REPORTS = [
    "medalists", "medalists_by_noc", "medal_events_by_noc", "medal_event_total", "medal_table",
    "event_podiums", "event_winners", "medal_progression", "medal_progression_all_nocs",
    "medal_table_all_editions", "cumulative_medals_by_noc", "medal_rank_by_edition",
    "top_nocs_per_edition", "medal_share_by_noc", "medals_by_sport_noc", "podium_anomalies",
    "entries_by_noc", "edition_totals", "entries_per_edition", "nocs_per_edition",
    "sports_per_edition", "event_entries_per_edition", "chart_series_max", "gender_breakdown",
    "team_gender_split", "team_gender_split_all", "gender_by_sport", "edition_summary",
    "noc_summary", "team_sizes", "body_stats_by_sport", "entries_by_season", "edition_sports",
    "sport_names", "event_catalog", "edition_events", "edition_programme", "programme_by_sport",
    "events_per_year", "sport_debuts", "event_programme_changes", "unmapped_codes",
    "code_mapping_audit", "noc_code_conflicts", "recode_codes_substring",
    "late_entries_athlete_match", "late_recorded_results", "athlete_careers",
    "top_medal_athletes", "athlete_medal_spans", "age_profile_by_sport", "validate_results",
    "duplicate_results", "approx_distinct_names_per_edition",
    "approx_height_percentiles_by_sport", "sample_entries_by_edition", "approx_top_nocs",
]


@pytest.mark.parametrize("name", READ_ONLY_REPORTS)
def test_plans_have_no_products_and_no_python(spark, folder, name):
    plan = getattr(jobs, name)(spark, folder)._jdf.queryExecution().sparkPlan().toString()
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython",
                "ArrowEvalPython"):
        assert bad not in plan, f"{name}: {bad}"


def test_names_of_events_are_joined_after_all_shuffles_of_entries(spark, folder):
    tables = SourceTables(spark, folder)
    plan = plan_of(Entries(tables).of(tables.results, by_year=True))
    assert plan.index("competitions.parquet") > plan.index("REBALANCE_PARTITIONS_BY_COL") > plan.index("BroadcastHashJoin")
    below = plan[plan.index("REBALANCE_PARTITIONS_BY_COL"):plan.index("athletes.parquet")]
    assert "SortMergeJoin" in below and "event#" not in below and "sport#" not in below


def test_athletes_are_never_broadcast_to_the_entries_of_all_years(spark, folder):
    plan = plan_of(jobs.edition_summary(spark, folder))
    assert "SortMergeJoin [athlete_id" in plan
