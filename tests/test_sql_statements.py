"""Every report with a SQL statement matches DuckDB on the same raw tables.

The sf0.01 tables carry the realistic mix; the odd tables add NULLs, repeated
rows and repeated keys in every source.
"""

from __future__ import annotations

import pytest

from conftest import assert_same_rows, data_dir, duck, spark_rows
from podium import jobs
from podium.plans.sql_statements import BODIES, statement

FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request):
    path = data_dir(request.param)
    return path, duck(path)


@pytest.mark.parametrize("name", sorted(BODIES))
def test_report_matches_sql(spark, folder, name):
    path, con = folder
    expected = con.sql(statement(name)).fetchall()
    df = getattr(jobs, name)(spark, path)
    assert_same_rows(spark_rows(df), expected, name)


SWEEP = [(1956, "Any"), (1956, "G"), (2000, "S"), (2000, "B"), (2020, "Any"), (2024, "G")]
YEAR_MEDAL_REPORTS = ["medalists", "medalists_by_noc", "medal_events_by_noc",
                      "medal_event_total", "medal_table"]
YEAR_REPORTS = ["entries_by_noc", "edition_totals", "edition_sports", "sport_names",
                "edition_events", "edition_programme", "programme_by_sport", "host_city"]


@pytest.fixture(scope="module")
def sf001():
    path = data_dir("sf0.01")
    return path, duck(path)


@pytest.mark.parametrize("year,medal", SWEEP)
def test_year_and_medal_sweep(spark, sf001, year, medal):
    path, con = sf001
    for name in YEAR_MEDAL_REPORTS:
        expected = con.sql(statement(name, year=year, medal=medal)).fetchall()
        got = getattr(jobs, name)(spark, path, year=year, medal=medal)
        assert_same_rows(spark_rows(got), expected, f"{name} {year} {medal}")
    if medal in ("G", "S", "B"):
        expected = con.sql(statement("event_winners", year=year, medal=medal)).fetchall()
        got = jobs.event_winners(spark, path, year=year, medal=medal)
    else:
        expected = con.sql(statement("event_podiums", year=year)).fetchall()
        got = jobs.event_podiums(spark, path, year=year)
    assert_same_rows(spark_rows(got), expected, f"winners {year} {medal}")


@pytest.mark.parametrize("year", [1956, 2000, 2020])
def test_year_sweep(spark, sf001, year):
    path, con = sf001
    for name in YEAR_REPORTS:
        expected = con.sql(statement(name, year=year)).fetchall()
        got = getattr(jobs, name)(spark, path, year=year)
        assert_same_rows(spark_rows(got), expected, f"{name} {year}")


@pytest.mark.parametrize("noc,medal", [("DEU", "Any"), ("USA", "G"), ("GER", "S")])
def test_committee_sweep(spark, sf001, noc, medal):
    path, con = sf001
    expected = con.sql(statement("medal_progression", noc=noc, medal=medal)).fetchall()
    got = jobs.medal_progression(spark, path, noc=noc, medal=medal)
    assert_same_rows(spark_rows(got), expected, f"progression {noc} {medal}")
    expected = con.sql(statement("team_gender_split", noc=noc, year=2000)).fetchall()
    got = jobs.team_gender_split(spark, path, noc=noc, year=2000)
    assert_same_rows(spark_rows(got), expected, f"team split {noc}")
    for name in ("medal_table_all_editions", "top_nocs_per_edition", "medal_share_by_noc"):
        expected = con.sql(statement(name, medal=medal)).fetchall()
        got = getattr(jobs, name)(spark, path, medal=medal)
        assert_same_rows(spark_rows(got), expected, f"{name} {medal}")
