"""Queries without an exact SQL statement, checked against brute force or error bounds."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from podium import jobs
from podium.functions.expressions import edition_label
from podium.operators import graph
from podium.operators.graph import connected_components, membership_components
from podium.operators.relational import in_even_parts
from podium.plans import careers, explore, ingest, models
from podium.sources.schemas import SOURCES
from podium.sources.tables import SourceTables


@pytest.fixture(scope="module")
def tables(spark):
    return SourceTables(spark, data_dir("sf0.01"))


@pytest.fixture(scope="module")
def entries(tables):
    return ingest.Entries(tables).for_reports()


def union_find_components(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    groups = defaultdict(list)
    for member, group in pairs:
        find(member)
        groups[group].append(member)
    for members in groups.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comps = defaultdict(list)
    for m in list(parent):
        comps[find(m)].append(m)
    return {m: (min(ms), len(ms)) for ms in comps.values() for m in ms}


def test_teammate_components_match_union_find(spark):
    results = SourceTables(spark, data_dir("odd")).results
    got = {r["athlete_id"]: (r["component"], r["size"])
           for r in careers.teammate_components(results).collect()}
    pairs = [(r[0], (r[1], r[2], r[3])) for r in
             results.select("athlete_id", "game_id", "event_id", "team_id").collect()]
    assert got == union_find_components(pairs)


def test_components_of_a_chain_and_a_large_group(spark):
    # Made-up memberships: a chain 1-2-3-4 through pairwise groups, and one big group.
    edges = [(1, "a"), (2, "a"), (2, "b"), (3, "b"), (3, "c"), (4, "c"), (9, "z")]
    edges += [(100 + i, "big") for i in range(200)]
    df = spark.createDataFrame(edges, "m long, g string")
    got = {r["m"]: r["component"] for r in membership_components(df, "m", "g").collect()}
    assert {got[i] for i in (1, 2, 3, 4)} == {1}
    assert got[9] == 9
    assert {got[100 + i] for i in range(200)} == {100}


def test_approx_distinct_names_within_five_percent(entries):
    exact = dict(entries.groupBy(edition_label().alias("e"))
                 .agg(F.count_distinct("name")).collect())
    approx = dict(explore.approx_distinct_names_per_edition(entries).collect())
    assert set(exact) == set(approx)
    for edition, n in exact.items():
        assert abs(approx[edition] - n) <= 0.05 * n


def test_approx_height_percentiles_within_rank_error(entries):
    heights = defaultdict(list)
    for sport, h in entries.where("height is not null").select("sport", "height").collect():
        heights[sport].append(h)
    for r in explore.approx_height_percentiles_by_sport(entries).collect():
        values = heights[r["sport"]]
        assert r["n"] == len(values)
        tolerance = 0.01 * len(values) + 1
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"])):
            below = sum(1 for v in values if v < got)
            at_most = sum(1 for v in values if v <= got)
            # Heights tie, so the rank of a value is an interval [below, at_most].
            assert below <= q * len(values) + tolerance
            assert at_most >= q * len(values) - tolerance


def test_sample_is_a_proportional_sub_multiset(entries):
    fraction = 0.01
    full = Counter(tuple(r) for r in entries.collect())
    sample = explore.sample_entries_by_edition(entries, fraction).collect()
    kept = Counter(tuple(r) for r in sample)
    assert all(kept[row] <= full[row] for row in kept)
    per_edition = Counter(r["year"] and r["city"] and f'{r["year"]}-{r["city"]}' for r in sample)
    sizes = Counter(r["year"] and r["city"] and f'{r["year"]}-{r["city"]}'
                    for r in entries.collect())
    for edition, n in sizes.items():
        k = per_edition.get(edition, 0)
        assert abs(k - fraction * n) <= 4 * math.sqrt(fraction * n) + 1


def test_heavy_hitters_are_exactly_the_frequent_codes(entries):
    total = entries.count()
    counts = dict(entries.groupBy("noc").count().collect())
    got = dict(explore.approx_top_nocs(entries).collect())
    for noc, n in counts.items():
        if noc is not None and n >= 0.01 * total:
            assert got[noc] == n
        if noc is not None and n < 0.009 * total:
            assert noc not in got


def test_medal_model_beats_chance_on_held_out_entries(tables):
    fitted = models.fit_medal_model(ingest.Entries(tables).published(), held_out=0.25)
    assert fitted.held_out_auc > 0.55


def test_gender_model_is_accurate_on_held_out_athletes(tables):
    features = models.athlete_features(tables.athletes, tables.results, tables.competitions)
    assert models.fit_gender_model(features, held_out=0.25).held_out_auc > 0.9


def test_gender_imputation_fills_every_missing_gender(spark, tables):
    out = jobs.gender_imputation_model(spark, data_dir("sf0.01"))
    missing = (tables.athletes.groupBy("id").agg(F.max("gender").alias("g"))
               .where("g is null or g not in ('M', 'F')").count())
    rows = out.collect()
    assert len(rows) == missing
    assert all(r["gender"] in ("M", "F") and 0.5 <= r["confidence"] <= 1.0 for r in rows)


def test_medal_likelihood_scores_every_late_entry(spark, tables):
    out = jobs.medal_likelihood_model(spark, data_dir("sf0.01"))
    assert out.count() == tables.late_entries.count()
    assert out.where("medal_probability < 0 or medal_probability > 1").count() == 0


def test_report_bundle_counts_match_the_reports(spark):
    folder = data_dir("sf0.001")
    written = {r["report"]: r["rows"] for r in jobs.report_bundle(spark, folder).collect()}
    assert len(written) == 16 and "event_podiums" in written
    for name in ("medal_table", "gender_breakdown", "edition_totals", "medalists"):
        assert written[name] == getattr(jobs, name)(spark, folder).count()
    with pytest.raises(ValueError):
        jobs.report_bundle(spark, folder, medal="gold")


def test_long_chains_converge_in_few_rounds(spark):
    # Made-up chain of 64 members linked pairwise: plain propagation needs ~64 rounds.
    edges = [(i, f"g{i}") for i in range(64)] + [(i + 1, f"g{i}") for i in range(63)]
    df = spark.createDataFrame(edges, "m long, g string")
    got = membership_components(df, "m", "g", max_rounds=12)
    assert {r["component"] for r in got.collect()} == {0}


def test_rows_are_dealt_into_even_parts(spark):
    dealt = in_even_parts(spark.range(0, 100, 1, 1), 100, most=30)
    sizes = [row["count"] for row in dealt.groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) == 4 and sum(sizes) == 100 and max(sizes) <= 30


def test_models_keep_their_training_rows_in_even_parts(spark, monkeypatch):
    asked = []
    monkeypatch.setattr(models, "in_even_parts", lambda df, rows: asked.append(rows) or df)
    rows = spark.range(40).selectExpr("160.0 + id AS height", "60.0 + id % 7 AS weight", "1.0 AS entries",
                                      "id % 2.0 AS womens_share", "0.0 AS mens_share", "id % 2.0D AS female")
    rows = rows.select(*[F.col(name).cast("double") for name in rows.columns])
    models.fit_in_parts(models.gender_pipeline(), rows)
    assert asked == [40]


def test_only_representatives_of_groups_are_searched(spark, monkeypatch):
    searched = []

    def counted(links, *columns):
        searched.append(links.count())
        return connected_components(links, *columns)

    monkeypatch.setattr(graph, "connected_components", counted)
    rows = [(n, "a") for n in range(1, 50)] + [(n, "b") for n in range(49, 90)] + [(99, None), (100, None)]
    found = membership_components(spark.createDataFrame(rows, "m long, g string"), "m", "g")
    assert dict(map(tuple, found.collect())) == {n: 1 for n in range(1, 90)} | {99: 99, 100: 100}
    assert searched == [1]


def test_careers_look_for_repeats_in_small_parts(spark, monkeypatch):
    monkeypatch.setattr(careers, "ROWS_AT_ONCE", 2)
    when = datetime(2000, 1, 1)
    rows = [(athlete, 1, 1, 1, event, 20, "G", when) for athlete in (1, 2, 3) for event in (1, 2, 2)]
    results = spark.createDataFrame(rows, SOURCES["results"])
    games = spark.createDataFrame([(1, 1996)], "game_id int, year int")
    found = careers.athlete_careers(results, games)
    assert sorted(map(tuple, found.collect())) == [(n, 2, 1, 1996, 1996, 2, 2) for n in (1, 2, 3)]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "RepartitionByExpression [athlete_id" in plan and plan.count("], 5") == 1
