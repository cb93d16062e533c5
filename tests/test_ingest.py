"""The ingestion job through real files: CSV shards, overwrite, partitions, buckets."""

from __future__ import annotations

import os
import tempfile

import pytest

from conftest import assert_same_rows, data_dir, spark_rows
from podium.plans import ingest
from podium.sources import sinks
from podium.sources.tables import SourceTables, scan_csv


def fresh_dir() -> str:
    return tempfile.mkdtemp(prefix="podium-ingest-")


def write_csv(df, path):
    df.coalesce(1).write.mode("overwrite").option("header", True).csv(path)


@pytest.fixture(scope="module")
def tables(spark):
    return SourceTables(spark, data_dir("sf0.001"))


def test_result_shards_stack_without_age(spark, tables):
    root = fresh_dir()
    results = tables.results.drop("recorded_at")
    parts = results.randomSplit([0.3, 0.3, 0.4], seed=3)
    paths = []
    for i, part in enumerate(parts):
        paths.append(os.path.join(root, f"{i + 1}.csv"))
        write_csv(part, paths[-1])
    stacked = ingest.read_result_files(spark, paths)
    assert stacked.columns == ingest.RESULT_COLUMNS
    assert stacked.count() == results.count()
    assert_same_rows(spark_rows(stacked), spark_rows(results.drop("age")), "shards")


def test_result_file_with_swapped_columns_fails(spark, tables):
    root = fresh_dir()
    good = os.path.join(root, "1.csv")
    bad = os.path.join(root, "2.csv")
    results = tables.results.drop("recorded_at").limit(20)
    write_csv(results, good)
    write_csv(results.select("game_id", "athlete_id", "sport_id", "team_id", "event_id",
                             "age", "medal"), bad)
    with pytest.raises(Exception):
        ingest.read_result_files(spark, [good, bad]).collect()


def test_csv_without_schema_infers_types(spark, tables):
    root = fresh_dir()
    write_csv(tables.games, os.path.join(root, "games"))
    df = scan_csv(spark, os.path.join(root, "games"))
    assert dict(df.dtypes)["year"] == "int"


def test_publish_twice_leaves_the_same_tables(spark, tables):
    out = fresh_dir()
    first = {r["table"]: r["rows"] for r in ingest.publish_tables(tables, out).collect()}
    second = {r["table"]: r["rows"] for r in ingest.publish_tables(tables, out).collect()}
    assert first == second
    assert first["games"] == 51
    assert first["entries"] == ingest.Entries(tables).published().count()
    assert sinks.read_table(spark, f"{out}/entries").count() == first["entries"]


def test_replace_editions_is_idempotent(spark, tables):
    store = os.path.join(fresh_dir(), "entries")
    e = ingest.Entries(tables)
    ingest.store_entries_by_year(e.published(), store)
    once = spark_rows(ingest.replace_editions(spark, store, e.late()))
    twice = spark_rows(ingest.replace_editions(spark, store, e.late()))
    assert_same_rows(once, twice, "rerun")
    assert_same_rows(once, spark_rows(e.for_reports()), "union")


def test_replace_editions_swaps_only_batch_years(spark, tables):
    store = os.path.join(fresh_dir(), "entries")
    e = ingest.Entries(tables)
    published = e.published()
    ingest.store_entries_by_year(published, store)
    batch = published.where("year = 1996").limit(3)
    out = ingest.replace_editions(spark, store, batch)
    assert out.where("year = 1996").count() == 3
    assert out.where("year <> 1996").count() == published.where("year <> 1996").count()


def test_bucketed_tables(spark, tables):
    location = fresh_dir()
    published = ingest.Entries(tables).published()
    back = ingest.write_bucketed_entries(spark, published, location, "t_by_noc", "t_by_year")
    assert_same_rows(spark_rows(back), spark_rows(published), "bucketed")
    detail = {r[0]: r[1] for r in spark.sql("DESCRIBE TABLE EXTENDED t_by_year").collect()}
    assert detail["Num Buckets"] == "10"
    assert detail["Bucket Columns"] == "[`year`]"
    grouped = spark.table("t_by_noc").groupBy("noc").count()
    assert "Exchange hashpartitioning" not in grouped._jdf.queryExecution().executedPlan().toString()


def test_overwrite_replaces_previous_contents(spark):
    path = os.path.join(fresh_dir(), "t")
    sinks.write_parquet_overwrite(spark.range(10), path)
    sinks.write_parquet_overwrite(spark.range(3), path)
    assert spark.read.parquet(path).count() == 3


def test_csv_delivery_end_to_end(spark, tables):
    """All sources delivered as CSV give the same medal table as the Parquet ones."""
    from podium.plans import medals
    root = fresh_dir()
    for name in ("results", "athletes", "games", "cities", "sports", "competitions", "teams",
                 "noc_regions", "late_entries"):
        write_csv(tables.table(name), os.path.join(root, f"{name}.csv"))
    from_csv = ingest.Entries(SourceTables(spark, root, fmt="csv")).for_reports()
    from_parquet = ingest.Entries(tables).for_reports()
    for year in (1956, 1996, 2020):
        assert_same_rows(spark_rows(medals.medal_table(from_csv, year, "Any")),
                         spark_rows(medals.medal_table(from_parquet, year, "Any")), str(year))


def test_published_entries_partitioned_by_year(spark, tables):
    out = fresh_dir()
    counts = {r["table"]: r["rows"] for r in
              ingest.publish_tables(tables, out, partition_entries_by_year=True).collect()}
    assert any(p.startswith("year=") for p in os.listdir(sinks.current_folder(spark, f"{out}/entries")))
    back = ingest.read_published_entries(spark, f"{out}/entries")
    assert back.count() == counts["entries"]
    assert_same_rows(spark_rows(back), spark_rows(ingest.Entries(tables).published()), "entries")


def test_publish_after_a_stopped_run_leaves_no_old_rows(spark, tables):
    out = fresh_dir()
    # Leftovers of a run that stopped part way: a stale entries table and a games table
    # holding rows of another delivery (made up for the test).
    stale = ingest.Entries(tables).published().limit(7)
    stale.write.parquet(f"{out}/entries")
    spark.createDataFrame([(1800, "Summer", "Nowhere", None)],
                          "year int, season string, city string, country string") \
        .write.parquet(f"{out}/games")
    counts = {r["table"]: r["rows"] for r in
              ingest.publish_tables(tables, out, partition_entries_by_year=True).collect()}
    assert counts["entries"] == ingest.Entries(tables).published().count()
    assert sinks.read_table(spark, f"{out}/games").where("year = 1800").count() == 0
    assert_same_rows(spark_rows(ingest.read_published_entries(spark, f"{out}/entries")),
                     spark_rows(ingest.Entries(tables).published()), "entries")


def test_delivery_with_other_file_names_and_per_games_result_files(spark, tables):
    """Lookups under other names and results as one header-checked CSV per Games."""
    from podium.plans import medals
    from podium.sources.schemas import RESULT_FILE
    root = fresh_dir()
    paths = {"competitions": os.path.join(root, "events.csv"),
             "noc_regions": os.path.join(root, "noc-regions.csv"),
             "athletes": os.path.join(root, "athletes-data.csv")}
    for name, path in paths.items():
        write_csv(tables.table(name), path)
    for name in ("games", "cities", "sports", "teams", "late_entries"):
        write_csv(tables.table(name), os.path.join(root, f"{name}.csv"))
    per_games = []
    for (game_id,) in tables.results.select("game_id").distinct().collect():
        path = os.path.join(root, "summer-games", f"{game_id}.csv")
        write_csv(tables.results.where(f"game_id = {game_id}").drop("recorded_at"), path)
        per_games.append(path)
    delivery = SourceTables(spark, root, fmt="csv", paths={**paths, "results": per_games},
                            schemas={"results": RESULT_FILE})
    assert delivery.results.columns[-1] == "recorded_at"
    assert delivery.results.count() == tables.results.count()
    got = ingest.Entries(delivery).for_reports()
    want = ingest.Entries(tables).for_reports()
    for year in (1956, 1996):
        assert_same_rows(spark_rows(medals.medal_table(got, year, "G")),
                         spark_rows(medals.medal_table(want, year, "G")), str(year))


def test_reports_read_the_published_table_with_pruned_years(spark, tables):
    from podium import jobs
    out = fresh_dir()
    ingest.publish_tables(tables, out, partition_entries_by_year=True)
    folder = data_dir("sf0.001")
    published = SourceTables(spark, folder, published_entries=f"{out}/entries")
    for name in ("medal_table", "gender_breakdown", "event_podiums"):
        kwargs = {"year": 1996} if name != "gender_breakdown" else {}
        assert_same_rows(spark_rows(getattr(jobs, name)(spark, published, **kwargs)),
                         spark_rows(getattr(jobs, name)(spark, folder, **kwargs)), name)
    plan = jobs.medal_table(spark, published, year=1996)._jdf.queryExecution() \
        .executedPlan().toString()
    assert "results.parquet" not in plan
    assert "PartitionFilters: [isnotnull(year" in plan and "(year#" in plan
