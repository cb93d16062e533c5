"""Streaming jobs: exactly-once ingestion across restarts and live totals."""

from __future__ import annotations

import os
import tempfile

import pytest

from conftest import assert_same_rows, data_dir, spark_rows
from podium.plans import ingest, medals, participation
from podium.sources.sinks import read_table
from podium.sources.tables import SourceTables
from podium.streaming import aggregates, ingest as stream_ingest


@pytest.fixture(scope="module")
def tables(spark):
    return SourceTables(spark, data_dir("sf0.001"))


def land(df, landing: str, parts: int, seed: int = 5) -> list[str]:
    """Write ``df`` as ``parts`` Parquet files into a staging folder; return their folders."""
    staging = tempfile.mkdtemp(prefix="podium-staging-")
    folders = []
    for i, part in enumerate(df.randomSplit([1.0] * parts, seed)):
        path = os.path.join(staging, f"part{i}")
        part.coalesce(1).write.parquet(path)
        folders.append(path)
    return folders


def move_in(folder: str, landing: str, name: str) -> None:
    """Land one batch: its data file appears in the landing folder under ``name``."""
    data = [f for f in os.listdir(folder) if f.endswith(".parquet")][0]
    os.rename(os.path.join(folder, data), os.path.join(landing, name))


def test_ingest_resumes_after_a_stop(spark, tables):
    results = tables.results
    landing = tempfile.mkdtemp(prefix="podium-landing-")
    out = tempfile.mkdtemp(prefix="podium-stream-out-")
    table, ckpt = f"{out}/table", f"{out}/ckpt"
    folders = land(results, landing, 3)
    move_in(folders[0], landing, "results-0.parquet")
    move_in(folders[1], landing, "results-1.parquet")
    first = stream_ingest.ingest_landed_results(spark, landing, table, ckpt,
                                                max_files_per_batch=1)
    n_first = first.count()
    again = stream_ingest.ingest_landed_results(spark, landing, table, ckpt)
    assert again.count() == n_first
    move_in(folders[2], landing, "results-2.parquet")
    final = stream_ingest.ingest_landed_results(spark, landing, table, ckpt)
    assert_same_rows(spark_rows(final), spark_rows(ingest.results_table(results)), "ingest")


def test_live_medal_table_matches_batch_after_restart(spark, tables):
    landing = tempfile.mkdtemp(prefix="podium-landing-")
    out = tempfile.mkdtemp(prefix="podium-stream-out-")
    folders = land(tables.results, landing, 2)

    def run():
        stream = stream_ingest.read_result_stream(spark, landing)
        entries = aggregates.streamed_entries(tables, stream)
        query = aggregates.run_complete(aggregates.live_medal_table(entries),
                                        f"{out}/table", f"{out}/ckpt")
        aggregates.stream_and_wait(query)
        return read_table(spark, f"{out}/table")

    move_in(folders[0], landing, "results-0.parquet")
    run()
    move_in(folders[1], landing, "results-1.parquet")
    live = run()
    batch = medals.medal_table_all_editions(ingest.Entries(tables).published(), "Any")
    assert_same_rows(spark_rows(live), spark_rows(batch), "medal table")


def test_live_edition_counts_match_batch(spark, tables):
    landing = tempfile.mkdtemp(prefix="podium-landing-")
    out = tempfile.mkdtemp(prefix="podium-stream-out-")
    move_in(land(tables.results, landing, 1)[0], landing, "results-0.parquet")
    stream = stream_ingest.read_result_stream(spark, landing)
    query = aggregates.run_complete(
        aggregates.live_edition_counts(aggregates.streamed_entries(tables, stream)),
        f"{out}/table", f"{out}/ckpt")
    aggregates.stream_and_wait(query)
    batch = participation.entries_per_edition(ingest.Entries(tables).published())
    assert_same_rows(spark_rows(read_table(spark, f"{out}/table")), spark_rows(batch), "edition")


def test_daily_volume_drops_rows_past_the_lateness_allowance(spark):
    # Made-up arrivals: day 1, then day 60 (advances the watermark), then a late day-2 row.
    landing = tempfile.mkdtemp(prefix="podium-landing-")
    out = tempfile.mkdtemp(prefix="podium-stream-out-")
    schema = ("athlete_id bigint, game_id bigint, sport_id bigint, team_id bigint, "
              "event_id bigint, age int, medal string, recorded_at timestamp")
    batches = [
        [(1, 7, 1, 1, 1, 20, "G", "2000-01-01 10:00:00")],
        [(2, 7, 1, 1, 1, 20, "S", "2000-03-01 10:00:00")],
        [(3, 7, 1, 1, 1, 20, "B", "2000-01-02 10:00:00"),
         (4, 7, 1, 1, 1, 20, "B", "2000-02-25 10:00:00")],
    ]
    for i, rows in enumerate(batches):
        df = spark.createDataFrame(rows, schema.replace("recorded_at timestamp",
                                                        "recorded_at string"))
        df = df.selectExpr("*", "cast(recorded_at as timestamp) as t").drop("recorded_at") \
            .withColumnRenamed("t", "recorded_at")
        folder = os.path.join(tempfile.mkdtemp(), "b")
        df.coalesce(1).write.parquet(folder)
        move_in(folder, landing, f"results-{i}.parquet")
        stream = stream_ingest.read_result_stream(spark, landing, max_files_per_batch=1)
        query = aggregates.run_change_log(aggregates.daily_volume(stream), f"{out}/log",
                                          f"{out}/ckpt")
        aggregates.stream_and_wait(query)
    got = {(str(r["day"]), r["rows"]) for r in aggregates.latest_from_change_log(
        spark, f"{out}/log", ["game_id", "day"], ["rows"]).collect()}
    assert ("2000-01-01", 1) in got and ("2000-03-01", 1) in got
    assert ("2000-02-25", 1) in got
    assert not any(day == "2000-01-02" for day, _ in got)


def test_landed_file_with_renamed_columns_fails_the_batch(spark, tables):
    landing = tempfile.mkdtemp(prefix="podium-landing-")
    out = tempfile.mkdtemp(prefix="podium-stream-out-")
    good = land(tables.results.limit(50), landing, 1)[0]
    move_in(good, landing, "results-0.parquet")
    bad = os.path.join(tempfile.mkdtemp(), "b")
    tables.results.limit(5).withColumnRenamed("athlete_id", "athleteid").coalesce(1) \
        .write.parquet(bad)
    move_in(bad, landing, "results-1.parquet")
    with pytest.raises(Exception):
        stream_ingest.ingest_landed_results(spark, landing, f"{out}/table", f"{out}/ckpt")


def test_compaction_keeps_every_row(spark, tables):
    landing = tempfile.mkdtemp(prefix="podium-landing-")
    out = tempfile.mkdtemp(prefix="podium-stream-out-")
    for i, folder in enumerate(land(tables.results, landing, 4)):
        move_in(folder, landing, f"results-{i}.parquet")
    streamed = stream_ingest.ingest_landed_results(spark, landing, f"{out}/table", f"{out}/ckpt",
                                                   max_files_per_batch=1)
    compacted = stream_ingest.compact_results_table(spark, f"{out}/table", f"{out}/compact",
                                                    files=1)
    assert len(compacted.inputFiles()) == 1
    assert_same_rows(spark_rows(compacted), spark_rows(streamed), "compacted")
