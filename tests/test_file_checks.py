"""Files whose columns deviate are found by the executors, before and while a stream runs."""

from __future__ import annotations

import os
import shutil
import time

import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from podium.sources.file_checks import check_parquet_columns
from podium.sources.schemas import RESULT_FILE
from podium.streaming import ingest


@pytest.fixture
def results(spark):
    return spark.read.parquet(f"{data_dir('sf0.001')}/results.parquet")


def add_file(df, folder, name):
    """Let one file with all rows appear in ``folder`` at once."""
    os.makedirs(folder, exist_ok=True)
    written = f"{folder}-{name}"
    df.coalesce(1).write.parquet(written)
    data = next(file for file in os.listdir(written) if file.endswith(".parquet"))
    shutil.move(f"{written}/{data}", f"{folder}/{name}.parquet")


def test_only_new_and_changed_files_are_opened_again(spark, results, tmp_path):
    folder, record = str(tmp_path / "landing"), str(tmp_path / "record")
    for k in range(3):
        add_file(results.limit(5), folder, f"file {k}")
    opened = [check_parquet_columns(spark, folder, RESULT_FILE, record) for _ in range(2)]
    add_file(results.limit(9), folder, "later")
    opened.append(check_parquet_columns(spark, folder, RESULT_FILE, record))
    os.remove(f"{folder}/later.parquet")
    add_file(results.limit(9).withColumnRenamed("medal", "medals"), folder, "later ")
    shutil.move(f"{folder}/later .parquet", f"{folder}/later.parquet")
    with pytest.raises(ValueError, match="medals.*do not match"):
        check_parquet_columns(spark, folder, RESULT_FILE, record)
    assert opened == [3, 0, 1]


@pytest.mark.parametrize("change", ["rename", "reorder"])
def test_a_deviating_file_among_many_is_named(spark, results, tmp_path, change):
    folder = str(tmp_path / "landing")
    results.limit(200).repartition(20).write.parquet(folder)
    other = (results.withColumnRenamed("medal", "medals") if change == "rename"
             else results.select("game_id", "athlete_id", *results.columns[2:]))
    add_file(other.limit(5), folder, "other")
    with pytest.raises(ValueError, match="other.parquet: columns .* do not match"):
        check_parquet_columns(spark, folder, RESULT_FILE, str(tmp_path / "record"))


def test_files_that_only_spark_can_reach(spark, results, tmp_path):
    add_file(results.limit(5), str(tmp_path / "landing"), "good")
    spark.conf.set("fs.viewfs.mounttable.games.link./landing", f"file://{tmp_path}/landing")
    path, record = "viewfs://games/landing", str(tmp_path / "record")
    assert check_parquet_columns(spark, path, RESULT_FILE, record) == 1
    add_file(results.limit(5).withColumnRenamed("medal", "medals"), str(tmp_path / "landing"), "bad")
    with pytest.raises(ValueError, match="do not match"):
        check_parquet_columns(spark, path, RESULT_FILE, record)


def test_a_deviating_file_that_lands_while_a_stream_runs_fails_its_batch(spark, results, tmp_path):
    folder, table = str(tmp_path / "landing"), str(tmp_path / "table")
    add_file(results.limit(50), folder, "first")
    query = ingest.start_results_ingest(spark, folder, table, str(tmp_path / "checkpoint"), available_now=False)
    try:
        query.processAllAvailable()
        assert spark.read.parquet(table).count() == 50
        # Only medals, so that nothing but the file's columns gives the fault away.
        add_file(results.where(F.col("medal").isNull()).limit(5).withColumnRenamed("medal", "medals"), folder, "second")
        deadline = time.time() + 60
        while query.isActive and time.time() < deadline:
            time.sleep(0.2)
        assert "do not match" in str(query.exception())
    finally:
        query.stop()
    assert spark.read.parquet(table).count() == 50
