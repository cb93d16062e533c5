"""Published tables stay whole for their readers, whatever happens to the job that replaces them."""

from __future__ import annotations

import pytest
from conftest import data_dir, spark_rows
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from podium import jobs
from podium.sources import sinks
from podium.sources.tables import SourceTables


def numbers(df):
    return sorted(row["id"] for row in df.collect())


def failing(spark, partitions=8):
    """Rows of which the last partition fails, after the others are written."""
    rows = spark.range(0, 800, 1, partitions)
    return rows.select(F.when(F.col("id") < 799, F.col("id")).otherwise(F.raise_error(F.lit("made-up fault"))).alias("id"))


def test_a_failed_write_leaves_the_old_rows(spark, tmp_path):
    path = str(tmp_path / "table")
    for n in range(1, 6):
        sinks.publish(spark.range(n), path)
        with pytest.raises(Exception, match="made-up fault"):
            sinks.publish(failing(spark), path)
        assert numbers(sinks.read_table(spark, path)) == list(range(n))


def test_a_first_write_that_fails_leaves_no_table(spark, tmp_path):
    path = str(tmp_path / "table")
    with pytest.raises(Exception, match="made-up fault"):
        sinks.publish(failing(spark), path)
    assert not sinks.is_written(spark, path) and sinks.current_folder(spark, path) is None
    with pytest.raises(AnalysisException):
        sinks.read_table(spark, path)


def test_a_table_can_be_published_from_itself_while_it_is_read(spark, tmp_path):
    path = str(tmp_path / "table")
    before = sinks.publish(spark.range(5), path)
    for _ in range(sinks.VERSIONS - 1):
        sinks.publish(sinks.read_table(spark, path).selectExpr("id + 1 AS id"), path)
    assert numbers(before) == [0, 1, 2, 3, 4]
    assert numbers(sinks.read_table(spark, path)) == [k + sinks.VERSIONS - 1 for k in range(5)]


def test_columns_outlast_a_table_without_rows(spark, tmp_path):
    rows = spark.range(3).selectExpr("id", "cast(id as int) AS year")
    path = str(tmp_path / "table")
    sinks.publish(rows.limit(0), path, ["year"])
    found = sinks.read_table(spark, path)
    assert found.dtypes == rows.dtypes and found.count() == 0
    assert sinks.publish(rows, path, ["year"]).where("year = 2").count() == 1


def test_an_older_plain_table_gives_way(spark, tmp_path):
    path = str(tmp_path / "table")
    spark.range(9).write.parquet(path)
    assert sinks.read_table(spark, path).count() == 9
    sinks.publish(spark.range(2), path)
    assert sinks.read_table(spark, path).count() == 2


def test_a_publication_that_fails_keeps_the_earlier_one(spark, tmp_path):
    source, out = data_dir("sf0.001"), str(tmp_path / "published")
    jobs.publish_tables(spark, source, out)
    before = spark_rows(sinks.read_table(spark, f"{out}/entries").groupBy("year").count())
    broken = str(tmp_path / "athletes.parquet")
    spark.read.parquet(f"{source}/athletes.parquet").withColumn("height", F.lit("tall")).write.parquet(broken)
    with pytest.raises(Exception):
        jobs.publish_tables(spark, SourceTables(spark, source, paths={"athletes": broken}), out)
    assert sorted(spark_rows(sinks.read_table(spark, f"{out}/entries").groupBy("year").count())) == sorted(before)


def test_a_store_whose_first_filling_stopped_is_filled_again(spark, tmp_path):
    source, out = data_dir("sf0.001"), str(tmp_path / "store")
    whole = jobs.replace_editions(spark, source, str(tmp_path / "other")).count()
    # What a stopped first run leaves: some years and no sign that all are there.
    jobs.publish_entries(spark, source, str(tmp_path / "all")).where("year < 1950").write.partitionBy("year").parquet(
        f"{out}/entries")
    assert jobs.replace_editions(spark, source, out).count() == whole


def test_bucketed_tables_are_written_where_their_rows_are(spark, tmp_path):
    rows = spark.range(0, 300, 1, 3).select((F.col("id") % 50).alias("key"))
    sinks.save_bucketed_table(rows, "written_in_place", "key", 2, f"{tmp_path}/bucketed")
    assert sorted(spark_rows(spark.table("written_in_place"))) == sorted(spark_rows(rows))
    assert len(list((tmp_path / "bucketed").glob("*.parquet"))) == 3 * 2
