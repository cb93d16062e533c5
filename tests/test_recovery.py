"""Jobs that share a session, follow each other, or meet files that deviate."""

from __future__ import annotations

import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from podium import jobs
from podium.session import source_bytes, work_dir
from podium.sources.tables import SourceTables

SOURCE = data_dir("sf0.001")


def test_models_run_after_publishing_in_one_session(spark, tmp_path):
    jobs.publish_tables(spark, SOURCE, str(tmp_path / "published"))
    assert jobs.medal_likelihood_model(spark, SOURCE).where("medal_probability IS NULL").count() == 0
    assert jobs.gender_imputation_model(spark, SOURCE).where("confidence < 0.5").count() == 0


@pytest.mark.parametrize("change", ["rename", "reorder"])
def test_a_deviating_result_file_fails_the_job(spark, tmp_path, change):
    results = spark.read.parquet(f"{SOURCE}/results.parquet")
    other = (results.withColumnRenamed("medal", "medals") if change == "rename"
             else results.select(*reversed(results.columns)))
    landing = str(tmp_path / "results.parquet")
    results.coalesce(1).write.parquet(landing)
    other.coalesce(1).write.mode("append").parquet(landing)
    with pytest.raises(ValueError, match="do not match"):
        jobs.ingest_results(spark, str(tmp_path))
    with pytest.raises(ValueError, match="do not match"):
        jobs.stream_results_ingest(spark, str(tmp_path))


def test_publishing_ignores_an_earlier_publication(spark, tmp_path):
    old = str(tmp_path / "old")
    first = jobs.publish_entries(spark, SOURCE, old)
    first.limit(3).write.parquet(str(tmp_path / "short"))
    described = SourceTables(spark, SOURCE, published_entries=str(tmp_path / "short"))
    assert jobs.publish_entries(spark, described, str(tmp_path / "new")).count() == first.count()


def test_a_second_batch_keeps_the_years_of_the_first(spark, tmp_path):
    store, late = str(tmp_path / "store"), spark.read.parquet(f"{SOURCE}/late_entries.parquet")
    for year in (2020, 2024):
        path = str(tmp_path / f"late-{year}.parquet")
        late.where(F.col("year") == year).write.parquet(path)
        stored = jobs.replace_editions(spark, SourceTables(spark, SOURCE, paths={"late_entries": path}), store)
    assert {r["year"] for r in stored.where("year > 2018").select("year").distinct().collect()} == {2020, 2024}


def test_the_work_folder_is_the_configured_one(spark):
    assert work_dir(spark) == spark.conf.get("spark.checkpoint.dir")
    assert source_bytes(spark, SOURCE) > 100_000
