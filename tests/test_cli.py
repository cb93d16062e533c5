"""The command line lists the jobs and runs one."""

from __future__ import annotations

import os
import tempfile

from conftest import data_dir
from podium.__main__ import available_jobs, main


def test_lists_every_job(capsys):
    assert main(["list"]) == 0
    listed = {line.split()[0] for line in capsys.readouterr().out.splitlines()}
    assert {"medal_table", "publish_tables", "report_bundle"} <= listed
    assert listed == set(available_jobs())


def test_runs_a_job_and_writes_its_result(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="podium-cli-"), "table")
    assert main(["medal_table", data_dir("sf0.001"), "--year", "1996", "--medal", "G",
                 "--write", out]) == 0
    assert spark.read.parquet(out).columns == ["noc", "medals"]


def test_jobs_accept_a_described_delivery(spark):
    from podium import jobs
    from podium.sources.tables import SourceTables
    folder = data_dir("sf0.001")
    described = SourceTables(spark, folder)
    assert (sorted(map(tuple, jobs.medal_table(spark, described, year=1996).collect()))
            == sorted(map(tuple, jobs.medal_table(spark, folder, year=1996).collect())))


def test_strict_append_refuses_unreadable_measurements(spark):
    import pytest
    from podium import jobs
    folder = data_dir("sf0.001")
    assert jobs.append_late_editions(spark, folder).count() > 0
    with pytest.raises(Exception):
        jobs.append_late_editions(spark, folder, strict=True).collect()
