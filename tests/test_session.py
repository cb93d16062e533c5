"""Session sizing and the shared work folder."""

from __future__ import annotations

import os

from podium.session import scale_settings, shuffle_partitions_for, work_dir

TB = 1024 ** 4


def test_shuffle_partitions_follow_input_size():
    assert shuffle_partitions_for(10) == 8
    assert shuffle_partitions_for(100 * TB) == 100 * TB // (128 * 1024 * 1024)
    conf = scale_settings(100 * TB)
    assert int(conf["spark.sql.shuffle.partitions"]) == 819200
    assert conf["spark.sql.adaptive.coalescePartitions.initialPartitionNum"] == "819200"


def test_work_dir_lives_under_the_checkpoint_directory(spark):
    root = spark.conf.get("spark.checkpoint.dir")
    path = work_dir(spark, "podium", "x")
    assert path.startswith(root) and path.endswith(os.path.join("podium", "x"))
