"""Tests for the storage location and cleanup of intermediate results."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from guildbook.distributed.workspace import (
    run_concurrently,
    materialize,
    new_scratch_path,
    temporary_steps,
)
from guildbook.graph.friendships import friend_components


def make_fake_cluster_session(conf):
    context = SimpleNamespace(
        master="yarn", applicationId="app-1", getCheckpointDir=lambda: None
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_scratch_path_uses_cluster_checkpoint_dir():
    session = make_fake_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    assert new_scratch_path(session, "step").startswith("hdfs:///shared/app-1/step-")


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(make_fake_cluster_session({}), "step")


def test_temporary_steps_removes_only_results_created_in_context(spark):
    def check_files_exist(dfs):
        return [Path(urlparse(df.inputFiles()[0]).path).exists() for df in dfs]

    dfs = [materialize(spark.range(1))]
    with temporary_steps(spark):
        dfs += run_concurrently(
            spark, (materialize, spark.range(2)), (materialize, spark.range(3))
        )
        assert check_files_exist(dfs) == [True, True, True]
    assert check_files_exist(dfs) == [True, False, False]


def test_iterative_job_cleans_up_intermediate_results(spark, sample_export):
    scratch_dir = Path(urlparse(new_scratch_path(spark, "any")).path).parent
    paths_before = set(scratch_dir.glob("*"))
    result_df = friend_components(spark, sample_export)
    assert set(scratch_dir.glob("*")) - paths_before == {
        Path(urlparse(result_df.inputFiles()[0]).path).parent
    }


def test_small_result_materializes_to_one_file_without_aqe_coalescing(
    spark, sample_export
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    users_df = session.read.parquet(f"{sample_export}/users.parquet")
    assert len(materialize(users_df.groupBy("id").count()).inputFiles()) == 1
