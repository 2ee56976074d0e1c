"""Query plan tests for the case where no table is small enough to broadcast."""

import re

import pytest

from guildbook.analytics import feeds
from guildbook.distributed.workspace import materialize
from guildbook.jobs import all_jobs
from guildbook.operators.moderation import check_roles
from guildbook.plans.steps import DELETIONS
from guildbook.reports.messages import audit_report
from guildbook.sources.output import Output
from guildbook.sources.snapshot import Snapshot

READ_ONLY_JOBS = {
    name: job
    for name, job in all_jobs().items()
    if job.__module__.split(".")[1] in ("reports", "audits", "analytics")
}
JOBS_READING_TEXT = {
    "message_feed",
    "audit_report",
    "direct_message_inbox",
    "check_stored_rows",
}


@pytest.fixture(scope="module")
def large(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold", 0
    )
    return session


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_plan_avoids_cross_joins_python_udfs_and_unused_text(
    large, sample_export, plan_of, name
):
    plan = plan_of(READ_ONLY_JOBS[name](large, sample_export))
    assert not re.search("CartesianProduct|BroadcastNestedLoopJoin|EvalPython", plan)
    assert bool(re.search(r"ReadSchema: .*\bmessage:", plan)) == (
        name in JOBS_READING_TEXT
    )


def test_small_batch_applies_bloom_filter_before_shuffle(large, sample_export, plan_of):
    snapshot = Snapshot.open(large, sample_export)
    batch_df = materialize(DELETIONS.pending(snapshot))
    snapshot = snapshot.with_tables({DELETIONS.outcomes: batch_df.limit(5)})
    plan = plan_of(check_roles(snapshot, DELETIONS.unseen(snapshot, batch_df, since=0)))
    assert re.search(r"might_contain\(.*xxhash64\(id#", plan)


def test_home_feed_limits_rows_per_server_before_shuffle(
    large, sample_export, monkeypatch, capsys
):
    monkeypatch.setattr(feeds, "materialize", lambda df: df.explain() or df)
    feeds.home_feed(large, sample_export)
    plan_above_scan = capsys.readouterr().out.partition("FileScan")[0]
    plan_below_shuffle = plan_above_scan.rpartition("hashpartitioning(server_id")[2]
    assert re.search("WindowGroupLimit .* Partial", plan_below_shuffle)


def test_audit_report_semi_joins_messages_before_shuffle(large, sample_export, capsys):
    audit_report(large, sample_export).explain()
    plan_above_scan = re.split(
        r"FileScan parquet \[[^]]*\bmessage#", capsys.readouterr().out
    )[0]
    assert re.search(
        "BroadcastHashJoin .* LeftSemi", plan_above_scan.rpartition("Exchange")[2]
    )


def test_key_filter_is_pushed_down_to_every_patch(large, plan_of):
    target = Output(large, None)
    for version in range(3):
        target.upsert(
            "state", large.range(5).selectExpr("id", f"{version} AS n"), ["id"]
        ).publish()
    plan = plan_of(target.snapshot["state"].filter("id > 2"))
    scans = re.findall(r"PushedFilters: .*|ReadSchema", plan)
    assert (
        sum("GreaterThan(id,2)" in line for line in scans)
        == scans.count("ReadSchema")
        == 4
    )
