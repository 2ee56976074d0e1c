import pytest

from guildbook.plans.bundles import export_servers, read_bundle
from guildbook.reports.messages import audit_report
from guildbook.sources.snapshot import Snapshot
from tests.support.tables import to_multiset, member, message, server, user

EXPECTED_FIRST_SERVER_USERS = {
    (1, "s1", 1, "u1", True, "Muted", ("Read",), 1, 2, 0): 1,
    (1, "s1", 2, "u2", True, None, None, 0, 0, 0): 1,
    (1, "s1", 3, "u3", False, None, None, 0, 0, 2): 1,
}


@pytest.fixture
def community(export):
    # Both deletions reference server 2, although the message belongs to server 1.
    deletion = {"message_id": 1, "deleted_of_id": 1, "deleted_by_id": 3, "server_id": 2}
    return export(
        users=[user(n) for n in (1, 2, 3, 4)],
        servers=[server(1), server(2), server(3, server_name="../a b=%")],
        users_in_servers=[
            member(*row) for row in ((1, 1, 1), (2, 1, 9), (99, 1), (4, 2), (4, 9))
        ],
        messages_in_servers=[
            message(1, 1, 1, is_deleted=True),
            *(
                message(*row)
                for row in ((2, None, 1), (3, 1, 2), (4, 1, 9), (5, 1, None))
            ),
        ],
        audit_logs=[
            {"id": 1, **deletion},
            {"id": 2, **deletion},
            {"id": 3, "message_id": 4},
        ],
    )


def test_exports_self_contained_bundle_per_server(spark, community, tmp_path):
    result_df = export_servers(spark, community, str(tmp_path))
    assert to_multiset(result_df.filter("server_id = 1")) == EXPECTED_FIRST_SERVER_USERS
    other_servers_df = result_df.filter("server_id > 1")
    assert to_multiset(other_servers_df, "user_id", "is_member") == {
        (1, False): 1,
        (4, True): 1,
    }

    bundle = read_bundle(spark, str(tmp_path), "s1")
    assert "password_hash" not in bundle["users"].columns
    assert to_multiset(bundle["messages_in_servers"], "id") == {(1,): 1, (2,): 1}
    assert to_multiset(bundle["users_in_servers"], "user_id") == {
        (1,): 1,
        (2,): 1,
        (99,): 1,
    }
    assert to_multiset(bundle["audit_logs"], "server_id") == {(2,): 2}
    assert to_multiset(bundle["server_members"]) == {(1, "s1", 1, "u1", "Muted"): 1}
    assert to_multiset(bundle["audit_report"]) == {(1, "s1", "u1", "u3", "m1"): 2}
    assert to_multiset(audit_report(spark, bundle)) == {(1, "u1", "u3", "m1"): 2}

    no_users_bundle = read_bundle(spark, str(tmp_path), "../a b=%")
    assert (no_users_bundle["servers"].count(), no_users_bundle["users"].count()) == (
        1,
        0,
    )
    assert read_bundle(spark, str(tmp_path), "S1")["users"].count() == 0


def test_filters_servers_by_exact_name(spark, community, tmp_path):
    names_df = spark.sql("SELECT explode(array('s1', 's1', 's2 ', NULL))")
    assert (
        to_multiset(export_servers(spark, community, names=names_df))
        == EXPECTED_FIRST_SERVER_USERS
    )
    assert export_servers(spark, community, str(tmp_path), "S1").collect() == []
    assert Snapshot.open(spark, str(tmp_path))["servers"].collect() == []
