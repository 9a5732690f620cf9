"""Community detection iterations do not reshuffle the membership rows."""

import pytest

from playmart.operators.graphs import detect_communities
from tests.support import to_sorted_rows


@pytest.fixture
def memberships(spark):
    """Five communities of ten nodes; each group samples one community six times."""
    return spark.range(30_000).selectExpr(
        "string(id div 6 % 5 * 10 + pmod(xxhash64(id), 10)) AS node",
        "id div 6 AS `group`",
    )


def test_iterations_do_not_reshuffle_memberships(memberships, shuffles):
    with shuffles() as shuffled:
        result = detect_communities(memberships).collect()
    assert len({(int(row.node) // 10, row.community) for row in result}) == 5
    assert len({row.community for row in result}) == 5 and len(result) == 50
    assert shuffled.rows < 4 * 30_000


def test_communities_are_unchanged_without_broadcast(memberships, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    shuffle_join_df = detect_communities(memberships, replicated_nodes=0)
    assert to_sorted_rows(shuffle_join_df) == to_sorted_rows(
        detect_communities(memberships)
    )
