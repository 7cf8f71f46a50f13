"""Test that salted joins and size-aware broadcast joins match a regular join."""

import pytest

from fleetsentry.operators import joins
from tests.builders import make_df
from tests.comparison import assert_same_rows, collect_rows


@pytest.fixture
def sides(spark):
    facts_df = make_df(
        spark, "key string, id int", [("hot" if n % 3 else "x", n) for n in range(90)]
    )
    facts_df = facts_df.union(
        make_df(spark, "key string, id int", [(None, 90), ("twice", 91)])
    )
    lookup_rows = [("hot", 1), ("twice", 2), ("twice", 3), ("unused", 4), (None, 5)]
    return facts_df, make_df(spark, "key string, value int", lookup_rows)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("limit", [joins.BROADCAST_BYTES, 10])
def test_lookup_join_broadcasts_only_within_size_threshold(
    sides, how, limit, monkeypatch, capsys
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", limit)
    facts_df, lookup_df = sides

    joined_df = joins.lookup_join(facts_df, lookup_df, ["key"], ["id"], how)

    joined_df.explain(True)
    assert ("strategy=broadcast" in capsys.readouterr().out) == (limit > 10)
    assert_same_rows(
        collect_rows(joined_df), collect_rows(facts_df.join(lookup_df, "key", how))
    )


def test_salted_join_rejects_full_outer_join(sides):
    with pytest.raises(ValueError, match="full"):
        joins.salted_join(*sides, ["key"], ["id"], "full")
