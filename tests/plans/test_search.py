"""Tests for saved search filters and limits."""

import pytest

from fleetsentry.plans.search.matching import search_logs, get_latest_hit_minutes
from tests.builders import at, doc, table
from tests.comparison import collect_sorted_values


def test_search_filters_reject_nulls_and_large_limits_are_supported(spark):
    docs = [doc(second, "Disk ERROR on sda") for second in range(1200)]
    docs += [doc(None, "error: disk", None), doc(0, "diskerror"), doc(0, None)]
    searches = [
        {"search_id": 1, "query_text": "error, DISK error", "max_hits": 1100},
        {"search_id": 2, "query_text": "disk", "start_time": at(5), "end_time": at(8)},
        {"search_id": 3, "query_text": "disk", "agent_ip": "10.0.0.1"},
        {"search_id": 4, "query_text": "disk", "max_hits": 0},
        {"search_id": 5, "query_text": "***"},
    ]

    hits = search_logs(
        table(spark, "syslog_docs", docs), table(spark, "saved_searches", searches)
    )

    hit_counts = hits.groupBy("search_id", "total_hits").count()
    assert collect_sorted_values(hit_counts, *hit_counts.columns) == [
        (1, 1201, 1100),
        (2, 3, 3),
        (3, 1200, 10),
    ]
    assert collect_sorted_values(hits.filter("hit_rank = 1"), "event_time") == [
        at(7),
        at(1199),
        at(1199),
    ]


@pytest.mark.parametrize("n_hits", [1000, 100_000])
def test_stored_row_count_does_not_grow_with_hit_count(spark, n_hits):
    hits = spark.range(n_hits).selectExpr(
        "1 AS search_id", "10 AS max_hits", "id div 4 AS minute"
    )
    assert (
        collect_sorted_values(get_latest_hit_minutes(hits), "total_hits")
        == [n_hits] * 3
    )
