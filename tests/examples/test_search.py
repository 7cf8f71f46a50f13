"""Tests for log search, pattern extraction and rate anomaly detection."""

import math

import pytest

from tests.builders import at, doc

HOUR = 3600


@pytest.mark.parametrize("name", ["search_logs", "indexed_search"])
def test_search_returns_latest_matches_first(answer, name):
    rows = [
        (None, "disk full"),
        (5, "Full: DISK"),
        (5, "disk full"),
        (900, "disk"),
        (-99, "disk full"),
    ]
    docs = [doc(second, text, doc_id=n) for n, (second, text) in enumerate(rows)]
    searches = [
        {"search_id": 1, "query_text": "full disk, full"},
        {"search_id": 2, "query_text": "disk", "end_time": at(900), "max_hits": 1},
    ]
    columns = "search_id hit_rank doc_id message total_hits"
    assert answer(name, columns, syslog_docs=docs, saved_searches=searches) == [
        (1, 1, 1, "Full: DISK", 4),
        (1, 2, 2, "disk full", 4),
        (1, 3, 4, "disk full", 4),
        (1, 4, 0, "disk full", 4),
        (2, 1, 1, "Full: DISK", 3),
    ]


def test_search_ranked(answer):
    docs = [
        doc(0, text, doc_id=n)
        for n, text in enumerate(["a b", "A a c", "b a", "d", "!", None])
    ]
    searches = [{"query_text": "a A", "max_hits": 1, "agent_ip": "ignored"}]
    idf = math.log(1 + 1.5 / 3.5)
    hits = answer(
        "search_ranked",
        "hit_rank doc_id score",
        syslog_docs=docs,
        saved_searches=searches,
    )
    assert hits == [
        (1, 1, pytest.approx(idf * 4.4 / 3.65)),
        (2, 0, pytest.approx(idf)),
        (3, 2, pytest.approx(idf)),
    ]


def test_log_patterns(answer):
    docs = [doc(9, " pid=7\tended", doc_id=2), doc(None, "x1  ended ", None, doc_id=1)]
    docs += [doc(0, "٣ Ended", doc_id=3), doc(0, " \t", doc_id=4)]
    columns = "log_pattern n_docs n_hosts first_seen example_doc_id"
    assert answer("log_patterns", columns, syslog_docs=docs) == [
        ("<*> ended", 2, 1, at(9), 1),
        ("٣ Ended", 1, 1, at(0), 3),
    ]


def test_log_rate_anomalies(answer):
    counts = {
        "edge": {0: 95, 24: 20},
        "usual": {0: 96, 24: 20},
        "young": {23: 50},
        "few": {30: 19},
    }
    counts["forgotten"] = {0: 200, 25: 20}
    docs = [
        doc(hour * HOUR + 1, None, host)
        for host in counts
        for hour, count in counts[host].items()
        for _ in range(count)
    ]
    assert answer(
        "log_rate_anomalies", "agent_ip n_docs prior_docs", syslog_docs=docs
    ) == [
        ("edge", 20, 95),
        ("forgotten", 20, 0),
    ]
