"""Tests for bulk export round trips and the error bounds of approximate distinct counts."""

import json

import pytest

from fleetsentry.jobs import bulk_export, queries
from tests.builders import write_input_file, doc, table
from tests.comparison import collect_rows, query_duckdb, collect_sorted_values


def test_bulk_export_round_trips_all_documents(spark, any_data_dir):
    docs = {
        row.pop("doc_id"): row for row in query_duckdb(any_data_dir, "FROM syslog_docs")
    }

    exported = collect_rows(queries.bulk_index_export(spark, any_data_dir))

    assert sorted(row["doc_id"] for row in exported) == sorted(docs)
    for row in exported:
        fields = docs[row["doc_id"]]
        event_time = fields.pop("event_time")
        fields["@timestamp"] = event_time and event_time.strftime(
            "%Y-%m-%dT%H:%M:%S.%fZ"
        )
        assert (
            row["action_line"]
            == '{"index":{"_index":"logs","_id":"%d"}}' % row["doc_id"]
        )
        assert json.loads(row["source_line"]) == {
            k: v for k, v in fields.items() if v is not None
        }
        assert (row["timestamp_text"], row["message"]) == (
            fields["@timestamp"],
            fields["message"],
        )


def test_messages_cannot_split_or_inject_bulk_line_pairs(spark, tmp_path):
    # Synthetic message that imitates a bulk action line.
    text = 'x\r\n{"index":{"_index":"logs","_id":"0"}}\n\t😀'
    path = tmp_path / "bulk"
    docs = table(spark, "syslog_docs", [doc(0, text)] * 7).coalesce(1)

    bulk_export.export_bulk_files(
        bulk_export.serialize_syslog_documents(docs), str(path), docs_per_file=3
    )

    contents = [file.read_bytes() for file in path.glob("load=*/part-*")]
    assert sorted(content.count(b"\n") for content in contents) == [2, 6, 6]
    assert all(content.endswith(b"\n") for content in contents)
    lines = collect_sorted_values(
        bulk_export.read_bulk_files(spark, str(path)), "source_line"
    )
    assert [json.loads(line)["message"] for line in lines] == [text] * 7


def test_incremental_export_appends_only_new_documents(spark, tmp_path):
    for doc_id in (1, 2):
        write_input_file(tmp_path, "syslog_docs", [doc(0, "text", doc_id=doc_id)])
        exported_df = queries.bulk_index_export(
            spark, str(tmp_path), f"{tmp_path}/bulk"
        )
    assert collect_sorted_values(exported_df, "doc_id") == [1, 2]


def test_approx_distinct_counts_are_within_five_percent(spark, any_data_dir):
    sql = """
        SELECT event_type, coalesce(day, 'all') AS span, count(*), count(DISTINCT source_ip),
            count(DISTINCT user_name)
        FROM (SELECT *, event_time::DATE::VARCHAR AS day FROM telemetry)
        WHERE event_type IN ('auth_failure', 'auth_success') AND day IS NOT NULL
        GROUP BY event_type, ROLLUP (day) ORDER BY ALL
    """
    exact_counts = [tuple(row.values()) for row in query_duckdb(any_data_dir, sql)]

    result_df = queries.approx_distinct_sources(spark, any_data_dir)

    for actual, expected in zip(
        collect_sorted_values(result_df, *result_df.columns), exact_counts, strict=True
    ):
        assert actual[:3] == expected[:3]
        assert actual[3:] == pytest.approx(expected[3:], rel=0.05, abs=2)
