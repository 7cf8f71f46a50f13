"""Tests for building the search index: shuffle placement, file layout and edge-case documents."""

import pyarrow.parquet as pq
import pytest

from fleetsentry.jobs import search_index
from fleetsentry.session import default_settings
from tests.builders import at, doc, table
from tests.comparison import collect_sorted_values


def test_postings_are_generated_after_single_shuffle(
    spark, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(search_index, "append_once", lambda df, *_: df.explain())

    search_index.index_documents(
        table(spark, "syslog_docs", [doc(0, "a b")]), f"{tmp_path}/index"
    )

    after_shuffle, before_shuffle = capsys.readouterr().out.split("Exchange")
    assert "Generate" in after_shuffle
    assert "Generate" not in before_shuffle


def test_file_count_grows_with_term_count_and_files_are_sorted(spark, tmp_path):
    def index_and_count_files(n_terms: int) -> int:
        docs = [doc(0, " ".join(map(str, range(n_terms))))] * 100
        path = tmp_path / str(n_terms)
        with default_settings(
            spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k"}
        ):
            search_index.index_documents(table(spark, "syslog_docs", docs), str(path))
        return len(list(path.rglob("*.parquet")))

    assert (
        1
        == index_and_count_files(1)
        < index_and_count_files(50)
        < index_and_count_files(150)
    )
    for file in tmp_path.rglob("*.parquet"):
        rows = pq.ParquetFile(file).read().to_pylist()
        postings = [(row["shard"], row["term"], row["doc_id"]) for row in rows]
        assert postings == sorted(postings)


def test_appends_to_index_partitioned_by_shard(spark, tmp_path):
    docs = [doc(0, "a b", doc_id=1), doc(0, "b b", doc_id=2)]
    postings = search_index._build_postings(table(spark, "syslog_docs", docs[:1]))
    postings.write.parquet(f"{tmp_path}/load=first", partitionBy="shard")

    search_index.index_documents(table(spark, "syslog_docs", docs), str(tmp_path))

    term_stats = search_index.compute_term_statistics(
        search_index.read_postings(spark, str(tmp_path))
    )
    assert collect_sorted_values(term_stats, *term_stats.columns) == [
        ("a", 1, 1, 1, 1),
        ("b", 2, 3, 1, 2),
    ]


@pytest.mark.parametrize("earlier_loads", [[], [[]], [[doc(0, "", doc_id=4)]]])
def test_edge_case_documents_are_indexed_consistently_across_loads(
    spark, tmp_path, earlier_loads
):
    docs = [doc(0, "a A", doc_id=1)] * 2 + [doc(None, "É", None, doc_id=2)]
    docs += [doc(0, "b", doc_id=None), doc(0, None, doc_id=3), doc(0, " -- ", doc_id=4)]
    # Only the document with a null message is not recorded in the index, so it can be added later.
    updated_docs = [doc(0, "changed", doc_id=doc_id) for doc_id in range(1, 5)]
    for batch in (*earlier_loads, docs, updated_docs):
        search_index.index_documents(
            table(spark, "syslog_docs", batch), f"{tmp_path}/index"
        )

    postings = search_index.read_postings(spark, f"{tmp_path}/index")

    assert collect_sorted_values(
        postings, "term", "doc_id", "agent_ip", "event_time", "occurrences"
    ) == [
        ("a", 1, "10.0.0.1", at(0), 2),
        ("a", 1, "10.0.0.1", at(0), 2),
        ("b", None, "10.0.0.1", at(0), 1),
        ("changed", 3, "10.0.0.1", at(0), 1),
        ("é", 2, None, None, 1),
    ]
