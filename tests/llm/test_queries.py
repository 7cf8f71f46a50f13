"""Test the named corpus queries on the sample tables against reference results and held-out labels."""

import hashlib
import html
import os
import re
import zlib

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from fleetsentry.catalog import read_equivalent_sql
from fleetsentry.llm import queries
from fleetsentry.llm.corpus import VOCABULARY_FILE
from tests.comparison import assert_same_rows, collect_rows, collect_sorted_values
from tests.llm import test_embedding_dedup, test_simhash
from tests.llm.test_nearest import compute_recall
from tests.llm.test_packing import count_contiguous_sequences, encode_ids
from tests.llm.test_repeated_passages import reference_spans


@pytest.fixture(scope="module")
def folder(data_root):
    """Return the path of the dataset with nulls, falling back to the medium-sized dataset."""
    return str(data_root / ("odd" if (data_root / "odd").exists() else "sf0.01"))


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )


def table(folder: str, table_name: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(
        f"{folder}/{table_name}.parquet", columns=list(columns)
    ).sort_by(columns[0])
    return [tuple(row.values()) for row in arrow_table.to_pylist()]


def collect_all_values(df) -> list[tuple]:
    return collect_sorted_values(df, *df.columns)


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def test_bpe_round_trip(spark, folder, library):
    expected = []
    for doc_id, text in table(folder, "documents", "doc_id", "text"):
        token_ids = library.encode(text or "", add_special_tokens=False).ids
        decoded = library.decode(token_ids, skip_special_tokens=False).encode()
        expected.append(
            (doc_id, len(token_ids), sha256(encode_ids(token_ids)), sha256(decoded))
        )
    assert collect_all_values(queries.bpe_round_trip(spark, folder)) == expected


def test_simhash_groups(spark, folder):
    groups = test_simhash.plain_groups(table(folder, "documents", "doc_id", "text"))
    expected = sorted(
        (doc_id, f"{fingerprint:016x}", group_id)
        for doc_id, fingerprint, group_id in groups
    )
    assert collect_all_values(queries.simhash_groups(spark, folder)) == expected


def test_packed_sequences(spark, folder, library):
    expected = []
    for doc_id, text in table(folder, "documents", "doc_id", "text"):
        token_ids = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        for chunk_index, start in enumerate(range(0, len(token_ids), 2048)):
            chunk = token_ids[start : start + 2048]
            expected.append(
                (doc_id, chunk_index, start, len(chunk), zlib.crc32(encode_ids(chunk)))
            )
    packed_df = queries.packed_sequences(spark, folder)
    assert collect_all_values(packed_df.drop("sequence_id", "offset")) == expected
    min_sequences = sum(chunk[3] for chunk in expected) / 2048
    assert (
        count_contiguous_sequences(collect_rows(packed_df), 2048)
        <= 1.005 * min_sequences + 1
    )


def test_page_texts(spark, folder):
    expected = []
    for page_id, url, page_html in table(folder, "pages", "page_id", "url", "html"):
        article = (page_html or "").partition("<article>")[2].partition("</article>")[0]
        blocks = (
            html.unescape(block).split() for block in re.split("<[^>]*>", article)
        )
        text = "\n".join(" ".join(words) for words in blocks if words)
        expected.append((page_id, url, text, len(text)))
    assert collect_all_values(queries.page_texts(spark, folder)) == expected


def test_suffix_dedup(spark, folder):
    expected = []
    for (doc_id, text), spans in reference_spans(
        table(folder, "documents", "doc_id", "text")
    ).items():
        data = (text or "").encode()
        deduped = bytearray(data)
        for start, end in reversed(spans):
            del deduped[start:end]
        expected.append(
            (doc_id, len(data), len(data) - len(deduped), len(spans), sha256(deduped))
        )
    assert collect_all_values(queries.suffix_dedup(spark, folder)) == expected


def test_embedding_duplicates(spark, folder):
    rows = table(folder, "embeddings", "vec_id", "embedding", "label")
    expected = sorted(test_embedding_dedup.reference_groups(rows))
    assert collect_all_values(queries.embedding_duplicates(spark, folder)) == expected


def test_warc_round_trip(spark, folder):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{folder}/pages.parquet").create_view("pages")
        expected = (
            conn.sql(read_equivalent_sql(queries.warc_round_trip))
            .to_arrow_table()
            .to_pylist()
        )
    assert_same_rows(collect_rows(queries.warc_round_trip(spark, folder)), expected)


def test_nearest_vectors(spark, folder):
    vectors = [
        vector for _, vector in table(folder, "embeddings", "vec_id", "embedding")
    ]
    hits = collect_rows(queries.nearest_vectors(spark, folder))
    assert compute_recall(hits, vectors, range(0, len(vectors), 50)) >= 0.9


def held_out_accuracy(
    df, prediction_col: str, labels: dict, n_folds: int, test_fold: int
) -> float:
    rows = collect_rows(df)
    for row in rows:
        assert row["held_out"] == (
            zlib.crc32(str(row["doc_id"]).encode()) % n_folds == test_fold
        )
        assert 0 <= row["score"] <= 1
    test_rows = [
        row for row in rows if row["held_out"] and labels.get(row["doc_id"]) is not None
    ]
    return np.mean([row[prediction_col] == labels[row["doc_id"]] for row in test_rows])


def test_language_predictions(spark, folder):
    rows = table(folder, "documents", "doc_id", "text", "lang")
    labels = {doc_id: lang if text else "und" for doc_id, text, lang in rows}
    predictions_df = queries.language_predictions(spark, folder)
    assert held_out_accuracy(predictions_df, "lang_pred", labels, 4, 2) >= 0.98


def test_quality_scores(spark, folder):
    texts = dict(table(folder, "documents", "doc_id", "text"))
    labels = {
        doc_id: label
        for doc_id, label in table(folder, "labels", "doc_id", "quality")
        if texts[doc_id]
    }
    assert (
        held_out_accuracy(
            queries.quality_scores(spark, folder), "predicted", labels, 3, 1
        )
        >= 0.96
    )
