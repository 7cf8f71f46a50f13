"""Test that each corpus pipeline stage removes only the injected records it targets."""

import random

import corpus_pipeline
from fleetsentry.operators.lineage import materialize
from tests.comparison import collect_rows
from tests.llm.tables import (
    junk,
    preserves_clashing_columns,
    prose,
    with_clashing_columns,
)
from tests.llm.test_packing import count_contiguous_sequences

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
JUNK_DOC_IDS = range(100, 130)
LETTERLESS, COPY, NEAR_COPY, QUOTING, LONG, NULL, EMPTY = range(200, 207)


def write_tables(spark, folder, texts: list[tuple], labels: list[tuple]) -> None:
    rows = [
        (doc_id, text, "north" if doc_id else None, None, len(text or ""))
        for doc_id, text in texts
    ]
    docs_df = with_clashing_columns(
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA), "score", "spans", "ids"
    )
    docs_df.write.parquet(str(folder / "documents.parquet"))
    labels = spark.createDataFrame(labels, "doc_id long, quality int")
    labels.write.parquet(str(folder / "labels.parquet"))


def test_each_stage_produces_expected_output(spark, tmp_path):
    rng = random.Random(19)
    clean = {doc_id: prose(rng, 400) for doc_id in range(60)} | {
        LONG: prose(rng, 40_000)
    }
    clean[None] = prose(rng, 50)
    unique_suffix = f"|{prose(rng, 300)}"
    injected = {doc_id: junk(rng, doc_id) for doc_id in JUNK_DOC_IDS} | {
        LETTERLESS: ", ".join(map(str, range(300))),
        COPY: clean[1],
        NEAR_COPY: f"{clean[2]} dal",
        QUOTING: clean[3][:600] + unique_suffix,
        NULL: None,
        EMPTY: "",
    }
    texts = [*clean.items(), *injected.items(), (4, clean[4])]
    write_tables(
        spark,
        tmp_path,
        texts,
        [(doc_id, int(doc_id not in JUNK_DOC_IDS)) for doc_id, _ in texts],
    )

    docs_df = spark.read.parquet(str(tmp_path / "documents.parquet"))
    input_dtypes, results = docs_df.dtypes, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes and preserves_clashing_columns(
            collect_rows(docs_df)
        )
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)))
        results.append(collect_rows(docs_df))

    quality_ids, language_ids, deduped_ids, trimmed_ids, packed_ids = (
        {r["doc_id"] for r in rows} for rows in results
    )
    assert quality_ids >= {
        *clean,
        COPY,
        NEAR_COPY,
        QUOTING,
        LETTERLESS,
    } and quality_ids.isdisjoint(JUNK_DOC_IDS)
    assert language_ids == {*clean, COPY, NEAR_COPY, QUOTING}
    assert deduped_ids == trimmed_ids == packed_ids == {*clean, QUOTING} and len(
        results[2]
    ) == len(deduped_ids)
    assert {row["doc_id"]: row["text"] for row in results[3]} == clean | {
        QUOTING: unique_suffix
    }
    assert all(row["n_chars"] == len(row["text"]) for row in results[3])
    assert count_contiguous_sequences(results[4], 2048) < len(results[4])


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    write_tables(spark, tmp_path, [], [])
    assert collect_rows(corpus_pipeline.run(spark, str(tmp_path))) == []
