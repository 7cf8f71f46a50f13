"""Tests for byte-pair encoding and decoding, using the tokenizers library as the reference."""

import json
import os
import random
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import lit, repeat, substring
from tokenizers import Tokenizer

from fleetsentry.llm.bpe import SHORT_WORD_BYTES, BytePairCodec, count_ids
from tests.comparison import collect_rows
from tests.llm.tables import (
    documents,
    preserves_clashing_columns,
    prose,
    with_clashing_columns,
)

WORDS = "word_bpe_49k.json"
BYTES = "byte_bpe_50k.json"
FRAGMENTS = [
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "'s",
    "'LL",
    " ",
    "\n",
    "ΑΣ",
    "é",
    "İ",
    "中",
    "😀",
]


def get_tokenizer_path(name: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


def make_edge_case_texts() -> list[str | None]:
    rng = random.Random(1)
    pool = [*map(chr, range(0x250)), *FRAGMENTS * 12, " ", "\u3000", "\ufeff"]
    random_texts = [
        "".join(rng.choices(pool, k=rng.randrange(40))) for _ in range(1500)
    ]
    tied_merge_texts = [
        "a" * n for n in range(SHORT_WORD_BYTES - 2, SHORT_WORD_BYTES + 3)
    ]
    long_texts = ["ab" * 20_000, "中文" * 500, prose(rng, 60_000)]
    return [
        None,
        "",
        " \t\r\n",
        "same",
        "same",
        *random_texts,
        *tied_merge_texts,
        *long_texts,
    ]


@pytest.mark.parametrize("name", [WORDS, BYTES])
def test_encode_and_decode_match_reference_tokenizer(spark, name):
    codec = BytePairCodec.from_file(name)
    reference = Tokenizer.from_file(str(get_tokenizer_path(name)))
    encoded_df = documents(spark, list(enumerate(make_edge_case_texts()))).withColumn(
        "ids", codec.encode("text")
    )
    rows = collect_rows(
        encoded_df.withColumns({"decoded": codec.decode("ids"), "n": count_ids("ids")})
    )

    assert len(rows) == len(make_edge_case_texts())
    for row in rows:
        expected = reference.encode(row["text"] or "", add_special_tokens=False).ids
        assert np.frombuffer(row["ids"], "<u4").tolist() == expected, repr(row["text"])
        assert row["n"] == len(expected)
        assert row["decoded"] == reference.decode(expected, skip_special_tokens=False)
        assert name == WORDS or row["decoded"] == (row["text"] or "")


def test_text_exceeding_slice_size_is_not_truncated(spark):
    codec = BytePairCodec.from_file(WORDS)
    text = repeat(lit("the cat "), 700_000)
    assert spark.range(1).select(count_ids(codec.encode(text))).first()[0] == 1_400_000


def test_invalid_utf8_is_replaced_on_encode_and_decode(spark):
    codec = BytePairCodec.from_file(BYTES)
    invalid_utf8 = codec.decode(codec.encode(lit(b"a\xffb").cast("string")))
    truncated_char = codec.decode(substring(codec.encode(lit("😀")), 1, 4))
    decoded_null = codec.decode(lit(None).cast("binary"))
    actual = spark.range(1).select(invalid_utf8, truncated_char, decoded_null).first()
    assert tuple(actual) == ("a�b", "�", "")


def test_encode_handles_empty_input_and_preserves_other_columns(spark):
    ids = BytePairCodec.from_file(WORDS).encode("text")
    assert collect_rows(documents(spark, []).select(ids)) == []
    df = with_clashing_columns(documents(spark, [(1, "a")]), "ids")
    assert preserves_clashing_columns(collect_rows(df.withColumn("ids", ids)))


def test_rejects_unsupported_tokenizer_definition():
    definition = json.loads(get_tokenizer_path(WORDS).read_text(encoding="utf-8"))
    definition["model"]["dropout"] = 0.1
    with pytest.raises(ValueError, match="plain byte-level"):
        BytePairCodec(definition)
