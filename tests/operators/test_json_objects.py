"""Test strict JSON parsing against Python's json module."""

import json
import random

from pyspark.sql.functions import col, to_json

from fleetsentry.operators.json_objects import with_json_object
from tests.builders import make_df
from tests.comparison import collect_rows

# Synthetic edge cases, including deliberately malformed JSON.
EDGE_CASE_JSON = [
    "{}",
    ' \t{"a" : [1, {"b": null}]}\r\n',
    '{"a":1,"a":"last","n":{"c":1,"c":2}}',
    '{"a":1} tail',
    '{"a":1}{"a":2}',
    '{"a":1},{"a":2}',
    '{"a":1},0]',
    '{"a":1}]',
    '{"a":[1',
    '{"a":"x\t}',
    "{'a':1}",
    '{"a":NaN}',
    '{"a":01}',
    '{"a":1,}',
    '[{"a":1}]',
    '"text"',
    "null",
    "3",
    "",
]


def parse_strict_json_object(text: str) -> dict | None:
    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        value = json.loads(text, parse_constant=reject_constant)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def test_parsing_matches_strict_reference_parser(spark):
    rng = random.Random(1)
    valid_json = '{"a":"x\\"y","b":[1,2.5,{"c":true}],"d":null}'
    texts = list(EDGE_CASE_JSON)
    for _ in range(1500):
        offset = rng.randrange(len(valid_json) + 1)
        length = rng.randrange(3)
        texts.append(
            valid_json[:offset]
            + rng.choice('{}[]",: 1\\')
            + valid_json[offset + length :]
        )
    input_df = make_df(spark, "text string", [(text,) for text in texts])

    parsed_df = with_json_object(input_df, "o", col("text"))

    for row in collect_rows(parsed_df.select("text", to_json("o").alias("found"))):
        assert (row["found"] and json.loads(row["found"])) == parse_strict_json_object(
            row["text"]
        ), row


def test_filters_do_not_reparse_json(spark, capsys):
    parsed_df = with_json_object(
        make_df(spark, "text string", [("{}",)]), "o", col("text")
    )
    parsed_df.filter("o IS NOT NULL AND variant_get(o, '$.a', 'int') > 1").explain()
    assert capsys.readouterr().out.count("parseJson") == 1
