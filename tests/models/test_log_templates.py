"""Test that log template mining recovers known templates from synthetic messages."""

import random
import re

from fleetsentry.models import queries
from fleetsentry.models.log_templates import assign_templates, learn_templates
from tests.builders import doc, table
from tests.comparison import collect_rows, query_duckdb, collect_sorted_values

TEMPLATES = [
    "Failed password for <*> from <*>",
    "Accepted password for <*> from <*>",
    "moved <*> to <*> as <*> today",
    "link is down",
]
WORDS = ["ash", "birch", "cedar", "elm", "fir", "oak", "pine", "10.0.0.7"]


def test_recovers_templates_and_matches_unseen_parameters(spark):
    rng = random.Random(8)
    messages = [
        re.sub(r"<\*>", lambda _: rng.choice(WORDS), t) for t in TEMPLATES * 150
    ]
    templates = learn_templates(
        table(spark, "syslog_docs", [doc(0, message) for message in messages])
    )
    unseen = [template.replace("<*>", "yew") for template in TEMPLATES] + [
        "job 7 ended",
        " ",
        None,
    ]

    assigned_df = assign_templates(
        table(spark, "syslog_docs", [doc(0, t) for t in unseen]), templates
    )

    actual = [
        template
        for _, template in collect_sorted_values(assigned_df, "doc_id", "template")
    ]
    assert actual == [*TEMPLATES, "job <*> ended", "", ""]


def test_template_and_parameters_reconstruct_each_message(spark, any_data_dir):
    messages = {
        row["doc_id"]: row["message"]
        for row in query_duckdb(any_data_dir, "FROM syslog_docs")
    }

    assigned = collect_rows(queries.log_template_mining(spark, any_data_dir))

    assert sorted(row["doc_id"] for row in assigned) == sorted(messages)
    for row in assigned:
        parameters = iter(row["parameters"])
        tokens = [
            next(parameters) if token == "<*>" else token
            for token in row["template"].split(" ")
        ]
        assert " ".join(tokens) == " ".join(
            re.findall("[^ \t]+", messages[row["doc_id"]] or "")
        )
    assert len({row["template_id"] for row in assigned}) < len(messages) / 50
