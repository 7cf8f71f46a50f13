"""Extract tokens, numbers and search terms from log text."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    lit,
    lower,
    nullif,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    transform,
    when,
)

WILDCARD = "<*>"

_TOKEN_PATTERN = r"[^ \t]+"
_TERM_PATTERN = r"[\p{L}\p{N}]+"


def null_if_empty(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def tokens(text: Column | str) -> Column:
    """Split text on spaces and tabs into non-empty tokens."""
    return regexp_extract_all(text, lit(_TOKEN_PATTERN), 0)


def extract_program(command: Column | str) -> Column:
    """Return the first token of a command line, or null if it is blank."""
    return null_if_empty(regexp_extract(command, _TOKEN_PATTERN, 0))


def text_after(text: Column | str, marker: str) -> Column:
    """Return the substring after the first `marker`, or an empty string if it is not found."""
    return regexp_extract(text, f"(?s){re.escape(marker)}(.*)", 1)


def word_after(text: Column | str, marker: str) -> Column:
    """Return the substring between the first `marker` and the next space, or null if empty."""
    return null_if_empty(regexp_extract(text, f"{re.escape(marker)}([^ ]*)", 1))


def parse_unsigned_int(text: Column, data_type: str) -> Column:
    """Parse a digit-only string as `data_type`, returning null for other input or on overflow."""
    return when(text.rlike(r"\A[0-9]+\z"), text.try_cast(data_type))


def decimal_number(text: Column) -> Column:
    """Parse text like 7, 7. or 7.5 as a double. Signs, exponents and decimal commas yield null."""
    return when(text.rlike(r"\A[0-9]+(\.[0-9]*)?\z"), text.try_cast("double"))


def terms(text: Column | str) -> Column:
    """Extract lowercased alphanumeric search terms in order of appearance."""
    return transform(regexp_extract_all(text, lit(_TERM_PATTERN), 0), lower)


def term_count(text: Column | str) -> Column:
    """Count the search terms in the text."""
    return regexp_count(text, lit(_TERM_PATTERN))


def masked(text: Column | str) -> Column:
    """Replace tokens containing a digit with a wildcard, then join tokens with single spaces."""
    digit_token_pattern = r"(?<![^ \t])[^ \t0-9]*+[0-9][^ \t]*+"
    return array_join(tokens(regexp_replace(text, digit_token_pattern, WILDCARD)), " ")
