"""Mine log templates from the archive, including variable tokens that contain no digits.

Masking digits still leaves one pattern per user or service name. Patterns from the same template
share its fixed tokens, so those are frequent at their position while each variable token is rare.
Patterns are grouped by their frequent tokens, and a position with several distinct tokens within a
group is treated as variable. Grouping is hash-based, which avoids pairwise comparisons.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    array_remove,
    ceil,
    coalesce,
    col,
    collect_list,
    count_distinct,
    element_at,
    get,
    lit,
    posexplode,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from fleetsentry.functions.rows import prevent_inlining
from fleetsentry.functions.text import WILDCARD, masked, tokens
from fleetsentry.operators.joins import lookup_join, salted_join
from fleetsentry.operators.lineage import materialize


def _message_pattern() -> Column:
    return coalesce(masked("message"), lit("")).alias("pattern")


def _wildcard_mask(template_col: str) -> Column:
    return transform(split(template_col, " "), lambda word: word == WILDCARD)


def _mask_variable_tokens(words: Column, is_variable: Column) -> Column:
    def mask_token(word: Column, should_mask: Column) -> Column:
        return when(should_mask, WILDCARD).otherwise(word)

    return array_join(zip_with(words, is_variable, mask_token), " ")


def learn_templates(
    docs: DataFrame, min_variants: int = 3, fixed_percent: int = 40
) -> DataFrame:
    """Return the mined templates as `template`. A pattern that matches none is its own template.

    A position needs `min_variants` distinct tokens to be variable, so 'Failed password' and
    'Accepted password' are not merged. At least `fixed_percent` of a template's tokens are fixed.
    """
    patterns = materialize(docs.select(_message_pattern()).distinct())
    grouped_patterns = materialize(
        _group_patterns(patterns, min_variants, fixed_percent)
    )
    sorted_flags = sort_array(collect_list(struct("place", "is_variable")))
    variable_masks = (
        grouped_patterns.select("group", posexplode("words").alias("place", "word"))
        .groupBy("group", "place")
        .agg((count_distinct("word") >= min_variants).alias("is_variable"))
        .groupBy("group")
        .agg(sorted_flags["is_variable"].alias("is_variable"))
        .filter(array_contains("is_variable", True))
    )
    template = _mask_variable_tokens(col("words"), col("is_variable")).alias("template")
    return (
        salted_join(grouped_patterns, variable_masks, ["group"], ["words"])
        .select(template)
        .distinct()
    )


def assign_templates(docs: DataFrame, templates: DataFrame) -> DataFrame:
    """Assign a template to each document, including unseen ones, and extract its `parameters`.

    Null and blank messages map to the empty template.
    """
    doc_patterns = docs.select("doc_id", "message", _message_pattern())
    best_matches = materialize(
        _match_best_templates(doc_patterns.select("pattern").distinct(), templates)
    )
    parameters = F.filter(
        tokens("message"), lambda _, position: get("is_variable", position)
    )
    return (
        lookup_join(doc_patterns, best_matches, ["pattern"], ["doc_id"], "left")
        .withColumn("template", coalesce("template", "pattern"))
        .withColumn("is_variable", prevent_inlining(_wildcard_mask("template")))
        .select(
            "doc_id",
            xxhash64("template").alias("template_id"),
            "template",
            coalesce(parameters, array()).alias("parameters"),
        )
    )


def _group_patterns(
    patterns: DataFrame, min_variants: int, fixed_percent: int
) -> DataFrame:
    """Return each candidate pattern's `words`, with a hash of its frequent tokens as `group`.

    A token's support is the number of same-length patterns that contain it at that position. The
    support reached by `fixed_percent` of a pattern's tokens bounds how many patterns its template
    can cover. Tokens with more than half of that support are considered frequent.
    """
    words = split("pattern", " ")
    join_keys = ["length", "place", "word"]
    token_positions = patterns.select(
        xxhash64("pattern").alias("id"),
        size(words).alias("length"),
        words.alias("words"),
    ).select("id", "length", posexplode("words").alias("place", "word"))
    support_counts = (
        token_positions.filter(col("word") != WILDCARD)
        .groupBy(join_keys)
        .count()
        .filter("count > 1")
    )
    entry = struct("place", "word", zeroifnull("count").alias("support"))
    n_fixed = ceil(size("entries") * fixed_percent / 100).cast("int")
    support_bound = element_at(sort_array("entries.support", asc=False), n_fixed)
    is_rare = transform("entries.support", lambda support: 2 * support <= col("reach"))
    return (
        salted_join(token_positions, support_counts, join_keys, ["id"], "left")
        .groupBy("id")
        .agg(sort_array(collect_list(entry)).alias("entries"))
        .withColumns(
            {"words": col("entries.word"), "reach": prevent_inlining(support_bound)}
        )
        .filter(col("reach") >= min_variants)
        .select(
            "words",
            xxhash64(_mask_variable_tokens(col("words"), is_rare)).alias("group"),
        )
    )


def _match_best_templates(patterns: DataFrame, templates: DataFrame) -> DataFrame:
    """Return the most general matching `template` for each `pattern` that has a match.

    Applies each wildcard mask from templates of the same length, then joins on the masked pattern.
    """
    wildcard_masks = (
        templates.select(_wildcard_mask("template").alias("is_variable"))
        .distinct()
        .withColumn("length", size("is_variable"))
        .withColumn("n_fixed", size(array_remove("is_variable", True)))
    )
    masked_pattern = _mask_variable_tokens(split("pattern", " "), col("is_variable"))
    pattern_lengths = patterns.select(
        "pattern", size(split("pattern", " ")).alias("length")
    )
    return (
        salted_join(pattern_lengths, wildcard_masks, ["length"], ["pattern"])
        .select("pattern", "n_fixed", masked_pattern.alias("template"))
        .join(templates, "template", "left_semi")
        .groupBy("pattern")
        .agg(F.min(struct("n_fixed", "template"))["template"].alias("template"))
    )
