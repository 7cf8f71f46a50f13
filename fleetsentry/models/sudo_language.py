"""A character bigram language model for detecting unusual sudo commands across the fleet."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    count,
    inline,
    length,
    lit,
    log2,
    sha2,
    size,
    split,
    unhex,
    zeroifnull,
)

from fleetsentry.functions.rows import has_event_type, all_not_null
from fleetsentry.operators.joins import lookup_join


def get_sudo_calls(events: DataFrame) -> DataFrame:
    """Return sudo events that have a timestamp and a command of at least two characters."""
    sudo_events = events.filter(
        has_event_type("sudo_command") & all_not_null("event_time")
    )
    return sudo_events.filter(length("command") >= 2).select("event_time", "command")


def _explode_bigrams(commands: DataFrame, *keep: str) -> DataFrame:
    """Explode each command into (`character`, `next`) rows, with a null `next` in the last row."""
    next_chars = F.slice("character", 2, size("character")).alias("next")
    return commands.withColumn("character", split("command", "")).select(
        *keep, inline(arrays_zip("character", next_chars))
    )


def learn_bigram_counts(calls: DataFrame) -> DataFrame:
    """Count character bigrams in the distinct commands. A null `next` marks the end of a command.

    Commands are deduplicated so that a frequently run script does not dominate the model.
    """
    return (
        _explode_bigrams(calls.select("command").distinct())
        .groupBy("character", "next")
        .count()
    )


def score_commands(
    calls: DataFrame, bigram_counts: DataFrame, known_calls: DataFrame
) -> DataFrame:
    """Score each distinct command and flag whether it appears in `known_calls`.

    `surprise` is the mean surprisal in bits per bigram. Probabilities use add-one (Laplace)
    smoothing over the known characters plus one out-of-vocabulary symbol.
    """
    vocab_size = bigram_counts.select("character").distinct().count() + 1
    transition_counts = bigram_counts.filter(all_not_null("next"))
    context_counts = transition_counts.groupBy("character").agg(
        F.sum("count").alias("total")
    )
    # Key the exploded bigram rows by digest, since a command can be many kilobytes long.
    commands = (
        calls.groupBy("command")
        .agg(count("*").alias("n_events"))
        .withColumn("digest", unhex(sha2("command", 256)))
    )
    bigrams = _explode_bigrams(commands, "digest").filter(all_not_null("next"))
    bigrams = lookup_join(
        bigrams, transition_counts, ["character", "next"], ["digest"], "left"
    )
    bigrams = lookup_join(bigrams, context_counts, ["character"], ["digest"], "left")
    likelihood = (zeroifnull("count") + 1) / (zeroifnull("total") + vocab_size)
    scores = bigrams.groupBy("digest").agg(avg(-log2(likelihood)).alias("surprise"))

    known_commands = known_calls.select(
        "command", lit(True).alias("is_known")
    ).distinct()
    return (
        commands.join(known_commands, "command", "left")
        .join(scores, "digest")
        .select(
            "command",
            "n_events",
            all_not_null("is_known").alias("seen_before"),
            "surprise",
        )
    )
