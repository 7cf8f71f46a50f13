"""Builders for small corpus DataFrames. All test texts, pages and vectors are synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names that the operators use internally, plus one that needs quoting.
CLASHING_COLUMNS = (
    "row",
    "added",
    "doc",
    "version",
    "block",
    "node",
    "key",
    "rank",
    "hash",
    "a.b",
)


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a (doc_id, text) DataFrame with three partitions."""
    return spark.createDataFrame(rows, "doc_id long, text string").repartition(3)


def pages(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a (page_id, url, html) DataFrame with two partitions."""
    return spark.createDataFrame(
        rows, "page_id long, url string, html string"
    ).repartition(2)


def embeddings(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a (vec_id, embedding, label) DataFrame with three partitions."""
    schema = "vec_id long, embedding array<double>, label int"
    return spark.createDataFrame(rows, schema).repartition(3)


def with_clashing_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Append `CLASHING_COLUMNS` and `extra_columns`, each with its own name as a literal value."""
    return df.select(
        "*", *(lit(name).alias(name) for name in (*CLASHING_COLUMNS, *extra_columns))
    )


def preserves_clashing_columns(rows: list[dict]) -> bool:
    """Return whether `rows` is non-empty and `CLASHING_COLUMNS` are unchanged in every row."""
    return bool(rows) and all(
        row[name] == name for row in rows for name in CLASHING_COLUMNS
    )


SYLLABLES = {
    "north": "sk jor vin dal ho rum eng ty".split(),
    "south": "ma li co ra pe zi ño qua".split(),
    "east": "да ни ко ров ще мир зо ту".split(),
}


def prose(draw: random.Random, n_words: int, language: str = "north") -> str:
    """Generate random punctuated text from the given language's syllables."""
    words = (
        "".join(draw.choices(SYLLABLES[language], k=draw.randint(1, 4)))
        for _ in range(n_words)
    )
    return " ".join(word + draw.choice(["", "", "", "", ",", "."]) for word in words)


def junk(draw: random.Random, n_words: int) -> str:
    """Generate low-quality text: uppercase if `n_words` is odd, symbol-heavy otherwise."""
    words = prose(draw, n_words).split()
    return " ".join(
        word.upper() + "!!" if n_words % 2 else word + "$#%" for word in words
    )
