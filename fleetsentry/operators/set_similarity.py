"""Set similarity self-join over (`set_id`, `item`) rows, without collecting a set into one row."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    bit_xor,
    call_function,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
)

from fleetsentry.operators.joins import salted_join
from fleetsentry.operators.lineage import materialize

# Number of 64-bit words in a set's bitmap signature. Each item sets one bit.
_SIGNATURE_WORDS = 4


def find_similar_sets(
    members: DataFrame,
    min_percent: int,
    min_size: int,
    num_bands: int = 128,
    band_size: int = 9,
) -> DataFrame:
    """Find pairs of sets with a Jaccard similarity of at least `min_percent` percent.

    Returns `set_a` < `set_b` with the exact intersection size `n_shared` and union size `n_either`.
    Identical sets are always found, and only their representative (the lowest `set_id`) is compared
    with other sets. Other candidates are generated by MinHash LSH, pruned by filters with no false
    negatives, and verified. A pair with similarity s is missed with probability
    (1 - s ** band_size) ** num_bands: by default 0.5% at s = 0.7 and 0.005% at s = 0.75.
    """
    members = materialize(members.select("set_id", "item").distinct())
    sets = materialize(_with_representatives(members, min_size))
    representatives = sets.filter(col("set_id") == col("leader"))
    sizes = representatives.select("set_id", "size")
    items = materialize(salted_join(members, sizes, ["set_id"], ["item"]))

    candidates = _find_candidate_pairs(
        _filter_matchable_sets(items, min_percent), min_percent, num_bands, band_size
    )
    similar = _overlaps(candidates, members).filter(
        col("n_shared") * 100 >= col("n_either") * min_percent
    )
    identical = representatives.filter(col("copies") > 1).select(
        "leader", "leader", "size", "size"
    )
    pairs = similar.unionByName(identical.toDF("a", "b", "n_shared", "n_either"))

    def select_duplicates(side: str) -> DataFrame:
        return sets.select(
            col("leader").alias(side), col("set_id").alias(f"copy_{side}")
        )

    expanded_a = salted_join(select_duplicates("a"), pairs, ["a"], ["copy_a"])
    return (
        salted_join(expanded_a, select_duplicates("b"), ["b"], ["copy_a"])
        .filter((col("a") != col("b")) | (col("copy_a") < col("copy_b")))
        .select(
            least("copy_a", "copy_b").alias("set_a"),
            greatest("copy_a", "copy_b").alias("set_b"),
            "n_shared",
            "n_either",
        )
    )


def _with_representatives(members: DataFrame, min_size: int) -> DataFrame:
    """Group identical sets of at least `min_size` items by fingerprint.

    Returns each set's `size`, plus its group's set count (`copies`) and representative (`leader`).
    """
    fingerprint = ["size", "hash_1", "hash_2"]
    sets = (
        members.groupBy("set_id")
        .agg(
            count("*").alias("size"),
            bit_xor(xxhash64(lit(1), "item")).alias("hash_1"),
            F.sum(xxhash64(lit(2), "item").cast("decimal(28,0)")).alias("hash_2"),
        )
        .filter(col("size") >= min_size)
    )
    groups = sets.groupBy(fingerprint).agg(
        F.min("set_id").alias("leader"), count("*").alias("copies")
    )
    return salted_join(sets, groups, fingerprint, ["set_id"]).drop("hash_1", "hash_2")


def _filter_matchable_sets(items: DataFrame, min_percent: int) -> DataFrame:
    """Keep the rows of sets in which at least `min_percent` percent of items occur in other sets.

    Adds each set's count of such items (`common`) and their bitmap `signature`.
    """
    item_hash = F.hash("item")
    mask = call_function("shiftleft", lit(1).cast("long"), item_hash)
    word_index = pmod(shiftright(item_hash, 6), lit(_SIGNATURE_WORDS))
    words = (
        bit_or(when(word_index == i, mask).otherwise(0))
        for i in range(_SIGNATURE_WORDS)
    )
    shared_items = items.groupBy("item").count().filter(col("count") > 1)
    matchable = (
        salted_join(items, shared_items, ["item"], ["set_id"], "left_semi")
        .groupBy("set_id", "size")
        .agg(count("*").alias("common"), array(*words).alias("signature"))
        .filter(col("common") * 100 >= col("size") * min_percent)
    )
    return salted_join(items, matchable, ["set_id", "size"], ["item"])


def _find_candidate_pairs(
    items: DataFrame, min_percent: int, num_bands: int, band_size: int
) -> DataFrame:
    """Find pairs of similarly sized sets that share an LSH bucket; `a` is the smaller set."""
    minhashes = [F.min(xxhash64("item", "band", lit(row))) for row in range(band_size)]
    buckets = materialize(
        items.withColumn("item", xxhash64("item"))
        .withColumn("band", explode(sequence(lit(1), lit(num_bands))))
        .groupBy("set_id", "size", "common", "signature", "band")
        .agg(xxhash64(*minhashes).alias("bucket"))
        .drop("band")
    )
    shared_buckets = (
        buckets.groupBy("bucket").count().filter(col("count") > 1).select("bucket")
    )
    collisions = salted_join(
        buckets, shared_buckets, ["bucket"], ["set_id"], "left_semi"
    )

    def alias_side(side: str) -> DataFrame:
        renames = {
            column: f"{column}_{side}" for column in ("size", "common", "signature")
        }
        return collisions.withColumnsRenamed({"set_id": side, **renames})

    # At similarity s, the smaller set shares at least 2s / (1 + s) of its items. This bound avoids
    # a pairwise blowup among sets that have a common subset but otherwise unique items.
    has_min_overlap = (
        col("common_a") * (100 + min_percent) >= col("size_a") * 2 * min_percent
    )
    smaller_sets = alias_side("a").filter(has_min_overlap)
    # Each item unique to one set and each differing signature bit adds to the symmetric difference.
    total_size = col("size_a") + col("size_b")
    min_difference = total_size - col("common_a") - col("common_b")
    for i in range(_SIGNATURE_WORDS):
        min_difference += bit_count(
            col("signature_a")[i].bitwiseXOR(col("signature_b")[i])
        )
    return (
        salted_join(smaller_sets, alias_side("b"), ["bucket"], ["a"])
        .filter(struct("size_a", "a") < struct("size_b", "b"))
        .filter(col("size_a") * 100 >= col("size_b") * min_percent)
        .filter(
            min_difference * (100 + min_percent) <= total_size * (100 - min_percent)
        )
        .select("a", "b", total_size.alias("sizes"))
        .distinct()
    )


def _overlaps(candidates: DataFrame, members: DataFrame) -> DataFrame:
    """Compute each pair's intersection and union sizes by joining the items of `a` and `b`."""
    return (
        salted_join(members.toDF("a", "item"), candidates, ["a"], ["item"])
        .join(members.toDF("b", "item"), ["b", "item"])
        .groupBy("a", "b", "sizes")
        .agg(count("*").alias("n_shared"))
        .select(
            "a", "b", "n_shared", (col("sizes") - col("n_shared")).alias("n_either")
        )
    )
