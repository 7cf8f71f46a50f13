"""Pack tokenised documents into fixed-capacity training sequences with little padding.

The planner only receives the histogram of chunk lengths. For each length, the plan maps ranges of
ranks to slots in the output sequences. Each chunk is then assigned a slot by its rank among the
chunks of the same length.
"""

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    get,
    least,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    struct,
    substring,
    to_json,
    xxhash64,
)

from fleetsentry.llm.bpe import ID_BYTES, count_ids, id_literal
from fleetsentry.llm.frames import estimate_partition_count, unnest
from fleetsentry.llm.packing_plan import SequenceLayout, plan_sequences
from fleetsentry.operators.joins import lookup_join
from fleetsentry.operators.lineage import materialize

MAX_SEQUENCE_LENGTH = 2048

_CHUNKS_PER_SALT_BUCKET = 2_000_000
_MIN_SALT_BUCKETS = 64
_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "repeats",
    "first_sequence",
    "first_offset",
)


def split_into_chunks(
    documents: DataFrame,
    ids_col: str = "ids",
    capacity: int = MAX_SEQUENCE_LENGTH,
    eos_id: int = 0,
) -> DataFrame:
    """Append `eos_id` to each document's token ids and return one row per chunk.

    Only documents longer than `capacity` are split, into full chunks and a remainder. `ids_col` is
    replaced with the chunk's ids; `piece`, `start` and `length` are added or replaced. Null ids are
    treated as empty, so every row produces at least one chunk.
    """
    ids_with_eos = concat(coalesce(col(ids_col), lit(b"")), id_literal(eos_id))
    nested = documents.select(struct("*").alias("row"), ids_with_eos.alias("ids"))
    starts = sequence(
        lit(0).cast("long"), count_ids("ids") - 1, lit(capacity).cast("long")
    )
    exploded = nested.select("row", "ids", posexplode(starts).alias("piece", "start"))
    start = col("start")
    chunk_columns = {
        ids_col: substring(
            "ids", (start * ID_BYTES + 1).cast("int"), capacity * ID_BYTES
        ),
        "piece": col("piece"),
        "start": start,
        "length": least(count_ids("ids") - start, lit(capacity)),
    }
    return unnest(exploded, chunk_columns)


def pack_chunks(chunks: DataFrame, capacity: int = MAX_SEQUENCE_LENGTH) -> DataFrame:
    """Assign each chunk to a sequence by `length`, adding or replacing `sequence_id` and `offset`.

    Sequences are numbered from 0, hold at most `capacity` tokens and have no gaps. Duplicate rows
    each get their own slot. Chunks of equal length are assigned in row hash order, so the result
    does not depend on the partitioning. Both columns are null if the length is null or outside the
    range 1 to `capacity`. Empty input gives empty output.
    """
    spark = chunks.sparkSession
    nested = chunks.select(struct("*").alias("row"), col("length").cast("long"))
    hashed = materialize(nested.withColumn("hash", xxhash64(to_json("row"))))
    histogram = np.zeros(capacity + 1, np.int64)
    valid_chunks = hashed.filter(col("length").between(1, capacity))
    for length, count in valid_chunks.groupBy("length").count().collect():
        histogram[length] = count

    slots = np.array(list(_slot_runs(plan_sequences(histogram))), np.int64)
    slots = pa.table(list(slots.reshape(-1, len(_SLOT_COLUMNS)).T), names=_SLOT_COLUMNS)
    by_length = spark.createDataFrame(slots).groupBy("length")
    runs = by_length.agg(collect_list(struct(*_SLOT_COLUMNS[1:])).alias("runs"))

    n_salt_buckets = max(
        _MIN_SALT_BUCKETS,
        estimate_partition_count(spark, int(histogram.max()), _CHUNKS_PER_SALT_BUCKET),
    )
    ranked = lookup_join(
        _rank_by_length(hashed, n_salt_buckets), runs, ["length"], ["rank"], "left"
    )
    rank = col("rank")
    run = get(
        F.filter("runs", lambda run: (run.first_rank <= rank) & (rank < run.end_rank)),
        0,
    )
    assigned = ranked.select("row", "length", "rank", run.alias("run"))
    position_columns = {
        "sequence_id": expr(
            "run.first_sequence + (rank - run.first_rank) DIV run.repeats"
        ),
        "offset": expr(
            "run.first_offset + (rank - run.first_rank) % run.repeats * length"
        ),
    }
    return unnest(assigned, position_columns)


def assemble_sequences(packed_chunks: DataFrame, ids_col: str = "ids") -> DataFrame:
    """Return one row per `sequence_id` with its concatenated token ids and chunk `offsets`."""
    parts = array_sort(collect_list(struct("offset", col(ids_col).alias("ids"))))
    sequences = packed_chunks.filter(col("sequence_id").isNotNull()).groupBy(
        "sequence_id"
    )
    return sequences.agg(parts.alias("parts")).select(
        "sequence_id",
        aggregate("parts.ids", lit(b""), lambda acc, part: concat(acc, part)).alias(
            ids_col
        ),
        col("parts.offset").alias("offsets"),
    )


def _slot_runs(layouts: list[SequenceLayout]) -> Iterator[tuple[int, ...]]:
    """Yield one row of `_SLOT_COLUMNS` for each run in each layout."""
    ranks: Counter[int] = Counter()
    sequence_id = 0
    for _, runs, count in layouts:
        offset = 0
        for length, repeats in runs:
            first_rank = ranks[length]
            ranks[length] += repeats * count
            yield length, first_rank, ranks[length], repeats, sequence_id, offset
            offset += repeats * length
        sequence_id += count


def _rank_by_length(chunks: DataFrame, lanes: int) -> DataFrame:
    """Add a zero-based `rank` within each chunk length, using `lanes` salt buckets to avoid skew."""
    salted = chunks.withColumn("lane", pmod("hash", lit(lanes)))
    bucket_sizes = salted.groupBy("length", "lane").agg(F.count("*").alias("size"))
    running_total = F.sum("size").over(Window.partitionBy("length").orderBy("lane"))
    bucket_offsets = bucket_sizes.select(
        "length", "lane", (running_total - col("size")).alias("base")
    )
    rank_in_bucket = row_number().over(
        Window.partitionBy("length", "lane").orderBy("hash")
    )
    joined = salted.join(bucket_offsets, ["length", "lane"], "left")
    return joined.select(
        "row", "length", (col("base") + rank_in_bucket - 1).alias("rank")
    )
