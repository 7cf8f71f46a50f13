"""Union records with different schemas and serialize them as flat JSON messages."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    concat,
    concat_ws,
    flatten,
    lit,
    substr,
    transform,
)

from fleetsentry.functions.clock import to_epoch_seconds
from fleetsentry.functions.json_values import to_json_message
from fleetsentry.schemas import CORE_CPU_METRICS, json_key

# Storage metadata and columns that are serialized separately; neither gets its own payload key.
_NON_PAYLOAD_COLUMNS = {
    "origin",
    "event_id",
    "doc_id",
    "line_id",
    "received_at",
    "event_time",
    "cores",
}


def merge_sources(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Union all sources, adding the source name as `origin` and nulls for missing columns."""
    tagged_dfs = (df.withColumn("origin", lit(name)) for name, df in sources.items())
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged_dfs
    )


def tag_host(
    records: DataFrame, agent_ip: Column | str, hostname: Column | str
) -> DataFrame:
    """Set `agent_ip` and `hostname` from literals or columns, overwriting existing values."""
    return records.withColumns({"agent_ip": lit(agent_ip), "hostname": lit(hostname)})


def to_raw_messages(records: DataFrame) -> DataFrame:
    """Serialize each record as a flat JSON `payload`, omitting null columns.

    `event_time` becomes `@timestamp` in epoch seconds, and `cores` becomes keys like `cpu0.p_user`.
    """
    payload_cols = [
        col(name).alias(json_key(name))
        for name in records.columns
        if name not in _NON_PAYLOAD_COLUMNS
    ]
    payload = to_json_message(
        to_epoch_seconds("event_time").alias("@timestamp"), *payload_cols
    )
    if "cores" in records.columns:
        after_brace = substr(payload, lit(2))
        payload = concat(lit("{"), concat_ws(",", _core_json_members(), after_brace))
    return records.select("origin", payload.alias("payload"))


def _core_json_members() -> Column:
    """Serialize each core's first entry as JSON members, with null for a null core or reading."""

    def is_first_occurrence(core: Column, index: Column) -> Column:
        return array_position(col("cores.core"), core["core"]) == index + 1

    def to_json_members(core: Column) -> Column:
        prefix = concat(lit('"cpu'), core["core"].cast("string"))
        return array(
            *(
                concat(prefix, lit(f'.{metric}":'), core[metric].cast("string"))
                for metric in CORE_CPU_METRICS
            )
        )

    return flatten(transform(F.filter("cores", is_first_occurrence), to_json_members))
