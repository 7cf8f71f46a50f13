"""Streaming notifications for responders: alerts enriched with host details and saved-search hits."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from fleetsentry.plans.detection.rules import single_event_alerts
from fleetsentry.plans.fleet.registry import enrich_events
from fleetsentry.plans.search.matching import search_hits, with_query_terms
from fleetsentry.sources.topics import Topic
from fleetsentry.streaming.detection import publish_alerts
from fleetsentry.streaming.runner import StreamRun

ENRICHED_ALERT_FIELDS = """
    event_id bigint, alert_type string, event_time timestamp, agent_ip string, detail string,
    registered boolean, registry_hostname string, os string
"""
SEARCH_HITS_SCHEMA = (
    "search_id bigint, doc_id bigint, agent_ip string, event_time timestamp"
)


def start_enriched_alerts(
    events: DataFrame,
    read_agents: Callable[[], DataFrame],
    topic: Topic,
    run: StreamRun,
) -> StreamingQuery:
    """Publish port and CPU alerts enriched from the agent registry. Late events are never dropped.

    The registry is reloaded for every micro-batch, so changes take effect without a restart.
    """
    return publish_alerts(
        "enriched_alerts",
        single_event_alerts(events),
        topic,
        run,
        prepare=lambda alerts: enrich_events(alerts, read_agents()),
    )


def start_search_alerts(
    docs: DataFrame, searches: DataFrame, path: str, run: StreamRun
) -> StreamingQuery:
    """Append one hit for each matching pair of incoming document and saved search."""
    hits = search_hits(docs, with_query_terms(searches))
    return run.append("search_alerts", hits.drop("message", "max_hits"), path)
