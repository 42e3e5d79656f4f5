"""Structured Streaming jobs over landing folders.

Each job reads a folder of files as a stream and stores what every micro-batch
contributes (see ``BatchStore``). Spark's checkpoint replays an unfinished
batch with the same input, so a replayed batch replaces its own earlier output
instead of adding to it: results are exactly-once across stops and restarts,
and do not depend on how the input was cut into batches. Small batch folders
are merged as the stream goes on, so a batch opens few files. Before any file
has landed, results are empty.
"""

from cobuy.streaming.jobs import (
    close_prepare,
    close_daily_totals,
    daily_totals_result,
    feed_ingest_rejects,
    feed_ingest_result,
    prepare_result,
    service_monitor_result,
    start_daily_totals,
    start_feed_ingest,
    start_prepare,
    start_service_monitor,
)
from cobuy.streaming.pairs import (
    customer_graph_result,
    pair_counts_result,
    start_customer_graph,
    start_pair_counts,
)

__all__ = [
    "customer_graph_result",
    "start_customer_graph",
    "close_prepare",
    "close_daily_totals",
    "daily_totals_result",
    "feed_ingest_rejects",
    "feed_ingest_result",
    "pair_counts_result",
    "prepare_result",
    "service_monitor_result",
    "start_daily_totals",
    "start_feed_ingest",
    "start_pair_counts",
    "start_prepare",
    "start_service_monitor",
]
