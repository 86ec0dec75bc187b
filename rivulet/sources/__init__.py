"""Readers for the message log, its consumer bookkeeping and the side tables."""

from rivulet.sources.tables import LOG_SCHEMA, read_table, distinct_records, app_events, page_views
from rivulet.sources.log import (
    saved_offsets,
    head_offsets,
    pending_records,
    start_offsets,
    effective_ranges,
    attempt_ranges,
    records_in_ranges,
    assign_batches,
    read_log_stream,
)

__all__ = [
    "LOG_SCHEMA",
    "read_table",
    "distinct_records",
    "app_events",
    "page_views",
    "saved_offsets",
    "head_offsets",
    "pending_records",
    "start_offsets",
    "effective_ranges",
    "attempt_ranges",
    "records_in_ranges",
    "assign_batches",
    "read_log_stream",
]
