"""DataFrame operators: de-duplication, counters, windows, rankings, joins, graph
lookups, keyed state and monitoring reports."""
