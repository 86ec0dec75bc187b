"""Plan shapes that keep the jobs scalable: no pair-producing joins, one JSON
parse per payload, filters and column pruning reaching the parquet scan."""

import re

import pytest

from rivulet.plans.catalog import BATCH_JOBS

WRITING = {"log_sink_publish", "bulk_export"}
PARSING = [
    "extract_api_event", "drop_null_fields", "payload_quarantine", "ingest_api_events",
    "ingest_api_events_by_session", "extract_event_type", "extract_user", "parse_epoch_times",
    "page_view_ingest", "ingest_raw_events", "ingest_user_events", "event_type_counts",
]


def _plan(spark, name, data_dir):
    return BATCH_JOBS[name](spark, data_dir)._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(set(BATCH_JOBS) - WRITING))
def test_no_pair_producing_joins(spark, small_dir, name):
    plan = _plan(spark, name, small_dir)
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan


@pytest.mark.parametrize("name", PARSING)
def test_each_payload_parsed_once(spark, small_dir, name):
    plan = BATCH_JOBS[name](spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parseJson") == 1, name


@pytest.mark.parametrize("name", ["extract_api_event", "page_view_ingest", "consumer_lag", "fetch_stats"])
def test_scans_prune_and_push_down(spark, small_dir, name):
    df = BATCH_JOBS[name](spark, small_dir)
    plan = df._jdf.queryExecution().executedPlan().toString()
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas, plan
    if name in ("extract_api_event", "page_view_ingest"):
        assert "EqualTo(topic," in plan
        log_scans = [s for s in schemas if "offset" in s]
        assert all("key:" not in s for s in log_scans), log_scans
    if name == "consumer_lag":
        assert all("value:" not in s for s in schemas), schemas
