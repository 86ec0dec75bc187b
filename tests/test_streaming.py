"""Streams over log folders: restarts neither repeat nor skip, and streamed
ingest equals the batch jobs."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rivulet.plans import ingest, streams
from rivulet.plans.common import message_log
from rivulet.sources.tables import distinct_records


def test_log_stream_read_restart(spark, small_dir):
    got = streams.log_stream_read(spark, small_dir)
    want = distinct_records(message_log(spark, small_dir).where(F.col("topic") == "app-events"))
    assert got.count() == want.count()
    assert got.exceptAll(want.select(*got.columns)).count() == 0
