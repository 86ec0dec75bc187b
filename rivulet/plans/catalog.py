"""The ready-made jobs by name: every public function of the job modules that takes a session and a folder."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rivulet.plans import batches, ingest, joins, lookups, reports, streams, usercode, words

Job = Callable[[SparkSession, str], DataFrame]


def _is_job(function: Callable) -> bool:
    """Whether a session and a folder are all that it needs."""
    needed = [n for n, p in inspect.signature(function).parameters.items() if p.default is p.empty]
    return needed == ["spark", "data_dir"]


def _jobs(module) -> dict[str, Job]:
    own = {n: f for n, f in inspect.getmembers(module, inspect.isfunction) if f.__module__ == module.__name__}
    return {n: f for n, f in own.items() if n[0] != "_" and _is_job(f)}


#: Jobs that compute their result from a whole dump, and those that run a stream or write a sink.
BATCH_JOBS: dict[str, Job] = {}
for _module in (batches, ingest, joins, lookups, reports, usercode, words):
    BATCH_JOBS |= _jobs(_module)
STREAM_JOBS = _jobs(streams)

#: By one name each; where a job has both forms, the stream.
JOBS: dict[str, Job] = BATCH_JOBS | STREAM_JOBS
