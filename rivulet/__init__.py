"""rivulet: event ingest and stream analytics as composable Spark DataFrame functions.

Every operator takes and returns DataFrames, so the same code serves batch jobs over
log dumps and Structured Streaming queries over live logs.  ``rivulet.plans`` holds
one ready-made job per report or ingest task, each a function of
``(spark, data_dir)``.
"""

__all__ = ["sources", "functions", "operators", "sinks", "streaming", "plans"]
