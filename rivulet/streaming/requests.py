"""Answer lookup requests as a stream, each request once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

REQUEST_SCHEMA = "request_id long, function string, args string, requested_at timestamp"


def answer_stream(
    spark: SparkSession,
    requests_path: str,
    function: str,
    answers: DataFrame,
    key: str,
    value: str,
    sink: str,
    checkpoint: str,
    default=0,
    resend_horizon: str | None = None,
) -> None:
    """Join a stream of requests to a static answer table (``key`` -> ``value``).

    A request re-sent whole has the same id and is answered once.  With
    ``resend_horizon`` the ids are forgotten after that time, which bounds the state;
    requests that come later than that behind the newest are then dropped.  Misses get
    ``default``.  The parquet sink's commit log makes the output exactly once.
    """
    req = (
        spark.readStream.schema(REQUEST_SCHEMA).parquet(requests_path)
        .where(F.col("function") == function)
    )
    if resend_horizon is None:
        req = req.dropDuplicates(["request_id"])
    else:
        req = req.withWatermark("requested_at", resend_horizon).dropDuplicates(["request_id", "requested_at"])
    a = answers.select(F.col(key).alias("_k"), F.col(value).alias("_v"))
    out = req.join(a, req["args"] == a["_k"], "left").select(
        "request_id", F.col("args").alias(key), F.coalesce(F.col("_v"), F.lit(default)).alias(value)
    )
    q = (
        out.writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
