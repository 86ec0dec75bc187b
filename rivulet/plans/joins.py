"""The two-feed join: gender and age rows of the same id, within a timeout."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rivulet.operators import joins
from rivulet.sources.tables import read_table

TIMEOUT_S = 30.0


def _feeds(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {
        "gender": read_table(spark, data_dir, "gender_feed"),
        "age": read_table(spark, data_dir, "age_feed"),
    }


def single_join(spark: SparkSession, data_dir: str, timeout_s: float = TIMEOUT_S) -> DataFrame:
    """Ids with exactly one gender and one age row at most ``timeout_s`` apart."""
    joined, _ = joins.single_join(_feeds(spark, data_dir), "ts", timeout_s)
    return joined.select("id", "gender", "age")


def single_join_rejects(spark: SparkSession, data_dir: str, timeout_s: float = TIMEOUT_S) -> DataFrame:
    """Ids that could not be joined, with the reason and the row count per feed."""
    _, status = joins.single_join(_feeds(spark, data_dir), "ts", timeout_s)
    return joins.reject_reasons(status, ["id"], ["gender", "age"]).select(
        "id", "reason", "gender_rows", "age_rows"
    )
