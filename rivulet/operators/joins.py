"""One-shot N-way join: emit a key once every input has supplied exactly one row
within a timeout, and report the keys that could not be joined.

The join key is every field the inputs have in common except the time column.
Each input is reduced to one row per key (its row count and, for a single row,
its values) before the inputs are joined, so duplicated keys cost nothing extra
and no key pairs up rows within one input.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def common_key(inputs: list[DataFrame], time_col: str) -> list[str]:
    """Fields present in every input, in the first input's order, minus the time column."""
    shared = set(inputs[0].columns)
    for df in inputs[1:]:
        shared &= set(df.columns)
    key = [c for c in inputs[0].columns if c in shared and c != time_col]
    if not key:
        raise ValueError("the inputs share no field to join on")
    return key


def _summarise(df: DataFrame, key: list[str], time_col: str, tag: str) -> DataFrame:
    values = [c for c in df.columns if c not in key and c != time_col]
    row = F.min(F.struct(F.col(time_col).alias("_t"), *[F.col(c) for c in values]))
    agg = df.groupBy(*key).agg(F.count(F.lit(1)).alias(f"_n_{tag}"), row.alias(f"_r_{tag}"))
    return agg.select(
        *key,
        f"_n_{tag}",
        F.col(f"_r_{tag}._t").alias(f"_t_{tag}"),
        *[F.col(f"_r_{tag}.{c}").alias(c) for c in values],
    )


def single_join(
    inputs: dict[str, DataFrame], time_col: str = "ts", timeout_s: float = 30.0
) -> tuple[DataFrame, DataFrame]:
    """Join named inputs on their common key.

    Returns ``(joined, status)``.  ``joined`` has the key and every input's value
    columns for keys with exactly one row per input whose times lie within
    ``timeout_s`` of each other.  ``status`` has one row per key seen anywhere:
    the key, ``<name>_rows`` per input and ``joined`` (boolean).  Null keys match
    each other.
    """
    names = list(inputs)
    key = common_key(list(inputs.values()), time_col)
    parts = [_summarise(inputs[n], key, time_col, n) for n in names]

    def outer(a: DataFrame, b: DataFrame) -> DataFrame:
        cond = [a[k].eqNullSafe(b[k]) for k in key]
        merged = a.join(b, cond, "full_outer")
        keys = [F.coalesce(a[k], b[k]).alias(k) for k in key]
        rest = [a[c] for c in a.columns if c not in key] + [b[c] for c in b.columns if c not in key]
        return merged.select(*keys, *rest)

    allp = reduce(outer, parts)
    counts = [F.coalesce(F.col(f"_n_{n}"), F.lit(0)) for n in names]
    times = [F.col(f"_t_{n}") for n in names]
    one_each = reduce(lambda x, y: x & y, [c == 1 for c in counts])
    spread = F.unix_micros(F.greatest(*times)) - F.unix_micros(F.least(*times))
    ok = one_each & (spread <= F.lit(int(timeout_s * 1_000_000)))
    status = allp.select(
        *key,
        *[c.cast("long").alias(f"{n}_rows") for c, n in zip(counts, names)],
        F.coalesce(ok, F.lit(False)).alias("joined"),
        *[c for c in allp.columns if c not in key and not c.startswith("_")],
    )
    values = [c for c in status.columns if c not in key and c != "joined" and not c.endswith("_rows")]
    joined = status.where("joined").select(*key, *values)
    return joined, status


def reject_reasons(status: DataFrame, key: list[str], names: list[str]) -> DataFrame:
    """Why each unjoined key failed: a repeated side (in input order), a missing
    side (in reverse input order, so a missing second input is named first), or
    the timeout."""
    reason = None
    for n in names:
        cond = F.col(f"{n}_rows") >= 2
        reason = F.when(cond, F.lit(f"duplicate_{n}")) if reason is None else reason.when(cond, F.lit(f"duplicate_{n}"))
    for n in reversed(names):
        reason = reason.when(F.col(f"{n}_rows") == 0, F.lit(f"missing_{n}"))
    reason = reason.otherwise(F.lit("timeout"))
    return status.where(~F.col("joined")).select(*key, reason.alias("reason"), *[f"{n}_rows" for n in names])
