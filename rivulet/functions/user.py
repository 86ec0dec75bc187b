"""Hooks for user code: table functions, predicates, combiners, ordered reducers and
batch processors.

User code runs in Arrow batches through ``mapInPandas`` / ``applyInPandas``, and
every hook is shaped so that no single task has to hold a whole key or batch:
combiners fold map-side before the shuffle, ordered reducers fold fixed blocks of
a key and then merge the block summaries in order, and batch processors see one
(batch, partition) chunk at a time before a small final step per batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def table_function(df: DataFrame, fn: Callable[[dict], Iterable[tuple]], fields: T.StructType) -> DataFrame:
    """Zero or more rows per input row, each the input's fields followed by ``fields``.

    ``fn`` receives one row as a dict and yields tuples matching ``fields``.
    """
    in_cols = df.columns
    schema = T.StructType(list(df.schema.fields) + list(fields.fields))
    out_names = [f.name for f in fields.fields]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for rec in pdf.to_dict("records"):
                for extra in fn(rec):
                    rows.append([rec[c] for c in in_cols] + list(extra))
            yield pd.DataFrame(rows, columns=in_cols + out_names)

    return df.mapInPandas(run, schema)


def lateral_table_function(
    df: DataFrame, fn: Callable[..., Iterable[tuple]], fields_ddl: str, args: list[str]
) -> DataFrame:
    """The same kind of table function through Spark's Python UDTF API.

    ``fn`` receives the values of ``args`` and yields tuples matching
    ``fields_ddl`` (e.g. ``"pos int, word string"``); the UDTF is Arrow-batched
    and joined laterally, so each input row is followed by its output rows.
    """

    class _TableFunction:
        def eval(self, *values):
            yield from fn(*values)

    function = F.udtf(_TableFunction, returnType=fields_ddl, useArrow=True)
    return df.lateralJoin(function(*[F.col(a).outer() for a in args]))


def predicate(fn: Callable[[pd.Series], pd.Series]) -> Callable[[Column], Column]:
    """Wrap a vectorised ``Series -> bool Series`` function as a filter column."""

    @F.pandas_udf(T.BooleanType())
    def keep(s: pd.Series) -> pd.Series:
        return fn(s).fillna(False).astype(bool)

    return keep


def _nulls_as_none(pdf: pd.DataFrame, cols: list[str]) -> pd.DataFrame:
    """pandas turns null group keys into NaN; Arrow needs None in object columns."""
    for c in cols:
        if pdf[c].dtype == object:
            pdf[c] = pdf[c].astype(object).where(pdf[c].notna(), None)
    return pdf


def _complete_groups(batches: Iterator[pd.DataFrame], cols: list[str]) -> Iterator[pd.DataFrame]:
    """Re-cut Arrow batches of rows sorted by ``cols`` so no group spans two pieces.

    The rows of the last group of a batch are held back and prepended to the
    next batch; every yielded frame holds only complete groups.
    """
    carry = None
    for pdf in batches:
        if carry is not None and len(carry):
            pdf = pd.concat([carry, pdf], ignore_index=True)
        if pdf.empty:
            continue
        last = pdf.iloc[-1]
        same = np.ones(len(pdf), dtype=bool)
        for c in cols:
            v = last[c]
            same &= pdf[c].isna().to_numpy() if pd.isna(v) else (pdf[c] == v).to_numpy()
        carry = pdf[same].reset_index(drop=True)
        done = pdf[~same].reset_index(drop=True)
        if len(done):
            yield done
    if carry is not None and len(carry):
        yield carry


def combine_per_key(
    df: DataFrame,
    keys: list[str],
    init: Callable[[pd.DataFrame], pd.DataFrame],
    combine: dict[str, str],
    value_schema: T.StructType,
) -> DataFrame:
    """Aggregate per key with an associative, commutative combiner.

    ``init`` turns a batch of rows into value columns (one row per input row);
    ``combine`` maps each value column to a pandas reduction (``"sum"``, ``"min"``,
    ``"max"`` ...) that merges partial values.  The combiner is applied inside each
    partition first, so only one partial row per key and Arrow batch is shuffled;
    the final merge runs on key-sorted partitions batch by batch, carrying one
    running row, so a hot key's partials are never gathered at once.
    """
    names = [f.name for f in value_schema.fields]
    key_fields = [df.schema[k] for k in keys]
    schema = T.StructType(key_fields + list(value_schema.fields))

    def fold(pdf: pd.DataFrame) -> pd.DataFrame:
        out = pdf.groupby(keys, dropna=False, sort=False).agg(combine).reset_index()
        return _nulls_as_none(out[keys + names], keys)

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            if pdf.empty:
                continue
            vals = init(pdf)
            for k in keys:
                vals[k] = pdf[k].to_numpy()
            yield fold(vals)

    def final(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Partials arrive sorted by key; fold each batch and carry only the
        # running row of its last key into the next one.
        carry = None
        for pdf in batches:
            if pdf.empty:
                continue
            if carry is not None:
                pdf = pd.concat([carry, pdf], ignore_index=True)
            folded = fold(pdf)
            last = _same_as(folded, keys, pdf.iloc[-1])
            carry = folded[last].reset_index(drop=True)
            done = folded[~last]
            if len(done):
                yield done
        if carry is not None and len(carry):
            yield carry

    parts = df.mapInPandas(partial, schema)
    ordered = parts.repartition(*keys).sortWithinPartitions(*keys)
    return ordered.mapInPandas(final, schema)


def _same_as(pdf: pd.DataFrame, cols: list[str], row: pd.Series) -> np.ndarray:
    """Rows of ``pdf`` whose ``cols`` equal those of ``row`` (null equals null)."""
    same = np.ones(len(pdf), dtype=bool)
    for c in cols:
        v = row[c]
        same &= pdf[c].isna().to_numpy() if pd.isna(v) else (pdf[c] == v).to_numpy()
    return same


def _numbered_pieces(batches: Iterator[pd.DataFrame], cols: list[str]) -> Iterator[pd.DataFrame]:
    """Sorted Arrow batches with ``_piece``: 0 for a group's first piece, one more
    for each further batch the group continues into.  Groups are never gathered."""
    last_row, last_piece = None, -1
    for pdf in batches:
        if pdf.empty:
            continue
        pdf = pdf.reset_index(drop=True)
        pieces = np.zeros(len(pdf), dtype=np.int64)
        if last_row is not None:
            cont = _same_as(pdf, cols, last_row)
            pieces[cont] = last_piece + 1
        pdf["_piece"] = pieces
        last_row, last_piece = pdf.iloc[-1], int(pieces[-1])
        yield pdf


def ordered_fold(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    block: Column,
    fold: Callable[[pd.DataFrame], pd.DataFrame],
    merge: Callable[[pd.DataFrame], pd.DataFrame],
    state_schema: T.StructType,
) -> DataFrame:
    """Fold each key's rows in ``order`` with carried state.

    Rows are hash-partitioned by (key, block) and sorted.  ``fold`` gets an
    Arrow batch of such rows, with columns ``_blk`` and ``_piece``, and returns
    one state row per (key, ``_blk``, ``_piece``), keeping those columns; a
    group that spans batches arrives as several numbered pieces.  ``merge``
    gets piece states sorted by key, block and piece, the first of which may be
    merged ones, and returns one row per key.  So ``fold`` and ``merge`` must form an
    ordered fold (a monoid): first-wins, last-wins, counts, sums and min/max
    all do.  ``block`` must be non-decreasing in ``order``.  Both functions
    work on whole batches (vectorised), and no key or group is ever gathered
    whole except as its small piece states.
    """
    key_fields = [df.schema[k] for k in keys]
    extra = [T.StructField("_blk", T.LongType()), T.StructField("_piece", T.LongType())]
    piece_schema = T.StructType(key_fields + extra + list(state_schema.fields))
    names = [f.name for f in state_schema.fields]

    def per_piece(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in _numbered_pieces(batches, keys + ["_blk"]):
            yield _nulls_as_none(fold(pdf)[keys + ["_blk", "_piece"] + names], keys)

    b = df.withColumn("_blk", block.cast("long"))
    rows = b.repartition(*keys, "_blk").sortWithinPartitions(*keys, "_blk", *order)
    return merge_states(rows.mapInPandas(per_piece, piece_schema), keys, merge)


def merge_states(
    states: DataFrame, keys: list[str], merge: Callable[[pd.DataFrame], pd.DataFrame]
) -> DataFrame:
    """One state per key from its states of pieces, in the order of ``_blk`` and ``_piece`` (see ``ordered_fold``).

    A key whose states fill several Arrow batches is merged batch by batch, with one running state.
    """
    schema = T.StructType([f for f in states.schema.fields if f.name not in ("_blk", "_piece")])

    def per_key(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        carry = None
        for pdf in batches:
            if carry is not None:
                pdf = pd.concat([carry, pdf], ignore_index=True)
            if pdf.empty:
                continue
            merged = _nulls_as_none(merge(pdf)[schema.names], keys)
            last = _same_as(merged, keys, pdf.iloc[-1])
            carry = merged[last].assign(_blk=pdf["_blk"].iloc[-1], _piece=pdf["_piece"].iloc[-1])[list(pdf.columns)]
            yield merged[~last]
        if carry is not None:
            yield carry[schema.names]

    ordered = states.repartition(*keys).sortWithinPartitions(*keys, "_blk", "_piece")
    return ordered.mapInPandas(per_key, schema)


def batch_processor(
    df: DataFrame,
    batch: list[str],
    chunk: list[str],
    process: Callable[[pd.DataFrame], pd.DataFrame],
    finish: Callable[[pd.DataFrame], pd.DataFrame],
    partial_schema: T.StructType,
    out_schema: T.StructType,
) -> DataFrame:
    """Run user code over all rows of each batch, emitting after its last row.

    ``process`` sees rows of one chunk (one value of ``batch`` + ``chunk``,
    e.g. one log partition of one txid), possibly in several pieces, and
    returns partial rows; ``finish`` sees all partial rows of one batch and
    returns its output rows, so it must combine partials of pieces as well as
    of chunks.  Neither a chunk nor a batch is ever gathered whole: only the
    batch's partial rows are.
    """
    b_fields = [df.schema[c] for c in batch]
    p_schema = T.StructType(b_fields + list(partial_schema.fields))
    o_schema = T.StructType(b_fields + list(out_schema.fields))
    p_names = [f.name for f in partial_schema.fields]
    o_names = [f.name for f in out_schema.fields]
    chunk_keys = batch + chunk

    def each_group(pdf: pd.DataFrame, keys: list[str], fn, names: list[str]) -> pd.DataFrame:
        outs = []
        for _, g in pdf.groupby(keys, sort=False, dropna=False):
            g = g.reset_index(drop=True)
            out = fn(g)
            for c in batch:
                out[c] = g[c].iloc[0]
            outs.append(out[batch + names])
        return _nulls_as_none(pd.concat(outs, ignore_index=True), batch)

    def run_chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            if len(pdf):
                yield each_group(pdf, chunk_keys, process, p_names)

    def run_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for groups in _complete_groups(batches, batch):
            yield each_group(groups, batch, finish, o_names)

    rows = df.repartition(*chunk_keys).sortWithinPartitions(*chunk_keys)
    parts = rows.mapInPandas(run_chunks, p_schema)
    parts = parts.repartition(*batch).sortWithinPartitions(*batch)
    return parts.mapInPandas(run_batches, o_schema)
