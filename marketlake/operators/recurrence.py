"""Ordered linear recurrences ``y[t] = a[t] * y[t-1] + b[t]`` (EMA, MACD, KAMA, ...).

No bounded window computes these exactly, so they run as a chunked scan:

1. rows are hash-partitioned by ``(symbol, chunk)`` and sorted; each
   chunk is scanned from a zero state in one Arrow-batched pass, keeping
   the local value and the running product of ``a``;
2. per-chunk summaries (product of ``a``, last local value) are folded per
   symbol in chunk order - a table of one row per chunk;
3. the carry entering each chunk is joined back:
   ``y = y_local + carry_in * prod(a up to t within the chunk)``.

Chunks are calendar periods (a month of minute bars, a year of daily
bars), so no group grows with the length of the history and a symbol's
series spreads over many tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.session import copied_if_small, materialize


@dataclass(frozen=True)
class Recurrence:
    """Output column ``name`` with coefficient columns ``a`` and ``b``."""
    name: str
    a: Column
    b: Column


def _segment_scan(a: np.ndarray, b: np.ndarray, start: float) -> np.ndarray:
    """``y[t] = a[t] y[t-1] + b[t]`` from state ``start`` over one segment.

    When ``a`` is one constant after an optional restart row (``a == 0``),
    the recurrence is an exponential filter and runs in pandas' compiled
    ``ewm``; otherwise it falls back to a plain loop.
    """
    n = len(a)
    if n == 0:
        return np.empty(0)
    rest = a[1:]
    a0 = rest[0] if n > 1 else a[0]
    if 0.0 < a0 < 1.0 and (n == 1 or np.all(rest == a0)) and (a[0] == a0 or a[0] == 0.0):
        alpha = 1.0 - a0
        seed = start if a[0] == a0 else 0.0
        values = np.concatenate([[seed], b / alpha])
        return pd.Series(values).ewm(alpha=alpha, adjust=False).mean().to_numpy()[1:]
    y = np.empty(n)
    acc = start
    for i, (ai, bi) in enumerate(zip(a.tolist(), b.tolist())):
        acc = ai * acc + bi
        y[i] = acc
    return y


def _local_scan(names: list[str], group_cols: list[str]):
    """Scan rows of partitions sorted by (group, order), restarting at each group.

    Works batch by batch over the sorted partition, carrying the running
    state across batch boundaries; within a batch each group's run is one
    vectorised segment, so there is no per-row or per-group call overhead.
    """
    a_cols = [f"_a_{nm}" for nm in names]
    b_cols = [f"_b_{nm}" for nm in names]

    def run(batches):
        prev_key = None
        acc = np.zeros(len(names))
        prod = np.ones(len(names))
        for pdf in batches:
            if pdf.empty:
                continue
            pdf = pdf.reset_index(drop=True)
            a = pdf[a_cols].to_numpy(dtype="float64")
            b = pdf[b_cols].to_numpy(dtype="float64")
            keys = pdf[group_cols]
            change = (keys != keys.shift()).any(axis=1).to_numpy()
            first_key = tuple(keys.iloc[0])
            change[0] = first_key != prev_key
            starts = np.flatnonzero(change).tolist()
            bounds = ([0] if not change[0] else []) + starts + [len(pdf)]
            y = np.empty_like(a)
            p = np.empty_like(a)
            for lo, hi in zip(bounds[:-1], bounds[1:]):
                if change[lo]:
                    acc = np.zeros(len(names))
                    prod = np.ones(len(names))
                for j in range(len(names)):
                    y[lo:hi, j] = _segment_scan(a[lo:hi, j], b[lo:hi, j], acc[j])
                    p[lo:hi, j] = prod[j] * np.cumprod(a[lo:hi, j])
                acc = y[hi - 1].copy()
                prod = p[hi - 1].copy()
            prev_key = tuple(keys.iloc[-1])
            cols = {}
            for j, nm in enumerate(names):
                cols[f"_y_{nm}"] = y[:, j]
                cols[f"_p_{nm}"] = p[:, j]
            yield pd.concat([pdf, pd.DataFrame(cols)], axis=1)
    return run


def _carry_scan(names: list[str], keys: list[str]):
    """Fold chunk summaries in chunk order per key: the state entering each chunk."""
    def run(batches):
        prev_key = None
        state = np.zeros(len(names))
        for pdf in batches:
            if pdf.empty:
                continue
            pdf = pdf.reset_index(drop=True)
            prod = pdf[[f"_P_{nm}" for nm in names]].to_numpy(dtype="float64")
            last = pdf[[f"_Y_{nm}" for nm in names]].to_numpy(dtype="float64")
            key_rows = list(pdf[keys].itertuples(index=False, name=None))
            carry = np.empty_like(prod)
            for i in range(len(key_rows)):
                if key_rows[i] != prev_key:
                    state = np.zeros(len(names))
                    prev_key = key_rows[i]
                carry[i] = state
                state = prod[i] * state + last[i]
            out = pdf[keys + ["_chunk"]].copy()
            for j, nm in enumerate(names):
                out[f"_c_{nm}"] = carry[:, j]
            yield out
    return run


def linear_scan(df: DataFrame, recurrences: list[Recurrence], order: str, chunk: Column,
                keys: tuple[str, ...] = ("symbol",)) -> DataFrame:
    """Append one column per recurrence, scanning each key's rows in ``order``.

    ``a`` must be 0 on each key's first row, which makes that row's value
    ``b`` whatever state precedes it.  NULL coefficients are not allowed.
    """
    keys = list(keys)
    names = [r.name for r in recurrences]
    coeffs = []
    for r in recurrences:
        coeffs += [r.a.cast("double").alias(f"_a_{r.name}"), r.b.cast("double").alias(f"_b_{r.name}")]
    staged = df.select("*", chunk.alias("_chunk"), *coeffs)
    extra = []
    for nm in names:
        extra += [T.StructField(f"_y_{nm}", T.DoubleType()), T.StructField(f"_p_{nm}", T.DoubleType())]
    local_schema = T.StructType(staged.schema.fields + extra)
    parts = max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    local = (staged.repartition(parts, *keys, "_chunk")
             .sortWithinPartitions(*keys, "_chunk", order)
             .mapInPandas(_local_scan(names, [*keys, "_chunk"]), local_schema))
    # The local pass feeds both the chunk summaries and the final join; a
    # written copy computes it once and cuts the lineage, so stacked
    # scans do not recompute their inputs.
    local = materialize(local, "scan")

    summary_aggs = []
    for nm in names:
        summary_aggs += [F.max_by(f"_p_{nm}", order).alias(f"_P_{nm}"),
                         F.max_by(f"_y_{nm}", order).alias(f"_Y_{nm}")]
    summary = local.groupBy(*keys, "_chunk").agg(*summary_aggs)
    carry_fields = [staged.schema[k] for k in keys] + [staged.schema["_chunk"]]
    carry_schema = T.StructType(carry_fields + [T.StructField(f"_c_{nm}", T.DoubleType()) for nm in names])
    carry = (summary.repartition(parts, *keys).sortWithinPartitions(*keys, "_chunk")
             .mapInPandas(_carry_scan(names, keys), carry_schema))

    # One row per chunk: copied to the rows, which then need no shuffle of their own.
    out = local.join(copied_if_small(materialize(carry, "carry")), [*keys, "_chunk"])
    results = [(F.col(f"_y_{nm}") + F.col(f"_c_{nm}") * F.col(f"_p_{nm}")).alias(nm) for nm in names]
    out = out.select(*[F.col(c) for c in df.columns], *results)
    return out


def first_row_flag(df: DataFrame, order: str, keys: tuple[str, ...] = ("symbol",)) -> DataFrame:
    """Add ``_first``: true on each key's earliest row.

    Expressed as a window over the series order so that it shares the sort
    of the row windows that usually precede a scan.
    """
    w = Window.partitionBy(*keys).orderBy(order)
    return df.withColumn("_first", F.row_number().over(w) == 1)


def ema_recurrence(name: str, x: Column, span: float, first: Column, before: Column | None = None) -> Recurrence:
    """Recursive EMA ``e = a x + (1-a) e_prev``, ``a = 2/(span+1)``.

    It starts with the first value or, where ``before`` is not NULL on the
    first row, runs on from there.
    """
    alpha = 2.0 / (span + 1.0)
    start = x if before is None else F.coalesce(alpha * x + (1.0 - alpha) * before, x)
    return Recurrence(name, F.when(first, 0.0).otherwise(1.0 - alpha),
                      F.when(first, start).otherwise(alpha * x))


def adjusted_ema_recurrences(name: str, x: Column, span: float, first: Column) -> list[Recurrence]:
    """Numerator and denominator of the bias-adjusted EMA ``sum w^i x[t-i] / sum w^i``."""
    w = 1.0 - 2.0 / (span + 1.0)
    a = F.when(first, 0.0).otherwise(w)
    return [Recurrence(f"{name}__num", a, x), Recurrence(f"{name}__den", a, F.lit(1.0))]


def month_chunk(ts_col: str) -> Column:
    return F.date_trunc("month", F.col(ts_col)).cast("timestamp")


def year_chunk(day_col: str) -> Column:
    return F.year(F.col(day_col))
