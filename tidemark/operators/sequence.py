"""Neighbour lookups along a key's log order that stay balanced under skew.

A plain window ``partitionBy(key).orderBy(seq)`` sends all rows of a key to
one task; a key holding a large share of the log would then be processed by a
single core.  ``scan`` cuts each key's log into *chunks* of consecutive
positions (by default ``offset div 2**20`` within a topic partition):

1. one window over ``(key, chunk)`` answers every row whose neighbour lies in
   the same chunk;
2. a per-chunk summary (one row per key and chunk), taken from the windowed
   rows, is scanned over the chunks of each key to carry answers across chunk
   borders;
3. the carried values are joined back on ``(key, chunk)``.

The input is shuffled once, on ``(key, chunk)``, and read once: the summary
reuses that shuffle.  Summaries are small for hot keys, whose many rows fall
into comparatively few chunks.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Positions per chunk.  Bounds the rows one window task sorts for one key:
#: at most about a million messages' rows, however hot the key.
DEFAULT_CHUNK = 1 << 20


def default_chunk(order: Sequence[str], size: int = DEFAULT_CHUNK) -> Column:
    """A chunk id that never decreases along ``order``.

    With one order column it is ``order[0] div size``; with more, the first
    column is kept whole and the second is divided, as for
    ``(partition, offset, ...)``.
    """
    if len(order) == 1:
        return F.floor(F.col(order[0]) / F.lit(size))
    return F.struct(F.col(order[0]).alias("c0"), F.floor(F.col(order[1]) / F.lit(size)).alias("c1"))


@dataclass
class Previous:
    """``name`` = ``value`` at the nearest earlier row of the key where ``where`` holds."""
    name: str
    value: Column
    where: Column | None = None


@dataclass
class Following:
    """``name`` = ``value`` at the nearest later row of the key where ``where`` holds."""
    name: str
    value: Column
    where: Column | None = None


@dataclass
class Count:
    """``name`` = number of rows of the key up to and including this one where ``where`` holds."""
    name: str
    where: Column


def scan(df: DataFrame, keys: Sequence[str], order: Sequence[str], specs: Sequence, chunk: Column | None = None) -> DataFrame:
    """Add the columns described by ``specs`` (``Previous``, ``Following``, ``Count``).

    Every window frame used grows from one end (or is a fixed ``lead``), so
    Spark evaluates it incrementally in one pass over each sorted group.
    """
    chunk = default_chunk(order) if chunk is None else chunk
    seq = F.struct(*[F.col(c) for c in order])
    base = df.withColumn("_chunk", chunk)
    local_cols, summary_aggs, carry_cols, finals, temps = [], [], [], [], ["_chunk"]
    part = [*keys, "_chunk"]
    forward = Window.partitionBy(*part).orderBy(*order)
    backward = Window.partitionBy(*part).orderBy(*[F.col(c).desc() for c in order])
    w_before = forward.rowsBetween(Window.unboundedPreceding, -1)
    w_upto = forward.rowsBetween(Window.unboundedPreceding, 0)
    w_after = backward.rowsBetween(Window.unboundedPreceding, -1)
    chunks = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks_back = Window.partitionBy(*keys).orderBy(F.col("_chunk").desc()).rowsBetween(Window.unboundedPreceding, -1)
    for i, spec in enumerate(specs):
        cand, loc, agg, car, incl = f"_c{i}", f"_l{i}", f"_a{i}", f"_k{i}", f"_i{i}"
        temps += [cand, loc, agg, car, incl]
        # Every summary reads a window column of the same pass (the running
        # value at the chunk's last row), so the summary and the rows share
        # one shuffle and the input is decoded once.
        if isinstance(spec, Count):
            base = base.withColumn(cand, F.coalesce(spec.where, F.lit(False)).cast("long"))
            local_cols.append(F.sum(cand).over(w_upto).alias(loc))
            summary_aggs.append(F.max(loc).alias(agg))
            carry_cols.append(F.coalesce(F.sum(agg).over(chunks), F.lit(0)).alias(car))
            finals.append((F.col(loc) + F.coalesce(F.col(car), F.lit(0))).alias(spec.name))
            continue
        cond = F.lit(True) if spec.where is None else F.coalesce(spec.where, F.lit(False))
        base = base.withColumn(cand, F.when(cond, F.struct(spec.value.alias("v"))))  # tells a null value from no row
        if isinstance(spec, Previous):
            local_cols.append(F.last(cand, ignorenulls=True).over(w_before).alias(loc))
            local_cols.append(F.last(cand, ignorenulls=True).over(w_upto).alias(incl))
            carry_cols.append(F.last(agg, ignorenulls=True).over(chunks).alias(car))
        else:
            if spec.where is None:
                local_cols.append(F.lead(cand, 1).over(forward).alias(loc))
            else:
                local_cols.append(F.last(cand, ignorenulls=True).over(w_after).alias(loc))
            local_cols.append(F.first(cand, ignorenulls=True).over(w_upto).alias(incl))
            carry_cols.append(F.last(agg, ignorenulls=True).over(chunks_back).alias(car))
        summary_aggs.append(F.max_by(incl, seq).alias(agg))
        finals.append(F.coalesce(F.col(loc), F.col(car))["v"].alias(spec.name))
    local = base.select("*", *local_cols)
    summary = local.groupBy(*part).agg(*summary_aggs)
    carry = summary.select(*part, *carry_cols)
    out = local.join(carry, part, "left")
    return out.select("*", *finals).drop(*[t for t in temps if t in out.columns])


def previous_value(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: Column, name: str,
                   where: Column | None = None, chunk: Column | None = None) -> DataFrame:
    """Add ``name``: ``value`` at the nearest earlier row of the same key.

    Only rows where ``where`` holds are candidates; null when there is none.
    """
    return scan(df, keys, order, [Previous(name, value, where)], chunk)


def next_value(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: Column, name: str,
               where: Column | None = None, chunk: Column | None = None) -> DataFrame:
    """Add ``name``: ``value`` at the nearest later row of the same key."""
    return scan(df, keys, order, [Following(name, value, where)], chunk)


def running_count(df: DataFrame, keys: Sequence[str], order: Sequence[str], where: Column, name: str,
                  chunk: Column | None = None) -> DataFrame:
    """Add ``name``: how many rows of the key up to this one satisfy ``where``."""
    return scan(df, keys, order, [Count(name, where)], chunk)
