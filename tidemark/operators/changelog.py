"""Operators over changelog DataFrames, independent of the wire format.

A changelog DataFrame has payload columns, an ``op`` column (``+I``, ``-U``,
``+U``, ``-D``) and sequence columns that order the changes of one key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

LIVE_OPS = ("+I", "+U")
ROW_KINDS = ("+I", "-U", "+U", "-D")


def latest_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    payload: Sequence[str],
    op: str = "op",
    keep_deleted: bool = False,
    keep_order: bool = False,
) -> DataFrame:
    """The last row per key in log order, with deleted keys left out.

    The aggregate is a ``max`` over ``struct(order..., op, payload...)``, which
    Spark computes partially on the map side: however many changes one key
    has, each task sends one candidate per key to the shuffle, so a hot key
    does not overload a reducer.  Repeated copies of a change have the same
    order and give the same answer.  ``keep_deleted`` keeps keys whose last
    row is a delete (a streaming sink needs them); ``keep_order`` returns the
    order columns of the last row too.
    """
    packed = F.struct(*[F.col(c) for c in order], F.col(op).alias("_op"), *[F.col(c) for c in payload])
    last = rows.groupBy(*keys).agg(F.max(packed).alias("_last"))
    seq = [F.col(f"_last.{c}").alias(c) for c in order] if keep_order else []
    out = last.select(*keys, *seq, F.col("_last._op").alias(op), *[F.col(f"_last.{c}").alias(c) for c in payload])
    if keep_deleted:
        return out
    return out.filter(F.col(op).isin(*LIVE_OPS)).drop(op)


def filter_row_kind(rows: DataFrame, kinds: Sequence[str], op: str = "op") -> DataFrame:
    """Keep changelog rows of the given kinds; tells ``-U`` from ``+U``."""
    return rows.filter(F.col(op).isin(*kinds))


def filter_change_type(rows: DataFrame, types: Sequence[str], column: str = "binlog_type") -> DataFrame:
    """Keep rows by the source's change type (both halves of an update match)."""
    return rows.filter(F.col(column).isin(*types))


def flatten_struct(rows: DataFrame, column: str, keep: Sequence[str] = ()) -> DataFrame:
    """Lift the fields of a struct column to top-level columns."""
    return rows.select(*keep, f"{column}.*")


def fits(source: T.DataType, target: T.DataType) -> bool:
    """True if every value of ``source`` can be stored as ``target`` without changing it."""
    integers = [T.ByteType(), T.ShortType(), T.IntegerType(), T.LongType()]
    digits = [3, 5, 10, 19]
    if source in integers and target in integers:
        return integers.index(source) <= integers.index(target)
    if isinstance(target, T.DecimalType):
        whole, scale = (digits[integers.index(source)], 0) if source in integers else (
            (source.precision - source.scale, source.scale) if isinstance(source, T.DecimalType) else (99, 0))
        return whole <= target.precision - target.scale and scale <= target.scale
    return source == target or isinstance(source, T.NullType) or (source, target) == (T.FloatType(), T.DoubleType())


def align_by_position(rows: DataFrame, target: Sequence[str] | T.StructType, passthrough: Sequence[str] = ()) -> DataFrame:
    """Rename query columns to sink columns by position, as ``INSERT INTO`` does.

    ``passthrough`` columns (such as ``op`` and sequence columns) keep their
    names and do not count as positions.  Another number of columns raises
    before any job runs; so does, with the sink's schema as ``target``, a column whose type does
    not fit the sink's at its position.
    """
    payload = [f for f in rows.schema.fields if f.name not in passthrough]
    names = target.fieldNames() if isinstance(target, T.StructType) else list(target)
    if len(payload) != len(names):
        raise ValueError(
            f"column count mismatch: query has {len(payload)} ({[f.name for f in payload]}), sink has {len(names)} ({names})"
        )
    kinds = [f.dataType for f in (target if isinstance(target, T.StructType) else payload)]
    wrong = [
        f"column {place} ({f.name} {f.dataType.simpleString()}) does not fit {name} {kind.simpleString()}"
        for place, (f, name, kind) in enumerate(zip(payload, names, kinds, strict=True), 1) if not fits(f.dataType, kind)
    ]
    if wrong:
        raise ValueError("column type mismatch: " + "; ".join(wrong))
    return rows.select(*[F.col(f.name).cast(kind).alias(name) for f, name, kind in zip(payload, names, kinds, strict=True)], *passthrough)


def sorted_entries(image: Column) -> Column:
    """A map as a sorted array of entries, so two images can be compared."""
    return F.array_sort(F.map_entries(image))


def differing_columns(a: Column, b: Column) -> Column:
    """Sorted names of columns whose values differ between two text images.

    A column present on one side only differs; null equals only null.
    """
    names = F.array_sort(F.array_union(F.map_keys(a), F.map_keys(b)))
    return F.filter(
        names,
        lambda k: ~(F.map_contains_key(a, k) & F.map_contains_key(b, k)) | ~a[k].eqNullSafe(b[k]),
    )
