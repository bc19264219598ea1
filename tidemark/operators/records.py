"""Building and reading topic records: upsert records and history records.

An *upsert record* is ``(key, value)`` JSON text: the key is the primary key
object, the value the whole row, and a null value (a tombstone) deletes the
key.  A *history record* is ``{"data": {...}, "op": "..."}`` with the row as a
JSON object and nulls written out, so a reader sees all four row kinds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.columns import json_record


def upsert_key(keys: Sequence[str]) -> Column:
    """The JSON key object of a row, fields in the given order."""
    return F.to_json(F.struct(*[F.col(k) for k in keys]))


def upsert_records(
    rows: DataFrame,
    keys: Sequence[str],
    payload: Sequence[str],
    op: str = "op",
    key_changed: Column | None = None,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Upsert records of a changelog.

    ``+I`` and ``+U`` give the whole row, ``-D`` a tombstone.  A ``-U`` gives a
    tombstone only when ``key_changed`` is true for it (its update moves the
    row to another key, so the old key must disappear); otherwise nothing, as
    the following ``+U`` overwrites the same key.
    """
    key_changed = F.lit(False) if key_changed is None else key_changed
    emit = F.col(op).isin("+I", "+U", "-D") | ((F.col(op) == "-U") & F.coalesce(key_changed, F.lit(False)))
    value = F.when(F.col(op).isin("+I", "+U"), json_record(*[F.col(c) for c in payload]))
    return rows.filter(emit).select(upsert_key(keys).alias("key"), value.alias("value"), *carry)


def history_value(payload: Sequence[str], op: str = "op") -> Column:
    """The history record ``{"data": {...}, "op": op}`` with nulls written."""
    return F.to_json(
        F.struct(F.struct(*[F.col(c) for c in payload]).alias("data"), F.col(op).alias("op")),
        {"ignoreNullFields": "false"},
    )


def history_records(rows: DataFrame, payload: Sequence[str], op: str = "op", carry: Sequence[str] = ()) -> DataFrame:
    """History records of a changelog, one per row of any kind."""
    return rows.select(history_value(payload, op).alias("value"), F.col(op).alias("op"), *carry)


def materialize_upserts(
    records: DataFrame,
    key_schema: str,
    value_schema: str,
    order: Sequence[str],
) -> DataFrame:
    """The table an upsert topic stands for: last value per key, tombstones removed.

    Keys are compared as parsed JSON, so two spellings of the same key object
    are one key.  The last record is found with a partial ``max`` aggregate.
    """
    parsed = records.select(
        F.from_json("key", key_schema).alias("_k"), "value", *order
    )
    last = parsed.groupBy("_k").agg(F.max(F.struct(*[F.col(c) for c in order], F.col("value"))).alias("_last"))
    live = last.filter(F.col("_last.value").isNotNull())
    return live.select(F.from_json("_last.value", value_schema).alias("_v")).select("_v.*")
