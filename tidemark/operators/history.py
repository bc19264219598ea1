"""History topics: changelog-JSON records ``{"data": {...}, "op": "..."}``.

``op`` is plain data here: reading a ``-D`` record retracts nothing, so a
history topic can be filtered, replayed and materialised like any table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.columns import is_long_text
from tidemark.sources.topics import value_text, with_json_object

ROW_KINDS = ["+I", "-U", "+U", "-D"]
REASONS = ["malformed", "bad_key", "bad_op"]

USER_FIELDS = ["user_id", "user_name", "mobile", "password", "create_time"]


def record_schema(fields: Sequence[str]) -> T.StructType:
    """Schema of a history record whose data fields are read as text.

    A quoted and an unquoted integer both arrive as its digits, so the key can
    be checked and cast afterwards.
    """
    return T.StructType([
        T.StructField("op", T.StringType()),
        T.StructField("data", T.StructType([T.StructField(f, T.StringType()) for f in fields])),
    ])


def decode_records(records: DataFrame, fields: Sequence[str] = USER_FIELDS, key: str = "user_id",
                   value_column: str = "value") -> DataFrame:
    """Parse and classify history records.

    ``decode_status`` is ``ok`` or the first reason that applies:
    ``malformed`` (null, not a JSON object, or no object ``data``), ``bad_key``
    (the key is absent, null or not a base-10 integer) or ``bad_op``.
    """
    raw = value_text(F.col(value_column))
    base = records.select("*", raw.alias("raw"))
    parsed = with_json_object(base, "raw", record_schema(fields), "_rec")
    rec = F.col("_rec")
    key_text = rec["data"][key]
    status = (
        F.when(rec.isNull() | rec["data"].isNull(), "malformed")
        .when(~is_long_text(key_text), "bad_key")
        .when(~F.coalesce(rec["op"].isin(*ROW_KINDS), F.lit(False)), "bad_op")
        .otherwise("ok")
    )
    return parsed.select(
        "*",
        status.alias("decode_status"),
        rec["op"].alias("op"),
        *[(key_text.try_cast("bigint") if f == key else rec["data"][f]).alias(f) for f in fields],
    ).drop("_rec")
