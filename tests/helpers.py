"""Builders for small topic captures used by the tests."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import types as T

TOPIC_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("headers", T.ArrayType(T.StructType([
        T.StructField("key", T.StringType()), T.StructField("value", T.BinaryType())]))),
])

BASE_TIME = dt.datetime(2026, 10, 5, tzinfo=dt.timezone.utc)


def encode(value):
    if value is None:
        return None
    if isinstance(value, bytes):
        return bytearray(value)
    if isinstance(value, str):
        return bytearray(value.encode("utf-8"))
    return bytearray(json.dumps(value, ensure_ascii=False).encode("utf-8"))


def records(spark, values, topic="ods_binlog", partition=0, offsets=None, keys=None, partitions=None):
    """A topic capture holding ``values`` (dicts become JSON) at consecutive offsets."""
    offsets = offsets if offsets is not None else list(range(len(values)))
    partitions = partitions if partitions is not None else [partition] * len(values)
    keys = keys if keys is not None else [None] * len(values)
    topics = topic if isinstance(topic, list) else [topic] * len(values)
    rows = [
        (topics[i], partitions[i], offsets[i], BASE_TIME + dt.timedelta(seconds=offsets[i]), 0,
         encode(keys[i]), encode(v), [])
        for i, v in enumerate(values)
    ]
    return spark.createDataFrame(rows, TOPIC_SCHEMA)


def rows_of(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())
