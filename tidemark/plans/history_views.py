"""Jobs over a history topic capture (changelog-JSON ``{data, op}`` records)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators import changelog, history, records as rec
from tidemark.operators.sequence import next_value
from tidemark.operators.strict import stop_if_strict
from tidemark.sources.topics import dedupe_on

RECORD_ID = ["topic", "src_partition", "src_offset"]
FIELDS = history.USER_FIELDS
PAYLOAD = FIELDS[1:]


def decoded(records: DataFrame) -> DataFrame:
    """History records parsed, classified and de-duplicated by position."""
    base = records.select("topic", F.col("partition").alias("src_partition"),
                          F.col("offset").alias("src_offset"), "value")
    return stop_if_strict(history.decode_records(base).drop("value"), history.REASONS)


def quarantined(records: DataFrame) -> DataFrame:
    """History records that cannot be read as changelog rows, with the reason."""
    out = decoded(records).filter(F.col("decode_status") != "ok")
    return out.select("topic", "src_partition", "src_offset", F.col("decode_status").alias("reason"), "raw") \
        .transform(dedupe_on, RECORD_ID).drop("topic")


def inserts(records: DataFrame) -> DataFrame:
    """Every inserted row of the history topic with its fields as columns."""
    ok = decoded(records).filter((F.col("decode_status") == "ok") & (F.col("op") == "+I"))
    return ok.select("topic", "op", *FIELDS, "src_partition", "src_offset").transform(dedupe_on, RECORD_ID).drop("topic")


def latest(records: DataFrame) -> DataFrame:
    """The table the history topic stands for: last record per key, deletes left out."""
    ok = decoded(records).filter(F.col("decode_status") == "ok")
    out = changelog.latest_by_key(ok, ["user_id"], ["src_partition", "src_offset"], PAYLOAD)
    return out.select(*FIELDS)


def to_upsert(records: DataFrame) -> DataFrame:
    """Upsert records from the history topic.

    A ``-U`` is dropped when the next record of its topic partition (valid or
    not) is a ``+U`` of the same key, and becomes a tombstone otherwise.  The
    next record is found with a chunked scan per partition, so a topic
    partition is not processed by a single task.
    """
    rows = decoded(records).select("topic", "src_partition", "src_offset", "decode_status", "op", *FIELDS) \
        .transform(dedupe_on, RECORD_ID)
    nxt = F.struct(F.col("op").alias("op"), F.col("user_id").alias("user_id"))
    rows = next_value(rows, ["topic", "src_partition"], ["src_offset"], nxt, "_next")
    ok = rows.filter(F.col("decode_status") == "ok")
    paired = (F.col("_next.op") == "+U") & (F.col("_next.user_id") == F.col("user_id"))
    return rec.upsert_records(ok, ["user_id"], FIELDS, key_changed=~F.coalesce(paired, F.lit(False)),
                              carry=["src_partition", "src_offset"])


#: DuckDB reference SQL for ``inserts`` over a view named ``history_records``.
HISTORY_INSERT_ROWS_SQL = """
WITH h AS (
    SELECT DISTINCT topic, "partition" AS src_partition, "offset" AS src_offset, value FROM history_records
), t AS (
    SELECT *, try(decode(value)) AS v FROM h
), o AS (
    SELECT *, CASE WHEN v IS NOT NULL AND json_valid(v)
                   THEN coalesce(json_type(v) = 'OBJECT' AND json_type(v, '$.data') = 'OBJECT', false)
                   ELSE false END AS ok
    FROM t
), k AS (
    SELECT *, CASE WHEN ok THEN json_extract_string(v, '$.data.user_id') END AS uid FROM o
)
SELECT json_extract_string(v, '$.op') AS op, CAST(uid AS BIGINT) AS user_id,
       json_extract_string(v, '$.data.user_name') AS user_name,
       json_extract_string(v, '$.data.mobile') AS mobile,
       json_extract_string(v, '$.data.password') AS password,
       json_extract_string(v, '$.data.create_time') AS create_time,
       src_partition, src_offset
FROM k
WHERE ok AND regexp_full_match(coalesce(uid, ''), '[+-]?[0-9]+') AND TRY_CAST(uid AS BIGINT) IS NOT NULL
  AND json_extract_string(v, '$.op') = '+I'
"""
