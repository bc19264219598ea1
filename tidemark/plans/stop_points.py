"""Where jobs that may not skip bad records stop."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators import canal, debezium, history
from tidemark.plans import history_views

PLACE = ["topic", "partition"]


def first_bad_records(canal_records: DataFrame, debezium_records: DataFrame, history_records: DataFrame) -> DataFrame:
    """The first undecodable record of each topic partition, and how many records stand before it.

    Returns topic, partition, stop_offset, reason, raw and records_before.  Partitions without a bad
    record give no row: a strict job over them succeeds.
    """
    decoded = [
        (canal.decode_messages(canal_records), canal.REASONS),
        (debezium.decode_events(debezium_records), debezium.REASONS),
        (history_views.decoded(history_records), history.REASONS),
    ]
    bad, all_records = None, None
    for (rows, reasons), records in zip(decoded, (canal_records, debezium_records, history_records), strict=True):
        found = rows.filter(F.col("decode_status").isin(*reasons)).select(
            "topic", F.col("src_partition").alias("partition"), F.struct("src_offset", F.col("decode_status").alias("reason"), "raw").alias("first"))
        places = records.select(*PLACE, "offset")
        bad = found if bad is None else bad.unionByName(found)
        all_records = places if all_records is None else all_records.unionByName(places)
    stops = bad.groupBy(*PLACE).agg(F.min("first").alias("first"))
    # One small row for each topic partition, so it can go to every task.
    limits = F.broadcast(stops.select(*PLACE, F.col("first.src_offset").alias("stop_offset")))
    before = all_records.join(limits, PLACE).filter(F.col("offset") < F.col("stop_offset")).distinct().groupBy(*PLACE).count()
    return stops.join(before, PLACE, "left").select(
        *PLACE, F.col("first.src_offset").alias("stop_offset"), "first.reason", "first.raw",
        F.coalesce("count", F.lit(0)).cast("bigint").alias("records_before"))


#: DuckDB reference SQL over views ``canal_bad``, ``debezium_bad`` and ``history_bad`` (topic, src_partition,
#: src_offset, reason, raw) and ``all_records`` (topic, partition, offset).
FIRST_BAD_RECORDS_SQL = """
WITH bad AS (
    SELECT * FROM canal_bad UNION ALL SELECT * FROM debezium_bad UNION ALL SELECT * FROM history_bad
), stops AS (
    SELECT *, row_number() OVER (PARTITION BY topic, src_partition ORDER BY src_offset) AS place FROM bad
)
SELECT topic, src_partition AS "partition", src_offset AS stop_offset, reason, raw,
       (SELECT count(DISTINCT "offset") FROM all_records a
        WHERE a.topic = s.topic AND a."partition" = s.src_partition AND a."offset" < s.src_offset) AS records_before
FROM stops s WHERE place = 1
"""
