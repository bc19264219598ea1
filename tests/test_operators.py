import json

import pytest
from pyspark.sql import functions as F

from helpers import records, rows_of
from test_canal import CASES
from test_debezium import _member
from tidemark.operators import changelog
from tidemark.operators.merge import merge_changes, read_version
from tidemark.plans import canal_views as cv, debezium_views as dv
from tidemark.sources.snapshot import snapshot_changelog
from tidemark.streaming.sinks import topic_log, with_position


def test_align_by_position_renames_and_checks_counts(spark):
    df = spark.createDataFrame([(1, "a", "+I")], "id int, username string, op string")
    out = changelog.align_by_position(df, ["user_id", "user_name"], passthrough=["op"])
    assert out.columns == ["user_id", "user_name", "op"]
    with pytest.raises(ValueError):
        changelog.align_by_position(df, ["user_id"], passthrough=["op"])


def test_flatten_and_kind_filters(spark):
    df = spark.createDataFrame([("+I", (1, "a"), "INSERT"), ("-U", (1, "a"), "UPDATE"), ("+U", (1, "b"), "UPDATE")],
                               "op string, data struct<user_id:int,name:string>, binlog_type string")
    flat = changelog.flatten_struct(df, "data", keep=["op"])
    assert flat.columns == ["op", "user_id", "name"]
    assert changelog.filter_row_kind(df, ["+U"]).count() == 1
    assert changelog.filter_change_type(df, ["UPDATE"]).count() == 2


def test_snapshot_changelog_dedupes_and_orders_first(spark):
    snap = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b")], "user_id bigint, username string")
    out = snapshot_changelog(snap)
    assert rows_of(out, "op", "user_id", "seq_major", "seq_minor") == [("+I", 1, -1, 0), ("+I", 2, -1, 0)]


def test_topic_log_carries_positions_and_ascending_offsets(spark):
    order = ["src_partition", "src_offset", "row_index", "step"]
    log = [topic_log(cv.to_upsert(records(spark, CASES)), F.lit("users"), order, batch, partitions=4) for batch in (0, 1)]
    rows = with_position(log[0], "src_partition int, src_offset bigint, row_index int, step int").collect()
    assert sorted((r.src_offset, r.step) for r in rows) == sorted(tuple(r) for r in cv.to_upsert(records(spark, CASES)).select("src_offset", "step").collect())
    for a in rows:
        for b in rows:
            if a.partition == b.partition and a.src_offset < b.src_offset:
                assert a.offset < b.offset
    assert max(r.offset for r in rows) < min(r.offset for r in log[1].collect())
    assert log[0].groupBy("key").agg(F.countDistinct("partition").alias("n")).filter("n > 1").isEmpty()
    with pytest.raises(ValueError):
        topic_log(cv.to_upsert(records(spark, CASES)), F.lit("users"), order, 1 << 23)


def test_merge_changes_semantics(spark):
    cur = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    ch = spark.createDataFrame([(1, 5, "a2", False), (2, 6, None, True), (3, 7, "c", False), (1, 4, "old", False)],
                               "k int, seq int, v string, d boolean")
    out = merge_changes(cur, ch, ["k"], ["seq"], ["v"], F.col("d"))
    assert rows_of(out, "k", "v") == [(1, "a2"), (3, "c")]


def test_member_merge_is_idempotent(spark, scratch):
    snap = spark.createDataFrame([(1, "a", None, "p", "t")],
                                 "user_id bigint, username string, mobile string, password string, create_time string")
    row = lambda i, n: {"user_id": i, "username": n, "mobile": None, "password": "p", "create_time": "t"}
    log = [_member("u", row(1, "a"), row(1, "a2"), 1003, 9), _member("c", None, row(3, "c"), 1004, 2),
           _member("c", None, row(9, "z"), 1001, 2)]
    recs = records(spark, log, topic=dv.MEMBERS_TOPIC)
    target = f"{scratch}/members"
    assert dv.merge_member_changes(spark, target, snap, recs) == 1
    first = rows_of(read_version(spark, target), "user_id", "username")
    assert first == rows_of(dv.snapshot_merge(snap, recs), "user_id", "username") == [(1, "a2"), (3, "c")]
    assert dv.merge_member_changes(spark, target, snap, recs) == 2
    assert rows_of(read_version(spark, target), "user_id", "username") == first


def test_replayed_batch_is_written_once(spark, scratch):
    from tidemark.streaming.sinks import TableOutput, read_table, write_batch
    batch = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    outputs = [TableOutput("t", lambda b: b, order=["k"])]
    write_batch(batch, 0, scratch, outputs)
    write_batch(batch, 0, scratch, outputs)
    write_batch(batch, 1, scratch, outputs)
    assert read_table(spark, scratch, "t").count() == 4


def test_kafka_options_map_consumer_settings():
    from tidemark.sources.topics import kafka_options
    opts = kafka_options("broker:9092", "ods_binlog", session_timeout_ms=90000, request_timeout_ms=325000)
    assert opts["kafka.bootstrap.servers"] == "broker:9092" and opts["subscribe"] == "ods_binlog"
    assert opts["startingOffsets"] == "earliest" and opts["includeHeaders"] == "true"
    assert opts["kafka.session.timeout.ms"] == "90000" and opts["kafka.request.timeout.ms"] == "325000"
    assert not any("auto.commit" in k for k in opts)
