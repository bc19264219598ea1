"""Streaming jobs equal their batch counterparts across batches and restarts."""

import os

import pytest
from pyspark.sql import functions as F

from helpers import records
from test_canal import CASES
from tidemark.plans import canal_views as cv, debezium_views as dv, history_views as hv
from tidemark.sources.topics import read_capture_stream
from tidemark.streaming import jobs, sinks


def _split(df, folder, parts):
    """Write ``df`` as ``parts`` files, one folder each, so they can arrive one by one."""
    paths = []
    for i in range(parts):
        p = os.path.join(folder, f"part{i}")
        df.filter(F.pmod(F.col("offset"), F.lit(parts)) == i).coalesce(1).write.parquet(p)
        paths.append(p)
    return paths


def _feed(paths, inbox):
    """Move the files of each written folder into the stream's input folder."""
    for p in paths:
        for name in sorted(os.listdir(p)):
            if name.endswith(".parquet"):
                os.link(os.path.join(p, name), os.path.join(inbox, f"{os.path.basename(p)}-{name}"))


def _plain(value):
    if isinstance(value, dict):
        return tuple(sorted(value.items()))
    if isinstance(value, list):
        return tuple(_plain(v) for v in value)
    return value


def _bag(df, cols):
    return sorted((tuple(_plain(r[c]) for c in cols) for r in df.select(*cols).collect()), key=repr)


def _same(a, b):
    cols = a.columns
    assert sorted(cols) == sorted(b.columns)
    assert _bag(a, cols) == _bag(b, cols)


@pytest.fixture()
def canal_capture(spark, data_root):
    return spark.read.parquet(os.path.join(data_root, "sf0.001", "canal_records.parquet"))


def _run_in_two_parts(spark, df, scratch, start):
    """Run a job on the first half of the files, stop, then resume on the rest."""
    parts = _split(df, os.path.join(scratch, "split"), 4)
    inbox = os.path.join(scratch, "inbox")
    os.makedirs(inbox)
    root, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    _feed(parts[:2], inbox)
    start(inbox, root, ckpt).awaitTermination()
    _feed(parts[2:], inbox)
    start(inbox, root, ckpt).awaitTermination()
    start(inbox, root, ckpt).awaitTermination()
    return root


def _stateless(spark, outputs):
    def start(inbox, root, ckpt):
        return jobs.start_tables(jobs.open_stream(spark, inbox, 1), outputs, root, ckpt)
    return start


def test_changelog_stream_exactly_once(spark, canal_capture, scratch):
    twice = canal_capture.unionByName(canal_capture.filter("offset % 3 = 0"))
    root = _run_in_two_parts(spark, twice, scratch, _stateless(spark, jobs.canal_changelog_outputs()))
    _same(jobs.read_output(spark, root, "changelog"), cv.changelog_rows(canal_capture))
    _same(jobs.read_output(spark, root, "quarantine"), cv.quarantined(canal_capture))


def test_upsert_stream_matches_batch(spark, canal_capture, scratch):
    root = _run_in_two_parts(spark, canal_capture, scratch, _stateless(spark, jobs.canal_upsert_outputs()))
    want = cv.to_upsert(canal_capture)
    got = jobs.read_records(spark, root, jobs.CANAL_POSITION)
    _same(got.select(want.columns), want)
    assert got.select("partition", "offset").distinct().count() == got.count()
    assert got.groupBy("key").agg(F.countDistinct("partition").alias("n")).filter("n > 1").isEmpty()


def test_history_topic_is_read_by_history_jobs(spark, canal_capture, scratch):
    root = _run_in_two_parts(spark, canal_capture, scratch, _stateless(spark, jobs.canal_history_outputs()))
    topic = sinks.read_topic(spark, root, "records", jobs.HISTORY_TOPIC)
    got = hv.inserts(topic).select("user_id", "user_name", "mobile", "password", "create_time")
    want = cv.inserts(canal_capture).select("user_id", F.col("username").alias("user_name"), "mobile", "password", "create_time")
    _same(got, want)
    _same(hv.latest(topic).select(cv.latest_users(canal_capture).columns), cv.latest_users(canal_capture))


def test_inserts_and_change_log_streams_match_batch(spark, canal_capture, data_root, scratch):
    root = _run_in_two_parts(spark, canal_capture, os.path.join(scratch, "i"), _stateless(spark, jobs.canal_inserts_outputs()))
    _same(jobs.read_output(spark, root, "inserts").drop("procTime"), cv.inserts(canal_capture).drop("procTime"))
    _same(jobs.read_output(spark, root, "quarantine"), cv.quarantined(canal_capture))
    dbz = spark.read.parquet(os.path.join(data_root, "sf0.001", "debezium_records.parquet"))
    root = _run_in_two_parts(spark, dbz, os.path.join(scratch, "l"), _stateless(spark, jobs.database_log_outputs()))
    _same(jobs.read_output(spark, root, "log", schema=jobs.CHANGE_LOG, format="json"), dv.change_log(dbz))


def test_order_totals_stream_takes_back_what_changes_replace(spark, canal_capture, scratch):
    def start(inbox, root, ckpt):
        return jobs.start_order_totals(read_capture_stream(spark, inbox, 1), root, ckpt)
    twice = canal_capture.unionByName(canal_capture.filter("offset % 3 = 0"))
    root = _run_in_two_parts(spark, twice, scratch, start)
    want = cv.latest_orders(canal_capture).groupBy("status").agg(
        F.count("*").alias("orders"), F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(22,2)").alias("total_amount"))
    _same(jobs.read_order_totals(spark, root), want)


def test_order_totals_take_back_changes_from_before_the_log_was_written_whole(spark, scratch):
    """Made-up changes of orders."""
    def message(order, status, amount):
        row = {"order_id": str(order), "user_id": "7", "amount": amount, "status": status, "remark": None, "update_time": None}
        return {"data": [row], "old": None, "type": "INSERT", "database": "shop", "table": "tb_order", "isDdl": False, "es": 1, "ts": 1, "pkNames": ["order_id"]}

    batches = [[(1, "CREATED", "1.50"), (2, "PAID", None)], [(3, "PAID", "4.00")], [(3, "CREATED", "5.00")], [(1, "PAID", "2.00")]]
    for i, batch in enumerate(batches):
        records(spark, [message(*x) for x in batch], offsets=[10 * i + k for k in range(len(batch))]).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        jobs.start_order_totals(read_capture_stream(spark, f"{scratch}/in", 1), f"{scratch}/out", f"{scratch}/checkpoint", full_every=2).awaitTermination()
    got = jobs.read_order_totals(spark, f"{scratch}/out").collect()
    assert sorted((r.status, r.orders, str(r.total_amount)) for r in got) == [("CREATED", 1, "5.00"), ("PAID", 2, "2.00")]


def test_rows_of_a_hot_key_fill_several_files_in_log_order(spark, scratch):
    rows = spark.range(20_000).selectExpr("1 AS user_id", "id AS place")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # the rows are few
    sinks.write_batch(rows, 0, str(scratch), [sinks.TableOutput("hot", lambda b: b, ["place"])])
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    files = spark.read.parquet(f"{scratch}/hot").select("place", F.input_file_name().alias("file"))
    spans = files.groupBy("file").agg(F.min("place").alias("a"), F.max("place").alias("b")).orderBy("file").collect()
    assert len(spans) > 1 and all(x.b < y.a for x, y in zip(spans, spans[1:]))


def test_latest_stream_matches_batch(spark, canal_capture, scratch):
    def start(inbox, root, ckpt):
        return jobs.start_latest_users(read_capture_stream(spark, inbox, 1), root, ckpt)
    root = _run_in_two_parts(spark, canal_capture, scratch, start)
    _same(jobs.read_latest_users(spark, root), cv.latest_users(canal_capture))


def test_windows_stream_matches_batch(spark, canal_capture, scratch):
    def start(inbox, root, ckpt):
        return jobs.start_change_rate_windows(jobs.open_stream(spark, inbox, 1), root, ckpt)
    root = _run_in_two_parts(spark, canal_capture, scratch, start)
    got = jobs.read_change_rate_windows(spark, root)
    msgs = cv._counted_messages(canal_capture).filter("es is not null").dropDuplicates(cv.MESSAGE_ID)
    want = msgs.groupBy("database", "table_name", F.timestamp_millis(F.col("es") - F.pmod("es", F.lit(300000)))
                        .alias("window_start")).agg(F.count(F.lit(1)).alias("messages"),
                                                    F.sum("elements").cast("bigint").alias("rows_changed"))
    _same(got, want)


def test_stale_insert_after_delete_stays_deleted(spark, scratch):
    inbox = os.path.join(scratch, "inbox")
    os.makedirs(inbox)
    root, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    newer = records(spark, CASES[4:5], offsets=[4])
    older = records(spark, CASES[1:2], offsets=[1])
    newer.coalesce(1).write.parquet(os.path.join(scratch, "a"))
    older.coalesce(1).write.parquet(os.path.join(scratch, "b"))
    _feed([os.path.join(scratch, "a")], inbox)
    jobs.start_latest_users(read_capture_stream(spark, inbox), root, ckpt).awaitTermination()
    _feed([os.path.join(scratch, "b")], inbox)
    jobs.start_latest_users(read_capture_stream(spark, inbox), root, ckpt).awaitTermination()
    got = sorted(r.user_id for r in jobs.read_latest_users(spark, root).collect())
    assert got == [2]


def test_history_and_members_streams(spark, data_root, scratch):
    base = os.path.join(data_root, "sf0.001")
    hist = spark.read.parquet(os.path.join(base, "history_records.parquet"))
    root = _run_in_two_parts(spark, hist, os.path.join(scratch, "h"), _stateless(spark, jobs.history_inserts_outputs()))
    _same(jobs.read_output(spark, root, "inserts"), hv.inserts(hist))

    dbz = spark.read.parquet(os.path.join(base, "debezium_records.parquet"))
    snap = spark.read.parquet(os.path.join(base, "member_snapshot.parquet"))

    def start(inbox, r, ckpt):
        return jobs.start_members_replica(read_capture_stream(spark, inbox, 1), snap, r, ckpt)
    root = _run_in_two_parts(spark, dbz, os.path.join(scratch, "m"), start)
    _same(jobs.read_members_replica(spark, root), dv.snapshot_merge(snap, dbz))


def test_archive_once(spark, canal_capture, scratch):
    def start(inbox, root, ckpt):
        return jobs.start_topic_archive(jobs.open_stream(spark, inbox, 1), root, ckpt)
    twice = canal_capture.unionByName(canal_capture.filter("offset % 5 = 0"))
    root = _run_in_two_parts(spark, twice, scratch, start)
    got = jobs.read_topic_archive(spark, root)
    assert got.count() == canal_capture.dropDuplicates(["topic", "partition", "offset"]).count()
    assert got.dropDuplicates(["topic", "partition", "offset"]).count() == got.count()


def test_half_finished_batch_is_written_once(spark, scratch):
    """An attempt that left files but did not complete its folder adds nothing to the table."""
    rows = spark.range(10)
    out = sinks.TableOutput("numbers", lambda batch: batch)
    rows.limit(4).write.parquet(f"{scratch}/numbers/_batch_id-0-left")
    for _ in range(2):
        sinks.write_batch(rows, 0, str(scratch), [out])
    assert spark.read.parquet(f"{scratch}/numbers").count() == 10


def test_snapshot_upserts_stream(spark, data_root, scratch):
    base = os.path.join(data_root, "sf0.001")
    dbz = spark.read.parquet(os.path.join(base, "debezium_records.parquet"))
    snap = spark.read.parquet(os.path.join(base, "member_snapshot.parquet"))

    def start(inbox, root, ckpt):
        return jobs.start_snapshot_upserts(jobs.open_stream(spark, inbox, 1), snap, root, ckpt)
    root = _run_in_two_parts(spark, dbz, scratch, start)
    want = dv.snapshot_to_upsert(snap, dbz)
    got = jobs.read_records(spark, root, jobs.MEMBER_POSITION)
    _same(got.select(want.columns), want)
    first, last = (getattr(F, f)("offset") for f in ("min", "max"))
    ends = {(r.partition, r.origin): r for r in got.groupBy("partition", "origin").agg(first.alias("first"), last.alias("last")).collect()}
    assert all(r.last < ends[p, "log"].first for (p, origin), r in ends.items() if origin == "snapshot" and (p, "log") in ends)
