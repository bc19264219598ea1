import json

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from helpers import records, rows_of
from tidemark.operators import canal
from tidemark.operators.strict import strict_decoding
from tidemark.plans import canal_views as cv, roundtrip

PK = {"pkNames": ["user_id"]}

# Six messages of one partition, made up for the test: a DDL-like CREATE without
# isDdl, a two-row insert, updates with an explicit null and a missing key in
# ``old``, a key-changing update, a delete, and a re-insert with a null event
# time plus missing and extra fields.
CASES = [
    {"database": "shop", "table": "tb_user", "type": "CREATE", "es": 500, "ts": 505, "data": None},
    {"database": "shop", "table": "tb_user", "type": "INSERT", "es": 1000, "ts": 1005, **PK,
     "sqlType": {"user_id": 4, "username": 12},
     "data": [{"user_id": "1", "username": "ann", "mobile": None}, {"user_id": "2", "username": "张三", "mobile": "m2"}]},
    {"database": "shop", "table": "tb_user", "type": "UPDATE", "es": 2000, "ts": 2005, **PK,
     "data": [{"user_id": "1", "username": "ann", "mobile": "m1"}, {"user_id": "2", "username": "bo", "mobile": "m2"}],
     "old": [{"mobile": None}, {"username": "张三"}]},
    {"database": "shop", "table": "tb_user", "type": "UPDATE", "es": 2000, "ts": 2006, **PK,
     "data": [{"user_id": "3", "username": "bo", "mobile": "m2"}], "old": [{"user_id": "2"}]},
    {"database": "shop", "table": "tb_user", "type": "DELETE", "es": 3000, "ts": 3005, **PK,
     "data": [{"user_id": "1", "username": "ann", "mobile": "m1"}]},
    {"database": "shop", "table": "tb_user", "type": "INSERT", "es": None, "ts": 4005, **PK,
     "data": [{"user_id": "1", "username": "cy", "extra": "x"}]},
]

EXPECTED = [
    (1, 0, "+I", "1", "ann", None),
    (1, 1, "+I", "2", "张三", "m2"),
    (2, 0, "-U", "1", "ann", None),
    (2, 0, "+U", "1", "ann", "m1"),
    (2, 1, "-U", "2", "张三", "m2"),
    (2, 1, "+U", "2", "bo", "m2"),
    (3, 0, "-U", "2", "bo", "m2"),
    (3, 0, "+U", "3", "bo", "m2"),
    (4, 0, "-D", "1", "ann", "m1"),
    (5, 0, "+I", "1", "cy", None),
]


@pytest.fixture()
def cases(spark):
    return records(spark, CASES)


def test_changelog_rows(cases):
    rows = cv.changelog_rows(cases).select(
        "src_offset", "row_index", "op", F.col("image")["user_id"].alias("u"),
        F.col("image")["username"].alias("n"), F.col("image")["mobile"].alias("m"), "step")
    got = sorted((r.src_offset, r.row_index, r.op, r.u, r.n, r.m) for r in rows.collect())
    assert got == sorted(EXPECTED)
    steps = {(r.src_offset, r.row_index, r.op): r.step for r in rows.collect()}
    assert steps[(2, 0, "+U")] == 1 and steps[(2, 0, "-U")] == 0


def test_extra_field_kept_in_image(cases):
    img = cv.changelog_rows(cases).filter("src_offset = 5").first()["image"]
    assert img == {"user_id": "1", "username": "cy", "extra": "x"}


def test_create_without_ddl_flag_is_quarantined(cases):
    assert rows_of(cv.quarantined(cases), "src_offset", "reason") == [(0, "unknown_type")]


def test_latest_by_key(cases):
    got = rows_of(cv.latest_users(cases), "user_id", "user_name", "mobile")
    assert got == [(1, "cy", None), (3, "bo", "m2")]


def test_inserts_listing(cases):
    got = cv.inserts(cases)
    assert got.count() == 3
    assert got.filter(F.col("procTime").isNull()).count() == 0
    assert rows_of(got.filter("src_offset = 5"), "binlog_es", "user_id", "password") == [(None, 1, None)]


def test_upsert_records_and_tombstones(cases):
    out = cv.to_upsert(cases)
    assert out.count() == 8
    tombstones = rows_of(out.filter(F.col("value").isNull()), "src_offset", "key")
    assert tombstones == [(3, '{"user_id":2}'), (4, '{"user_id":1}')]
    value = json.loads(out.filter("src_offset = 5").first()["value"])
    assert value == {"user_id": 1, "user_name": "cy", "mobile": None, "password": None, "create_time": None}


def test_upsert_replay_equals_latest(cases):
    assert rows_of(roundtrip.materialize_user_upserts(cv.to_upsert(cases)), "user_id", "user_name") == \
        rows_of(cv.latest_users(cases), "user_id", "user_name")


def test_history_keeps_four_kinds(cases):
    out = cv.to_history(cases)
    assert out.count() == 10
    rec = json.loads(out.filter("src_offset = 3 and step = 0").first()["value"])
    assert rec == {"data": {"user_id": 2, "user_name": "bo", "mobile": "m2", "password": None,
                            "create_time": None}, "op": "-U"}


def test_roundtrip_is_clean(cases):
    assert roundtrip.inserts_roundtrip(cases).count() == 0


def test_key_change_updates(cases):
    assert rows_of(cv.key_change_updates(cases), "old_user_id", "new_user_id", "src_offset") == [(2, 3, 3)]


def test_metadata_keys(cases):
    with pytest.raises(ValueError) as err:
        cv.with_metadata(cases, ["database", "nope"])
    for key in canal.METADATA_KEYS:
        assert key in str(err.value)
    twice = cv.with_metadata(cases, ["binlog-type", "binlog-type", "event-timestamp"])
    assert twice.columns[:2] == ["binlog_type", "event_ts"]
    ups = twice.filter("src_offset = 2").select("binlog_type").distinct().collect()
    assert [r[0] for r in ups] == ["UPDATE"]


def test_payload_column_named_type_does_not_clash(spark):
    msg = {"database": "shop", "table": "t", "type": "INSERT", "es": 1, "ts": 2, "pkNames": ["id"],
           "data": [{"id": "7", "type": "gold"}]}
    out = cv.with_metadata(records(spark, [msg]), ["binlog-type"]).join(
        cv.changelog_rows(records(spark, [msg])), ["src_partition", "src_offset", "row_index", "step"])
    row = out.first()
    assert row["binlog_type"] == "INSERT" and row["image"]["type"] == "gold"


# Broken and odd values, made up for the test.
BAD = [
    None,
    "",
    '{"data":[{"user_id":"1"',
    "[1, 2]",
    '{"type":"QUERY","isDdl":false,"data":null}',
    '{"type":"insert","data":[]}',
    '{"type":"INSERT","data":null}',
    '{"type":"INSERT","data":"x"}',
    '{"type":"INSERT","pkNames":["user_id"],"data":[{"user_id":"12e3"}]}',
    '{"type":"INSERT","pkNames":["user_id"],"data":[{"user_id":"1"},{"user_id":""}]}',
    '{"type":"ALTER","isDdl":true,"data":null,"sql":"ALTER TABLE t ADD c INT","database":"shop","table":"t"}',
    b"\xff\xfe{}",
]


def test_quarantine_reasons(spark):
    q = dict(rows_of(cv.quarantined(records(spark, BAD)), "src_offset", "reason"))
    assert q == {2: "malformed", 3: "malformed", 4: "unknown_type", 5: "unknown_type", 6: "no_data",
                 7: "no_data", 8: "bad_key", 9: "bad_key", 11: "malformed"}
    assert cv.changelog_rows(records(spark, BAD)).count() == 0
    ddl = cv.ddl_events(records(spark, BAD)).collect()
    assert [(r.ddl_type, r.statement) for r in ddl] == [("ALTER", "ALTER TABLE t ADD c INT")]


def test_captured_twice_counts_once(spark):
    twice = records(spark, CASES + CASES, offsets=list(range(6)) * 2)
    assert cv.changelog_rows(twice).count() == 10
    assert cv.inserts(twice).count() == 3
    counts = cv.change_counts_hourly(twice).agg(F.sum("messages"), F.sum("rows_changed")).first()
    assert tuple(counts) == (5, 7)


def test_resent_at_later_offset_emits_again(spark):
    again = records(spark, CASES + [CASES[1]], offsets=list(range(7)))
    assert cv.inserts(again).count() == 5
    resent = cv.resent_messages(again).collect()
    assert [(r.first_offset, r.last_offset, r.copies) for r in resent] == [(1, 6, 2)]


def test_column_change_counts(cases):
    got = rows_of(cv.column_change_counts(cases), "column_name", "named", "changed")
    assert got == [("mobile", 1, 1), ("user_id", 1, 1), ("username", 1, 1)]


def test_typed_order_conversion_quarantine(spark):
    msgs = [
        {"database": "shop", "table": "tb_order", "type": "INSERT", "es": 1, "ts": 2, "pkNames": ["order_id"],
         "data": [{"order_id": "5", "user_id": "1", "amount": "12.30", "status": "PAID",
                   "update_time": "2026-10-05 01:02:03"}]},
        {"database": "shop", "table": "tb_order", "type": "INSERT", "es": 1, "ts": 2, "pkNames": ["order_id"],
         "data": [{"order_id": "6", "user_id": "1", "amount": "abc", "status": "PAID"}]},
    ]
    recs = records(spark, msgs)
    rows = cv.order_changes(recs).collect()
    assert len(rows) == 1 and str(rows[0]["amount"]) == "12.30"
    assert str(rows[0]["update_time"]) == "2026-10-05 01:02:03"
    assert rows_of(cv.order_conversion_quarantine(recs), "src_offset") == [(1,)]


def test_non_integer_old_key_does_not_fail_the_job(spark):
    # A made-up update whose old image names a key that is not an integer.
    msg = {"database": "shop", "table": "tb_user", "type": "UPDATE", "es": 1, "ts": 2, "pkNames": ["user_id"],
           "data": [{"user_id": "4", "username": "d"}], "old": [{"user_id": "x4"}]}
    recs = records(spark, [msg])
    assert rows_of(cv.latest_users(recs), "user_id") == [(4,)]
    assert rows_of(cv.key_change_updates(recs), "old_user_id", "new_user_id") == [(None, 4)]


def test_keep_old_keys_on_key_change(cases):
    out = cv.to_upsert(cases, on_key_change="keep")
    assert out.count() == 7
    assert rows_of(out.filter(F.col("value").isNull()), "src_offset") == [(4,)]
    with pytest.raises(ValueError):
        cv.to_upsert(cases, on_key_change="drop")


def test_strict_jobs_stop_at_a_bad_record(spark):
    with strict_decoding():
        bad, good = cv.inserts(records(spark, BAD)), cv.inserts(records(spark, CASES[1:]))
    with pytest.raises(PySparkException, match="undecodable record in topic ods_binlog partition 0 offset [0-9]+: "):
        bad.collect()
    assert good.count() == cv.inserts(records(spark, CASES[1:])).count() > 0
    assert cv.inserts(records(spark, BAD)).count() >= 0  # strict only where asked for
