import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from helpers import records, rows_of
from tidemark.plans import debezium_views as dv

SRC = {"name": "src", "db": "app", "table": "users", "file": "mysql-bin.001004", "pos": 10, "row": 0, "ts_ms": 1000}

# Debezium events made up for the test: a snapshot read, an insert into a
# second table with a wide decimal, an update, a delete, and an event of
# another database.
CASES = [
    {"op": "r", "before": None, "after": {"user_id": 1, "username": "ann", "mobile": None}, "source": SRC},
    {"op": "c", "before": None, "after": {"id": 7, "amount": "__AMOUNT__"},
     "source": {**SRC, "table": "payments"}},
    {"op": "u", "before": {"user_id": 1, "username": "ann", "mobile": None},
     "after": {"user_id": 1, "username": "ann", "mobile": "m1"}, "source": SRC},
    {"op": "d", "before": {"user_id": 1, "username": "ann", "mobile": "m1"}, "after": None, "source": SRC},
    {"op": "c", "before": None, "after": {"user_id": 9}, "source": {**SRC, "db": "other"}},
]


def _raw(events):
    # Keep the decimal's digits exactly as written.
    return [json.dumps(e).replace('"__AMOUNT__"', "12345678901234567890.123456") for e in events]


@pytest.fixture()
def cases(spark):
    topics = ["src.app.users", "src.app.payments", "src.app.users", "src.app.users", "src.other.users"]
    return records(spark, _raw(CASES), topic=topics)


def test_change_log(cases):
    out = dv.change_log(cases, ["app"]).orderBy("src_offset", "step").collect()
    got = [(r.source, json.loads(r.data, parse_float=Decimal), r.op) for r in out]
    assert got == [
        ("src.app.users", {"user_id": 1, "username": "ann"}, "+I"),
        ("src.app.payments", {"id": 7, "amount": Decimal("12345678901234567890.123456")}, "+I"),
        ("src.app.users", {"user_id": 1, "username": "ann"}, "-U"),
        ("src.app.users", {"user_id": 1, "username": "ann", "mobile": "m1"}, "+U"),
        ("src.app.users", {"user_id": 1, "username": "ann", "mobile": "m1"}, "-D"),
    ]


def test_change_feed_keeps_nulls_and_any_op(cases):
    out = dv.change_feed(cases, ["app"]).orderBy("src_offset").collect()
    assert [r.op for r in out] == ["r", "c", "u", "d"]
    assert json.loads(out[0].after) == {"user_id": 1, "username": "ann", "mobile": None}
    assert out[0].binlog_file == "mysql-bin.001004" and out[0].before is None


# Incomplete and unknown events, made up for the test.
BAD = [
    None,
    '{"op":"u","before":null,"after":{"id":1},"source":{"db":"app","table":"t"}}',
    '{"op":"d","before":null,"after":null,"source":{"db":"app","table":"t"}}',
    '{"op":"t","source":{"db":"app","table":"t"}}',
    '{"op":"c","after":{"id":1}',
]


def test_quarantine(spark):
    q = rows_of(dv.quarantined(records(spark, BAD, topic="src.app.t")), "src_offset", "reason")
    assert q == [(1, "missing_image"), (2, "missing_image"), (3, "unknown_op"), (4, "malformed")]
    assert dv.change_log(records(spark, BAD, topic="src.app.t"), ["app"]).count() == 0


def test_payment_types(spark):
    ev = ('{"op":"c","before":null,"after":{"id":3,"member_id":4,"amount":99999999999999999999.10,'
          '"currency":"EUR","status":"PAID","paid_at":1791158400000,"note":null,"channel":"web"},'
          '"source":{"db":"billing","table":"payments","file":"mysql-bin.001001","pos":5}}')
    row = dv.payment_changes(records(spark, [ev], topic=dv.PAYMENTS_TOPIC)).first()
    assert row.amount == Decimal("99999999999999999999.10")
    assert row.channel == "web" and row.note is None and row.paid_at.year == 2026


def _member(op, before, after, file_no, pos):
    return json.dumps({"op": op, "before": before, "after": after,
                       "source": {"db": "crm", "table": "members", "file": f"mysql-bin.{file_no:06d}", "pos": pos}})


def test_snapshot_merge_and_reconcile(spark):
    snap = spark.createDataFrame(
        [(1, "a", None, "p", "t"), (2, "b", "m", "p", "t"), (2, "b", "m", "p", "t")],
        "user_id bigint, username string, mobile string, password string, create_time string")
    row = lambda i, n: {"user_id": i, "username": n, "mobile": None, "password": "p", "create_time": "t"}
    log = [
        _member("c", None, row(1, "a"), 1002, 1),
        _member("c", None, {**row(2, "b"), "mobile": "m"}, 1002, 2),
        _member("u", row(1, "a"), row(1, "a2"), 1003, 9),
        _member("d", {**row(2, "b"), "mobile": "m"}, None, 1004, 1),
        _member("c", None, row(3, "c"), 1004, 2),
    ]
    recs = records(spark, log, topic=dv.MEMBERS_TOPIC)
    merged = rows_of(dv.snapshot_merge(snap, recs), "user_id", "username")
    assert merged == [(1, "a2"), (3, "c")]
    assert dv.snapshot_log_reconcile(snap, recs).count() == 0
    assert dv.snapshot_rows(snap).count() == 2
    ups = dv.snapshot_to_upsert(snap, recs)
    assert ups.filter("origin = 'snapshot'").count() == 2
    assert ups.filter(F.col("value").isNull()).count() == 1


def test_dedup_and_drift(spark):
    ev = _member("c", None, {"user_id": 5, "username": "x"}, 1005, 3)
    later = _member("u", {"user_id": 5, "username": "x"}, {"user_id": 5, "username": "y", "channel": "k"}, 1005, 4)
    recs = records(spark, [ev, later, ev], topic=dv.MEMBERS_TOPIC, keys=['{"user_id":5}'] * 3)
    got = rows_of(dv.dedup_events(recs), "src_offset", "copies")
    assert got == [(0, 2), (1, 1)]
    drift = {r.column_name: r.images for r in dv.schema_drift(recs).collect()}
    assert drift == {"user_id": 4, "username": 4, "channel": 1}


def test_custom_mapper_runs_per_event(cases):
    out = dv.map_changes(cases, dv.field_changes, dv.FIELD_CHANGE_SCHEMA)
    upd = rows_of(out.filter("op = 'u'"), "column_name", "old_value", "new_value")
    assert upd == [("mobile", "null", '"m1"')]


def test_python_mapper_over_arrow_batches(cases):
    # Defined here so that Spark ships the function itself to the Python workers.
    def _count_ops(batches):
        import pyarrow as pa
        import pyarrow.compute as pc
        for batch in batches:
            table = pa.Table.from_batches([batch])
            keys = pc.binary_join_element_wise(table["db"], table["op"], "/")
            counts = pc.value_counts(keys)
            if len(counts) == 0:
                continue
            parts = [str(v).split("/") for v in counts.field("values").to_pylist()]
            yield pa.RecordBatch.from_pydict({
                "db": [p[0] for p in parts], "op": [p[1] for p in parts],
                "n": counts.field("counts").cast(pa.int64()).to_pylist(),
            })

    out = dv.map_changes_in_arrow(cases, _count_ops, "db string, op string, n long")
    got = {(r.db, r.op): n for r, n in [(r, r.n) for r in out.groupBy("db", "op").agg(F.sum("n").alias("n")).collect()]}
    assert got == {("app", "r"): 1, ("app", "c"): 1, ("app", "u"): 1, ("app", "d"): 1, ("other", "c"): 1}
