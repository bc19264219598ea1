import json

from pyspark.sql import functions as F

from helpers import records, rows_of
from tidemark.plans import history_views as hv


def rec(op, uid, name="n", **kw):
    data = {"user_id": uid, "user_name": name, "mobile": None, "password": "p", "create_time": "t"}
    data.update(kw)
    return json.dumps({"data": data, "op": op}) if op is not None else json.dumps({"data": data})


# History records made up for the test: a quoted key, an update pair, a
# delete, a key-changing update pair, a record without op and broken text.
VALUES = [
    rec("+I", 1),
    rec("+I", "2"),
    rec("-U", 1),
    rec("+U", 1, "n2"),
    rec("-D", 2),
    rec("-U", 1, "n2"),
    rec("+U", 5, "n2"),
    rec(None, 3),
    '{"data":{"user_id":4',
    rec("+I", "x"),
    None,
]


def test_quarantine_reasons(spark):
    got = rows_of(hv.quarantined(records(spark, VALUES, topic="dwd_binlog")), "src_offset", "reason")
    assert got == [(7, "bad_op"), (8, "malformed"), (9, "bad_key"), (10, "malformed")]


def test_inserts_and_latest(spark):
    recs = records(spark, VALUES, topic="dwd_binlog")
    assert rows_of(hv.inserts(recs), "user_id", "src_offset") == [(1, 0), (2, 1)]
    assert rows_of(hv.latest(recs), "user_id", "user_name") == [(5, "n2")]


def test_upsert_pairs_and_key_changes(spark):
    out = hv.to_upsert(records(spark, VALUES, topic="dwd_binlog"))
    tomb = rows_of(out.filter(F.col("value").isNull()), "src_offset", "key")
    assert tomb == [(4, '{"user_id":2}'), (5, '{"user_id":1}')]
    assert out.count() == 6
