"""Debezium, history and order jobs against plain-Python replays."""

import json
import math
import os
from decimal import Decimal

import pytest

import bruteforce as bf
from tidemark.plans import catalog

USER = ["user_id", "user_name", "mobile", "password", "create_time"]


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_debezium_quarantine_and_log(spark, folder):
    evs = bf.debezium_events(folder)
    want_q = sorted((e["topic"], e["p"], e["o"], e["status"]) for e in evs
                    if e["status"] in ("malformed", "unknown_op", "missing_image"))
    got_q = sorted((r.topic, r.src_partition, r.src_offset, r.reason)
                   for r in catalog.debezium_quarantine(spark, folder).collect())
    assert got_q == want_q
    want = []
    for e in evs:
        if e["status"] != "ok" or e["db"] not in ("crm", "billing"):
            continue
        nn = lambda img: {k: v for k, v in img.items() if v is not None}
        if e["op"] in ("c", "r"):
            want.append((e["topic"], e["p"], e["o"], 0, "+I", nn(e["after"])))
        elif e["op"] == "d":
            want.append((e["topic"], e["p"], e["o"], 0, "-D", nn(e["before"])))
        else:
            want.append((e["topic"], e["p"], e["o"], 0, "-U", nn(e["before"])))
            want.append((e["topic"], e["p"], e["o"], 1, "+U", nn(e["after"])))
    got = [(r.source, r.src_partition, r.src_offset, r.step, r.op, json.loads(r.data, parse_float=Decimal))
           for r in catalog.database_change_log(spark, folder).collect()]
    key = lambda t: t[:4]
    assert sorted(got, key=key) == sorted(want, key=key)


def test_payments_latest_exact(spark, folder):
    last = {}
    for e in sorted(bf.debezium_events(folder), key=lambda e: (e["p"], e["o"])):
        usable = e["status"] == "ok" or e["status"] == "missing_image" and e.get("op") == "u" and e.get("after") is not None
        if usable and e["topic"] == "east.billing.payments":
            img = e["before"] if e["op"] == "d" else e["after"]
            last[img["id"]] = (e["op"], img)
    want = {k: (Decimal(img["amount"]).quantize(Decimal("0.01")) if img.get("amount") is not None else None,
                img.get("currency"), img.get("status"), img.get("channel"))
            for k, (op, img) in last.items() if op != "d"}
    got = {r.id: (r.amount, r.currency, r.status, r.channel) for r in catalog.payments_latest(spark, folder).collect()}
    assert got == want


def test_snapshot_merge_equals_log_replay(spark, folder):
    evs = [e for e in bf.debezium_events(folder) if e["topic"] == "east.crm.members"
           and e.get("op") in ("c", "u", "d") and e["status"] in ("ok", "missing_image")
           and (e["op"] == "d" and e["before"] is not None or e["op"] != "d" and e["after"] is not None)]
    pos = (1003, 4)
    table = {}
    import pyarrow.parquet as pq
    for r in pq.read_table(f"{folder}/member_snapshot.parquet").to_pylist():
        table[r["user_id"]] = (r["username"], r["mobile"], r["password"], r["create_time"])
    for e in sorted(evs, key=lambda e: (bf.file_no(e["file"]), e["pos"], e["o"])):
        if (bf.file_no(e["file"]), e["pos"]) < pos:
            continue
        if e["op"] == "d":
            table.pop(e["before"]["user_id"], None)
        else:
            a = e["after"]
            table[a["user_id"]] = (a.get("username"), a.get("mobile"), a.get("password"), a.get("create_time"))
    got = {r.user_id: (r.username, r.mobile, r.password, r.create_time)
           for r in catalog.snapshot_merge(spark, folder).collect()}
    assert got == table


def test_history_jobs(spark, folder):
    recs = bf.history_records(folder)
    want_q = sorted((h["p"], h["o"], h["status"]) for h in recs if h["status"] != "ok")
    got_q = sorted((r.src_partition, r.src_offset, r.reason) for r in catalog.history_quarantine(spark, folder).collect())
    assert got_q == want_q
    last = {}
    for h in recs:
        if h["status"] == "ok":
            last[h["uid"]] = h
    want = {k: tuple(h["data"].get(c) for c in USER[1:]) for k, h in last.items() if h["op"] in ("+I", "+U")}
    got = {r.user_id: (r.user_name, r.mobile, r.password, r.create_time)
           for r in catalog.history_latest(spark, folder).collect()}
    assert got == want
    emitted = []
    for j, h in enumerate(recs):
        if h["status"] != "ok":
            continue
        nxt = recs[j + 1] if j + 1 < len(recs) and recs[j + 1]["p"] == h["p"] and recs[j + 1]["topic"] == h["topic"] else None
        if h["op"] in ("+I", "+U"):
            emitted.append((h["p"], h["o"], h["uid"], True))
        elif h["op"] == "-D":
            emitted.append((h["p"], h["o"], h["uid"], False))
        elif not (nxt and nxt.get("op") == "+U" and nxt.get("uid") == h["uid"]):
            emitted.append((h["p"], h["o"], h["uid"], False))
    got = sorted((r.src_partition, r.src_offset, json.loads(r.key)["user_id"], r.value is not None)
                 for r in catalog.history_to_upsert(spark, folder).collect())
    assert got == sorted(emitted)


def test_order_jobs(spark, folder):
    msgs = bf.canal_messages(folder)
    rows = bf.changelog(msgs, "shop", "tb_order")
    last = {}
    for p, o, i, s, op, img, m in rows:
        last[int(img["order_id"])] = (op, img)
    orders = {k: img for k, (op, img) in last.items() if op in ("+I", "+U")}
    got = {r.order_id: (r.user_id, str(r.amount), r.status) for r in catalog.orders_latest(spark, folder).collect()}
    assert got == {k: (int(v["user_id"]), v["amount"], v["status"]) for k, v in orders.items()}
    users = bf.latest(bf.user_rows(folder))
    totals = {}
    for k, img in orders.items():
        uid = int(img["user_id"])
        if uid in users:
            n, o, t = totals.get(uid, (0, 0, Decimal("0.00")))
            totals[uid] = (n + 1, o + (img["status"] in ("CREATED", "PAID", "SHIPPED")), t + Decimal(img["amount"]))
    got = {r.user_id: (r.orders, r.open_orders, r.total_amount) for r in catalog.user_order_totals(spark, folder).collect()}
    assert got == {u: totals.get(u, (0, 0, Decimal("0.00"))) for u in users}
    seen = {r["uid"] for r in bf.user_rows(folder)}
    got = {r.order_id: r.user_seen for r in catalog.dangling_order_users(spark, folder).collect()}
    assert got == {k: int(v["user_id"]) in seen for k, v in orders.items() if int(v["user_id"]) not in users}


def test_approximate_reports_within_bounds(spark, folder):
    msgs = [m for m in bf.canal_messages(folder) if m["status"] == "ok"]
    counts, totals, days = {}, {}, {}
    for m in msgs:
        for e in m["data"]:
            k = (m["db"], m["table"], e.get(m["pk_col"]))
            counts[k] = counts.get(k, 0) + 1
            totals[k[:2]] = totals.get(k[:2], 0) + 1
            if m["es"] is not None:
                days.setdefault((m["db"], m["table"], bf.ts(m["es"]).date()), set()).add(k[2])
    got = {(r.database, r.table_name, r.pk): r.est_changes for r in catalog.hot_keys_approx(spark, folder).collect()}
    for k, n in counts.items():
        if n >= 0.01 * totals[k[:2]]:
            assert k in got
    for k, est in got.items():
        assert counts[k] >= 0.005 * totals[k[:2]] and abs(est - counts[k]) <= 0.001 * totals[k[:2]]
    est = {(r.database, r.table_name, r.event_day): r.est_keys
           for r in catalog.distinct_keys_daily_approx(spark, folder).collect()}
    assert set(est) == set(days)
    for k, keys in days.items():
        assert abs(est[k] - len(keys)) <= 0.05 * len(keys)
    lags = {}
    for m in msgs:
        if m["es"] is not None:
            lags.setdefault((m["db"], m["table"], bf.ts(m["es"]).date()), []).append(m["ts"] - m["es"])
    for r in catalog.replication_lag_approx(spark, folder).collect():
        xs = sorted(lags[(r.database, r.table_name, r.event_day)])
        n = len(xs)
        assert r.messages == n and r.max_ms == xs[-1]
        for q, v in ((0.5, r.p50_ms), (0.95, r.p95_ms)):
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            lo, hi = n * (q - 0.01), n * (q + 0.01)
            if math.ceil(lo) <= hi:
                assert any(lo <= k <= hi for k in ranks)
            else:
                # No rank fits a window this narrow; the nearest one is returned.
                assert min(abs(k - q * n) for k in ranks) <= 1


def _log_rows(folder, topic, key):
    rows = []
    for e in bf.debezium_events(folder):
        if e["status"] != "ok" or e["topic"] != topic:
            continue
        seq = (bf.file_no(e["file"]), e["pos"], e["o"])
        if e["op"] in ("c", "r"):
            rows.append((*seq, 0, "+I", e["after"], e))
        elif e["op"] == "d":
            rows.append((*seq, 0, "-D", e["before"], e))
        else:
            rows.append((*seq, 0, "-U", e["before"], e))
            rows.append((*seq, 1, "+U", e["after"], e))
    keyed = {}
    for r in sorted(rows, key=lambda r: r[:4]):
        keyed.setdefault(r[5][key], []).append(r)
    return keyed


def test_member_versions(spark, folder):
    want = {}
    for uid, rs in _log_rows(folder, "east.crm.members", "user_id").items():
        n = 0
        for j, r in enumerate(rs):
            if r[4] in ("+I", "+U"):
                n += 1
                nxt = bf.ts(rs[j + 1][6]["src_ts"]) if j + 1 < len(rs) else None
                want[(uid, n)] = (r[5].get("username"), bf.ts(r[6]["src_ts"]), nxt)
    got = {(r.user_id, r.version): (r.username, r.valid_from, r.valid_to)
           for r in catalog.member_versions_scd2(spark, folder).collect()}
    assert got == want


def test_payment_status_durations(spark, folder):
    want = {}
    for pid, rs in _log_rows(folder, "east.billing.payments", "id").items():
        for j, r in enumerate(rs[:-1]):
            if r[4] in ("+I", "+U"):
                k = (pid, r[5].get("status"))
                secs, n = want.get(k, (0.0, 0))
                want[k] = (secs + (rs[j + 1][6]["src_ts"] - r[6]["src_ts"]) / 1000.0, n + 1)
    got = {(r.id, r.status): (r.seconds, r.intervals) for r in catalog.payment_status_durations(spark, folder).collect()}
    assert set(got) == set(want)
    for k, (secs, n) in want.items():
        assert got[k][1] == n and abs(got[k][0] - secs) < 1e-6
