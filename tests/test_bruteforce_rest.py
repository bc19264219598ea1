"""Remaining jobs against plain-Python replays of their rules."""

import datetime as dt
import json
import os
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

import bruteforce as bf
from tidemark.plans import catalog

MEMBER = ["username", "mobile", "password", "create_time"]


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_late_and_resent(spark, folder):
    msgs = bf.canal_messages(folder)
    want = {(m["p"], m["o"]): m["ts"] - m["es"] for m in msgs if m["status"] not in ("empty", "malformed")
            and isinstance(m["es"], int) and isinstance(m["ts"], int) and m["ts"] - m["es"] > 600_000}
    got = {(r.src_partition, r.src_offset): r.lag_ms for r in catalog.late_captures(spark, folder).collect()}
    assert got == want
    groups = {}
    for m in msgs:
        if m["status"] not in ("empty", "malformed"):
            groups.setdefault((m["topic"], m["p"], bytes(m["raw"])), []).append(m["o"])
    want = sorted((p, min(os_), max(os_), len(os_)) for (t, p, v), os_ in groups.items() if len(os_) > 1)
    got = sorted((r.src_partition, r.first_offset, r.last_offset, r.copies)
                 for r in catalog.resent_messages(spark, folder).collect())
    assert got == want


def test_order_status_durations(spark, folder):
    rows = bf.changelog(bf.canal_messages(folder), "shop", "tb_order")
    keyed = {}
    for p, o, i, s, op, img, m in rows:
        keyed.setdefault(int(img["order_id"]), []).append((op, img, m))
    want = {}
    for k, rs in keyed.items():
        for j, (op, img, m) in enumerate(rs[:-1]):
            if op in ("+I", "+U"):
                t0 = m["es"] if m["es"] is not None else m["ts"]
                nm = rs[j + 1][2]
                t1 = nm["es"] if nm["es"] is not None else nm["ts"]
                secs, n = want.get((k, img.get("status")), (0.0, 0))
                want[(k, img.get("status"))] = (secs + (t1 - t0) / 1000.0, n + 1)
    got = {(r.order_id, r.status): (r.seconds, r.intervals) for r in catalog.order_status_durations(spark, folder).collect()}
    assert set(got) == set(want)
    for k in want:
        assert got[k][1] == want[k][1] and abs(got[k][0] - want[k][0]) < 1e-6


def test_debezium_style_events(spark, folder):
    want = {}
    for m in bf.canal_messages(folder):
        if m["status"] != "ok" or m["db"] != "shop" or m["table"] != "tb_user":
            continue
        for i, after in enumerate(m["data"]):
            img = lambda d: {"user_id": int(d["user_id"]), **{c: d.get(c) for c in MEMBER}}
            if m["type"] == "INSERT":
                want[(m["p"], m["o"], i)] = ("c", None, img(after))
            elif m["type"] == "DELETE":
                want[(m["p"], m["o"], i)] = ("d", img(after), None)
            else:
                old = m["old"][i] if isinstance(m["old"], list) and i < len(m["old"]) else None
                before = {k: (old[k] if isinstance(old, dict) and k in old else v) for k, v in after.items()}
                want[(m["p"], m["o"], i)] = ("u", img(before), img(after))
    got = {(r.src_partition, r.src_offset, r.row_index):
           (r.op, json.loads(r.before) if r.before else None, json.loads(r.after) if r.after else None)
           for r in catalog.canal_to_debezium_events(spark, folder).collect()}
    assert got == want


def _members(folder):
    return [e for e in bf.debezium_events(folder) if e["topic"] == "east.crm.members"]


def _snapshot(folder):
    return {tuple(r[c] for c in ["user_id", *MEMBER]) for r in pq.read_table(f"{folder}/member_snapshot.parquet").to_pylist()}


def test_table_feed_and_upserts(spark, folder):
    want = [("+I", *row, -1, 0, 0, None) for row in _snapshot(folder)]
    ups = [("snapshot", row[0], True) for row in _snapshot(folder)]
    for e in _members(folder):
        typed = lambda d: (d.get("user_id"), *[d.get(c) for c in MEMBER])
        seq = (bf.file_no(e["file"]), e["pos"]) if e.get("file") else None
        if e["status"] == "ok":
            if e["op"] in ("c", "r"):
                want.append(("+I", *typed(e["after"]), *seq, 0, e["o"]))
            elif e["op"] == "d":
                want.append(("-D", *typed(e["before"]), *seq, 0, e["o"]))
            else:
                want.append(("-U", *typed(e["before"]), *seq, 0, e["o"]))
                want.append(("+U", *typed(e["after"]), *seq, 1, e["o"]))
        if e["status"] == "ok" or (e["status"] == "missing_image" and e["op"] == "u" and e["after"] is not None):
            if e["op"] in ("c", "r", "u"):
                ups.append(("log", e["after"]["user_id"], True))
            elif e["op"] == "d":
                ups.append(("log", e["before"]["user_id"], False))
    got = [(r.op, r.user_id, r.username, r.mobile, r.password, r.create_time, r.seq_major, r.seq_minor, r.step,
            r.src_offset) for r in catalog.table_change_feed(spark, folder).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    got = [(r.origin, json.loads(r.key)["user_id"], r.value is not None)
           for r in catalog.table_snapshot_to_upsert(spark, folder).collect()]
    assert sorted(got) == sorted(ups)


def test_reconcile(spark, folder):
    log = {}
    evs = [e for e in _members(folder) if e["status"] in ("ok", "missing_image") and e.get("file")
           and ((e["op"] in ("c", "r", "u") and e["after"] is not None) or (e["op"] == "d" and e["before"] is not None))]
    for e in sorted(evs, key=lambda e: (bf.file_no(e["file"]), e["pos"], e["o"])):
        if (bf.file_no(e["file"]), e["pos"]) >= (1003, 4):
            continue
        if e["op"] == "d":
            log.pop(e["before"]["user_id"], None)
        else:
            log[e["after"]["user_id"]] = tuple(e["after"].get(c) for c in MEMBER)
    exp = {row[0]: row[1:] for row in _snapshot(folder)}
    want = {}
    for k in set(log) | set(exp):
        if k not in log:
            want[k] = ("only_export", [])
        elif k not in exp:
            want[k] = ("only_log", [])
        elif log[k] != exp[k]:
            want[k] = ("different", sorted(c for c, a, b in zip(MEMBER, exp[k], log[k]) if a != b))
    got = {r.user_id: (r.status, list(r.columns)) for r in catalog.snapshot_log_reconcile(spark, folder).collect()}
    assert got == want


def test_drift_dedup_feed_and_totals(spark, folder):
    evs = [e for e in bf.debezium_events(folder) if e["status"] not in ("tombstone", "malformed")]
    drift = {}
    for e in evs:
        for img in (e["before"], e["after"]):
            if isinstance(img, dict):
                for c in img:
                    k = (e["db"], e["table"], c)
                    lo, hi, n = drift.get(k, (e["src_ts"], e["src_ts"], 0))
                    drift[k] = (min(lo, e["src_ts"]), max(hi, e["src_ts"]), n + 1)
    got = {(r.db, r.table_name, r.column_name): (r.first_seen, r.last_seen, r.images)
           for r in catalog.schema_drift(spark, folder).collect()}
    assert got == {k: (bf.ts(a), bf.ts(b), n) for k, (a, b, n) in drift.items()}
    ident = {}
    for e in evs:
        k = (e["topic"], None if e["key"] is None else bytes(e["key"]).decode(), e["file"], e["pos"], e["row"], e["op"])
        first, n = ident.get(k, ((e["o"], e["p"]), 0))
        ident[k] = (min(first, (e["o"], e["p"])), n + 1)
    want = sorted((k[0], p, o, n) for k, ((o, p), n) in ident.items())
    got = sorted((r.topic, r.src_partition, r.src_offset, r.copies) for r in catalog.debezium_dedup(spark, folder).collect())
    assert got == want
    feed = {(e["p"], e["o"]): (e["op"], e["table"], e["before"], e["after"]) for e in evs if e["db"] == "crm"}
    got = {(r.src_partition, r.src_offset): (r.op, r.table_name,
                                             json.loads(r.before, parse_float=Decimal) if r.before else None,
                                             json.loads(r.after, parse_float=Decimal) if r.after else None)
           for r in catalog.database_change_feed(spark, folder).collect()}
    assert got == feed
    last = {}
    for e in sorted(evs, key=lambda e: (e["p"], e["o"])):
        if e["status"] == "ok" and e["topic"] == "east.billing.payments":
            img = e["before"] if e["op"] == "d" else e["after"]
            last[img["id"]] = (e["op"], img)
    totals = {}
    for op, img in last.values():
        if op != "d" and img.get("status") == "PAID" and img.get("paid_at") is not None:
            k = (bf.ts(img["paid_at"]).date(), img.get("currency"))
            n, t = totals.get(k, (0, Decimal("0")))
            totals[k] = (n + 1, t + Decimal(img["amount"]))
    got = {(r.pay_day, r.currency): (r.payments, r.total_amount) for r in catalog.payments_daily_totals(spark, folder).collect()}
    assert got == totals


def test_window_and_alert_streams(spark, folder):
    msgs = [m for m in bf.canal_messages(folder) if m["status"] == "ok" and m["es"] is not None]
    win, alerts = {}, {}
    for m in msgs:
        k = (m["db"], m["table"], bf.ts(m["es"] - m["es"] % 300_000))
        a, b = win.get(k, (0, 0))
        win[k] = (a + 1, b + len(m["data"]))
        lag = m["ts"] - m["es"]
        k2 = (m["p"], bf.ts(m["ts"] - m["ts"] % 600_000))
        n, late, mx = alerts.get(k2, (0, 0, None))
        alerts[k2] = (n + 1, late + (lag > 60_000), lag if mx is None else max(mx, lag))
    got = {(r.database, r.table_name, r.window_start): (r.messages, r.rows_changed)
           for r in catalog.change_rate_windows_stream(spark, folder).collect()}
    assert got == win
    got = {(r.src_partition, r.window_start): (r.messages, r.late_messages, r.max_lag_ms)
           for r in catalog.lag_alerts_stream(spark, folder).collect()}
    assert got == {k: v for k, v in alerts.items() if v[2] > 60_000}


def test_table_freshness(spark, folder):
    import pyarrow.parquet as pq
    newest = max(r["timestamp"] for r in pq.read_table(f"{folder}/canal_records.parquet").to_pylist())
    newest = newest.replace(tzinfo=None) if newest.tzinfo is None else newest.astimezone(dt.timezone.utc).replace(tzinfo=None)
    want = {}
    for m in bf.canal_messages(folder):
        if m["status"] == "ok":
            k = (m["db"], m["table"])
            es, ts = want.get(k, (None, None))
            want[k] = (m["es"] if es is None else (es if m["es"] is None else max(es, m["es"])), m["ts"] if ts is None else max(ts, m["ts"]))
    got = {(r.database, r.table_name): r for r in catalog.canal_table_freshness(spark, folder).collect()}
    assert set(got) == set(want)
    for k, (es, ts) in want.items():
        r = got[k]
        assert r.last_event_ts == bf.ts(es) and r.last_ingest_ts == bf.ts(ts) and r.topic_last_ts == newest
        assert abs(r.behind_seconds - (newest - bf.ts(ts)).total_seconds()) < 1e-6


def test_metadata_rows(spark, folder):
    want = {}
    for p, o, i, s, op, img, m in bf.changelog(bf.canal_messages(folder)):
        obj = m["obj"]
        want[(p, o, i, s)] = (m["db"], m["table"], m["type"], obj.get("sqlType"), obj.get("pkNames"),
                              bf.ts(m["ts"]), bf.ts(m["es"]))
    got = {(r.src_partition, r.src_offset, r.row_index, r.step):
           (r.database, r.table_name, r.binlog_type, r.sql_type, r.pk_names, r.ingestion_ts, r.event_ts)
           for r in catalog.canal_metadata(spark, folder).collect()}
    assert got == want
