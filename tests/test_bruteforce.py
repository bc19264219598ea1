"""Spark jobs against plain-Python replays of their rules on small tables."""

import datetime as dt
import os

import pytest

import bruteforce as bf
from tidemark.plans import catalog


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_changelog_and_quarantine(spark, folder):
    msgs = bf.canal_messages(folder)
    want = sorted((p, o, i, s, op, tuple(sorted(img.items()))) for p, o, i, s, op, img, _ in bf.changelog(msgs))
    got = sorted((r.src_partition, r.src_offset, r.row_index, r.step, r.op, tuple(sorted(r.image.items())))
                 for r in catalog.canal_changelog(spark, folder).collect())
    assert got == want
    q_want = sorted((m["p"], m["o"], m["status"]) for m in msgs
                    if m["status"] in ("malformed", "unknown_type", "no_data", "bad_key"))
    q_got = sorted((r.src_partition, r.src_offset, r.reason) for r in catalog.canal_quarantine(spark, folder).collect())
    assert q_got == q_want


def test_latest_and_point_in_time(spark, folder):
    rows = bf.user_rows(folder)
    got = {r.user_id: (r.user_name, r.mobile, r.password, r.create_time)
           for r in catalog.latest_by_key(spark, folder).collect()}
    assert got == bf.latest(rows)
    cut = int(dt.datetime(2026, 10, 8, 12, tzinfo=dt.timezone.utc).timestamp() * 1000)
    early = [r for r in rows if r["m"]["es"] is not None and r["m"]["es"] <= cut]
    got = {r.user_id: (r.user_name, r.mobile, r.password, r.create_time)
           for r in catalog.point_in_time_users(spark, folder).collect()}
    assert got == bf.latest(early)


def test_live_users_daily(spark, folder):
    rows = [r for r in bf.user_rows(folder) if r["m"]["es"] is not None]
    want = {}
    for d in range(5, 12):
        end = int(dt.datetime(2026, 10, d + 1, tzinfo=dt.timezone.utc).timestamp() * 1000)
        want[dt.date(2026, 10, d)] = len(bf.latest([r for r in rows if r["m"]["es"] < end]))
    got = {r.day: r.live_users for r in catalog.live_users_daily(spark, folder).collect()}
    assert got == want


def test_net_changes(spark, folder):
    lo = int(dt.datetime(2026, 10, 6, tzinfo=dt.timezone.utc).timestamp() * 1000)
    hi = int(dt.datetime(2026, 10, 8, tzinfo=dt.timezone.utc).timestamp() * 1000)
    rows = [r for r in bf.user_rows(folder) if r["m"]["es"] is not None and lo <= r["m"]["es"] < hi]
    want = {}
    for uid, rs in bf.by_key(rows).items():
        f, last = rs[0], rs[-1]
        before = None if f["op"] == "+I" else f["image"]
        after = last["image"] if last["op"] in ("+I", "+U") else None
        if before is None and after is not None:
            want[uid] = ("+I", tuple(after.get(c) for c in bf.FIELDS))
        elif before is not None and after is None:
            want[uid] = ("-D", tuple(before.get(c) for c in bf.FIELDS))
        elif before is not None and before != after:
            want[uid] = ("+U", tuple(after.get(c) for c in bf.FIELDS))
    got = {r.user_id: (r.net_op, (r.user_name, r.mobile, r.password, r.create_time))
           for r in catalog.net_changes_window(spark, folder).collect()}
    assert got == want


def test_versions_and_lifetimes(spark, folder):
    rows = bf.user_rows(folder)
    want, life = {}, {}
    current = bf.latest(rows)
    for uid, rs in bf.by_key(rows).items():
        n = 0
        for j, r in enumerate(rs):
            if r["op"] in ("+I", "+U"):
                n += 1
                nxt = bf.row_time(rs[j + 1]) if j + 1 < len(rs) else None
                want[(uid, n)] = (tuple(r["image"].get(c) for c in bf.FIELDS), bf.row_time(r), nxt, nxt is None)
        ins = [r for r in rs if r["op"] == "+I"]
        dels = [r for r in rs if r["op"] == "-D"]
        life[uid] = (bf.row_time(ins[0]) if ins else None, bf.row_time(dels[-1]) if dels else None,
                     len(ins), len(dels), uid in current)
    got = {(r.user_id, r.version): ((r.user_name, r.mobile, r.password, r.create_time), r.valid_from, r.valid_to,
                                    r.is_current) for r in catalog.user_versions_scd2(spark, folder).collect()}
    assert got == want
    got = {r.user_id: (r.first_insert, r.last_delete, r.inserts, r.deletes, r.live)
           for r in catalog.user_lifetimes(spark, folder).collect()}
    assert got == life


def test_before_image_breaks(spark, folder):
    want = set()
    for uid, rs in bf.by_key(bf.user_rows(folder)).items():
        prev = None
        for r in rs:
            if r["op"] in ("-U", "-D") and prev is not None:
                a, b = r["image"], prev["image"]
                cols = sorted(k for k in set(a) | set(b) if k not in a or k not in b or a[k] != b[k])
                if cols:
                    want.add((uid, r["p"], r["o"], r["i"], r["op"], prev["o"], tuple(cols)))
            if r["op"] in ("+I", "+U"):
                prev = r
    got = {(r.user_id, r.src_partition, r.src_offset, r.row_index, r.op, r.prev_offset, tuple(r.columns))
           for r in catalog.before_image_breaks(spark, folder).collect()}
    assert got == want


def test_lag_percentiles(spark, folder):
    groups = {}
    for m in bf.canal_messages(folder):
        if m["status"] == "ok" and m["es"] is not None:
            hour = bf.ts(m["es"] - m["es"] % 3_600_000)
            groups.setdefault((m["db"], m["table"], hour), []).append(m["ts"] - m["es"])

    def rank(lags, q):
        lags = sorted(lags)
        for x in lags:
            if sum(1 for y in lags if y <= x) * 100 >= q * len(lags):
                return x

    want = {k: (len(v), rank(v, 50), rank(v, 95), max(v)) for k, v in groups.items()}
    got = {(r.database, r.table_name, r.event_hour): (r.messages, r.p50_ms, r.p95_ms, r.max_ms)
           for r in catalog.replication_lag_hourly(spark, folder).collect()}
    assert got == want


def test_hot_keys_and_columns(spark, folder):
    counts, cols = {}, {}
    for m in bf.canal_messages(folder):
        if m["status"] != "ok":
            continue
        for i, e in enumerate(m["data"]):
            k = (m["db"], m["table"], e.get(m["pk_col"]))
            counts[k] = counts.get(k, 0) + 1
            if m["type"] == "UPDATE" and isinstance(m["old"], list) and i < len(m["old"]) and m["old"][i]:
                for c, v in m["old"][i].items():
                    named, changed = cols.get((m["db"], m["table"], c), (0, 0))
                    cols[(m["db"], m["table"], c)] = (named + 1, changed + (v != e.get(c)))
    tables = {}
    for (db, t, pk), n in counts.items():
        tables.setdefault((db, t), []).append((-n, pk))
    want = set()
    for (db, t), items in tables.items():
        for rank, (n, pk) in enumerate(sorted(items, key=lambda x: (x[0], x[1].encode())), 1):
            if rank <= 10:
                want.add((db, t, pk, -n, rank))
    got = {(r.database, r.table_name, r.pk, r.changes, r.rank) for r in catalog.hot_keys_top(spark, folder).collect()}
    assert got == want
    got = {(r.database, r.table_name, r.column_name): (r.named, r.changed)
           for r in catalog.column_change_counts(spark, folder).collect()}
    assert got == cols


def test_upserts_replay_to_latest(spark, folder):
    table = {}
    for r in sorted(catalog.canal_to_upsert(spark, folder).collect(),
                    key=lambda r: (r.src_partition, r.src_offset, r.row_index, r.step)):
        if r.value is None:
            table.pop(r.key, None)
        else:
            table[r.key] = r.value
    want = {r.user_id for r in catalog.latest_by_key(spark, folder).collect()}
    import json
    assert {json.loads(k)["user_id"] for k in table} == want


@pytest.mark.parametrize("seed", [1, 7])
def test_keyed_results_ignore_order_and_copies(spark, data_root, seed):
    from pyspark.sql import functions as F
    from tidemark.plans import canal_views as views
    recs = spark.read.parquet(os.path.join(data_root, "sf0.001", "canal_records.parquet"))
    shuffled = recs.unionByName(recs.sample(fraction=0.3, seed=seed)).orderBy(F.rand(seed)).repartition(5)
    for job in (views.latest_users, views.user_lifetimes, views.live_users_daily, views.change_counts_hourly):
        assert sorted(map(tuple, job(shuffled).collect()), key=repr) == sorted(map(tuple, job(recs).collect()), key=repr)
