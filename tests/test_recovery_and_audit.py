"""Undo changes, erasure and the audit trail against plain Python over the captured tables."""

import datetime as dt
import json
import os
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

import bruteforce
from helpers import records
from tidemark.plans import audit, canal_views as cv, recovery


@pytest.fixture(params=["sf0.001", "odd"])
def folder(data_root, request):
    return os.path.join(data_root, request.param)


@pytest.fixture()
def canal_capture(spark, folder):
    return spark.read.parquet(os.path.join(folder, "canal_records.parquet"))


START, END = dt.datetime(2026, 10, 6), dt.datetime(2026, 10, 8)
BACK = {"+I": "-D", "-D": "+I", "+U": "-U", "-U": "+U"}


def test_undo_changes_invert_the_window(folder, canal_capture):
    low, high = (int(t.replace(tzinfo=dt.timezone.utc).timestamp() * 1000) for t in (START, END))
    want = []
    for p, o, i, _, op, image, m in bruteforce.changelog(bruteforce.canal_messages(folder), "shop"):
        if low <= (m["ts"] if m["es"] is None else m["es"]) < high:
            want.append((m["table"], BACK[op], sorted(image.items()), image.get(m["pk_col"]), p, o, i, int(BACK[op] == "+U")))
    got = recovery.undo_changes(canal_capture, START, END).drop("database").collect()
    assert sorted(((r[0], r[1], sorted(r[2].items()), *r[3:]) for r in got), key=repr) == sorted(want, key=repr)


def test_undo_restores_the_table(canal_capture):
    """Applied newest first, the undo changes of everything lead back to the rows that were there before the log."""
    table = {}
    rows = cv.changelog_rows(canal_capture).filter("table_name = 'tb_order' AND database = 'shop'")
    for r in rows.orderBy(*cv.LOG_ORDER).collect():
        table[r.pk] = r.image if r.op in ("+I", "+U") else None
    undo = recovery.undo_changes(canal_capture, dt.datetime(2000, 1, 1), dt.datetime(2100, 1, 1)).filter("table_name = 'tb_order'")
    first = {r.pk: r for r in rows.orderBy(*[F.col(c).desc() for c in cv.LOG_ORDER]).collect()}
    for r in undo.orderBy(*recovery.undo_order()).collect():
        table[r.pk] = r.image if r.op in ("+I", "+U") else None
    assert table == {pk: None if r.op in ("+I", "+U") else r.image for pk, r in first.items()}


def test_erasure_clears_deleted_users_only(canal_capture):
    once = recovery.erase_deleted_users(canal_capture).persist()
    erased = {r.user_id for r in recovery.erased_users(canal_capture).collect()}
    before = {(r.partition, r.offset): r.value for r in canal_capture.collect()}
    bad = {(r.src_partition, r.src_offset) for r in cv.quarantined(canal_capture).collect()}
    rows = once.collect()
    assert sorted((r.partition, r.offset) for r in rows) == sorted(set(before) - bad)
    assert sum(r.erased_rows for r in rows) > 0
    for r in rows:
        value = before[r.partition, r.offset]
        want, count = json.loads(bytes(value)) if value else None, 0
        if want and want.get("type") in ("INSERT", "UPDATE", "DELETE") and (want["database"], want["table"]) == cv.USERS and not want.get("isDdl"):
            for i, image in enumerate(want["data"]):
                if int(image["user_id"]) in erased:
                    count += 1
                    for part in [image, *(want.get("old") or [])[i : i + 1]]:
                        part.update({k: None for k in part or {} if k in recovery.PERSONAL_FIELDS})
        assert (json.loads(bytes(r.value)) if r.value else None) == want and r.erased_rows == count
    assert sorted(map(tuple, cv.latest_users(once).collect()), key=repr) == sorted(map(tuple, cv.latest_users(canal_capture).collect()), key=repr)
    again = recovery.erase_deleted_users(once)
    assert once.select("offset", "partition", "value", "erased_rows").exceptAll(again.select("offset", "partition", "value", "erased_rows")).isEmpty()


def test_former_ids_of_a_deleted_user_are_erased(spark):
    """Made-up messages: user 1 becomes 2, which is deleted; user 3 becomes 4, which stays."""
    def message(kind, user, old=None):
        return {"type": kind, "database": "shop", "table": "tb_user", "pkNames": ["user_id"], "es": 1, "ts": 1,
                "data": [{"user_id": str(user), "username": "u"}], "old": [{"user_id": str(old)}] if old else None}

    log = [message("INSERT", 1), message("INSERT", 3), message("UPDATE", 2, 1), message("UPDATE", 4, 3), message("DELETE", 2)]
    assert sorted(r.user_id for r in recovery.erased_users(records(spark, log)).collect()) == [1, 2]


def _plain(value):
    if isinstance(value, bool) or value is None or isinstance(value, str):
        return str(value).lower() if isinstance(value, bool) else value
    text = format(Decimal(value), "f")
    return text.rstrip("0").rstrip(".") if "." in text else text


def test_audit_trail_lists_changed_columns_once(spark, folder, canal_capture):
    debezium = spark.read.parquet(os.path.join(folder, "debezium_records.parquet"))
    seen, want = {}, defaultdict(set)
    for m in sorted(bruteforce.canal_messages(folder), key=lambda m: m["o"]):
        if m["status"] == "ok" and m["type"] == "UPDATE" and seen.setdefault((m["topic"], m["p"], m["raw"]), m["o"]) == m["o"]:
            for i, new in enumerate(m["data"]):
                old = new | {k: v for k, v in ((m["old"] or [{}] * 99)[i] or {}).items() if k in new}
                for k in new:
                    if old[k] != new[k]:
                        want["canal"].add((m["topic"], m["table"], new[m["pk_col"]], k, old[k], new[k], m["p"], m["o"], i))
    for r in sorted(bruteforce.load(folder, "debezium_records"), key=lambda r: r["offset"]):
        try:
            event = json.loads(r["value"], parse_float=Decimal)
        except (TypeError, ValueError):
            continue
        if not isinstance(event, dict) or event.get("op") != "u" or not event.get("before") or not event.get("after"):
            continue
        if seen.setdefault((r["topic"], r["partition"], r["value"]), r["offset"]) == r["offset"]:
            old, new = event["before"], event["after"]
            pk = str(next(iter(json.loads(r["key"]).values()))) if r["key"] else None
            for k in old | new:
                if _plain(old.get(k)) != _plain(new.get(k)):
                    want["debezium"].add((r["topic"], event["source"]["table"], pk, k, _plain(old.get(k)), _plain(new.get(k)), r["partition"], r["offset"], 0))
    got = audit.column_changes(canal_capture, debezium).drop("db", "changed_at").collect()
    assert sorted(map(tuple, got), key=repr) == sorted(want["canal"] | want["debezium"], key=repr) and want["canal"] and want["debezium"]
