"""Plain-Python statements of the jobs' rules, for small tables only."""

from __future__ import annotations

import datetime as dt
import json
import re

import pyarrow.parquet as pq

INT_RE = re.compile(r"[+-]?[0-9]+")
UTC = dt.timezone.utc


def is_long(text):
    return isinstance(text, str) and INT_RE.fullmatch(text) is not None and -2**63 <= int(text) < 2**63


def ts(ms):
    return None if ms is None else dt.datetime.fromtimestamp(ms / 1000, UTC).replace(tzinfo=None)


def load(folder, name):
    rows = pq.read_table(f"{folder}/{name}.parquet").to_pylist()
    out = {}
    for r in rows:
        out[(r["topic"], r["partition"], r["offset"])] = r
    return list(out.values())


def canal_messages(folder):
    msgs = []
    for r in load(folder, "canal_records"):
        v = r["value"]
        m = {"topic": r["topic"], "p": r["partition"], "o": r["offset"], "raw": v}
        if v is None or len(v) == 0:
            m["status"] = "empty"
            msgs.append(m)
            continue
        try:
            obj = json.loads(v.decode("utf-8"))
        except (UnicodeDecodeError, ValueError):
            obj = None
        if not isinstance(obj, dict):
            m["status"] = "malformed"
            msgs.append(m)
            continue
        m.update(obj=obj, type=obj.get("type"), db=obj.get("database"), table=obj.get("table"),
                 es=obj.get("es"), ts=obj.get("ts"), data=obj.get("data"), old=obj.get("old"))
        ddl = obj.get("isDdl") is True
        pk_names = obj.get("pkNames") or []
        m["pk_col"] = pk_names[0] if pk_names else None
        row_type = m["type"] in ("INSERT", "UPDATE", "DELETE")
        if not row_type and not ddl:
            m["status"] = "unknown_type"
        elif row_type and not isinstance(m["data"], list):
            m["status"] = "no_data"
        elif row_type and any(not isinstance(e, dict) or not is_long(e.get(m["pk_col"])) for e in m["data"]):
            m["status"] = "bad_key"
        elif ddl:
            m["status"] = "ddl"
        else:
            m["status"] = "ok"
        msgs.append(m)
    return msgs


def changelog(msgs, db=None, table=None):
    """(p, o, i, step, op, image, msg) rows in log order."""
    out = []
    for m in msgs:
        if m["status"] != "ok" or (db and m["db"] != db) or (table and m["table"] != table):
            continue
        for i, after in enumerate(m["data"]):
            if m["type"] == "INSERT":
                out.append((m["p"], m["o"], i, 0, "+I", after, m))
            elif m["type"] == "DELETE":
                out.append((m["p"], m["o"], i, 0, "-D", after, m))
            else:
                old = m["old"][i] if isinstance(m["old"], list) and i < len(m["old"]) else None
                before = {k: (old[k] if isinstance(old, dict) and k in old else v) for k, v in after.items()}
                out.append((m["p"], m["o"], i, 0, "-U", before, m))
                out.append((m["p"], m["o"], i, 1, "+U", after, m))
    out.sort(key=lambda r: r[:4])
    return out


def user_rows(folder):
    msgs = canal_messages(folder)
    rows = changelog(msgs, "shop", "tb_user")
    return [dict(p=p, o=o, i=i, step=s, op=op, image=img, uid=int(img["user_id"]), m=m)
            for p, o, i, s, op, img, m in rows]


FIELDS = ["username", "mobile", "password", "create_time"]


def latest(rows):
    last = {}
    for r in rows:
        last[r["uid"]] = r
    return {k: tuple(r["image"].get(f) for f in FIELDS) for k, r in last.items() if r["op"] in ("+I", "+U")}


def row_time(r):
    m = r["m"]
    return ts(m["es"] if m["es"] is not None else m["ts"])


def by_key(rows):
    keyed = {}
    for r in rows:
        keyed.setdefault(r["uid"], []).append(r)
    return keyed


def debezium_events(folder):
    from decimal import Decimal
    out = []
    for r in load(folder, "debezium_records"):
        v = r["value"]
        e = {"topic": r["topic"], "p": r["partition"], "o": r["offset"], "key": r["key"], "raw": v}
        if v is None:
            e["status"] = "tombstone"
            out.append(e)
            continue
        try:
            obj = json.loads(v.decode("utf-8"), parse_float=Decimal)
        except (UnicodeDecodeError, ValueError):
            obj = None
        if not isinstance(obj, dict):
            e["status"] = "malformed"
            out.append(e)
            continue
        src = obj.get("source") or {}
        e.update(op=obj.get("op"), before=obj.get("before"), after=obj.get("after"), db=src.get("db"),
                 table=src.get("table"), file=src.get("file"), pos=src.get("pos"), row=src.get("row"),
                 src_ts=src.get("ts_ms"))
        if e["op"] not in ("c", "r", "u", "d"):
            e["status"] = "unknown_op"
        elif (e["op"] in ("c", "r", "u") and e["after"] is None) or (e["op"] in ("u", "d") and e["before"] is None):
            e["status"] = "missing_image"
        else:
            e["status"] = "ok"
        out.append(e)
    return out


def file_no(name):
    return int(name.rsplit(".", 1)[1])


def history_records(folder):
    out = []
    for r in load(folder, "history_records"):
        v = r["value"]
        h = {"p": r["partition"], "o": r["offset"], "topic": r["topic"]}
        try:
            obj = json.loads(v.decode("utf-8")) if v is not None else None
        except (UnicodeDecodeError, ValueError):
            obj = None
        if not isinstance(obj, dict) or not isinstance(obj.get("data"), dict):
            h["status"] = "malformed"
            out.append(h)
            continue
        uid = obj["data"].get("user_id")
        h["op"] = obj.get("op")
        if isinstance(uid, bool) or not (isinstance(uid, int) or is_long(uid)):
            h["status"] = "bad_key"
        elif h["op"] not in ("+I", "-U", "+U", "-D"):
            h["status"] = "bad_op"
        else:
            h["status"] = "ok"
            h["uid"] = int(uid)
            h["data"] = obj["data"]
        out.append(h)
    out.sort(key=lambda h: (h["topic"], h["p"], h["o"]))
    return out
