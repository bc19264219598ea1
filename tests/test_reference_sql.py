"""Spark jobs against DuckDB reference SQL over the same tables."""

import datetime as dt
import os
from decimal import Decimal

import duckdb
import pytest

from tidemark.plans import canal_views as cv, catalog, history_views as hv

CASES = [
    ("canal_deletes", cv.DELETED_USER_ROWS_SQL),
    ("latest_by_key", cv.CURRENT_USERS_SQL),
    ("change_counts_hourly", cv.HOURLY_CHANGE_COUNTS_SQL),
    ("ddl_events", cv.DDL_STATEMENTS_SQL),
    ("key_change_updates", cv.KEY_CHANGING_UPDATES_SQL),
    ("canal_quarantine", cv.QUARANTINED_RECORDS_SQL),
    ("topic_progress", cv.TOPIC_PARTITION_PROGRESS_SQL),
    ("history_inserts", hv.HISTORY_INSERT_ROWS_SQL),
    ("late_captures", cv.LATE_MESSAGES_SQL),
    ("resent_messages", cv.REPEATED_MESSAGES_SQL),
]


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, Decimal):
        return str(v)
    return v


def _duck(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("canal_records", "debezium_records", "history_records", "member_snapshot"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, res.fetchall()


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_root, scale, name, sql):
    folder = os.path.join(data_root, scale)
    cols, want = _duck(folder, sql)
    got = getattr(catalog, name)(spark, folder)
    assert got.columns == cols
    got_rows = sorted((tuple(_norm(x) for x in r) for r in got.collect()), key=repr)
    want_rows = sorted((tuple(_norm(x) for x in r) for r in want), key=repr)
    assert got_rows == want_rows
