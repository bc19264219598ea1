"""Overdue orders against a plain walk over the order log."""

import os
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from helpers import records
from tidemark.plans import canal_views as cv
from tidemark.streaming import jobs, overdue


@pytest.mark.parametrize("limit_ms", [24 * 3_600_000, 60_000])
def test_overdue_orders_equal_a_walk_over_the_log(spark, data_root, scratch, limit_ms):
    capture = spark.read.parquet(os.path.join(data_root, "sf0.001", "canal_records.parquet"))
    cut = capture.approxQuantile("offset", [0.5], 0)[0]
    for part in (capture.filter(F.col("offset") <= cut), capture.filter(F.col("offset") > cut)):  # the job restarts in between
        part.unionByName(part.filter("offset % 5 = 0")).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        overdue.start_order_waits(jobs.open_stream(spark, f"{scratch}/in", 1), f"{scratch}/out", f"{scratch}/checkpoint").awaitTermination()

    rows = sorted(set(map(tuple, cv.timed_order_changes(capture).select("order_id", *cv.LOG_ORDER, "op", "status", "user_id", "amount", "time").collect())), key=lambda r: r[:5])
    places = {r[:4] for r in rows if r[5] == "+U"}
    rows = [r for r in rows if r[5] != "-U" or r[:4] not in places]
    clock, want = max(r[-1] for r in rows), set()
    for order, changes in groupby(rows, key=lambda r: r[0]):
        run = []
        for r in [*changes, None]:
            if r and r[5] in ("+I", "+U") and r[6] == "CREATED":
                run.append(r)
            elif run:
                if (r[-1] if r else clock) - run[0][-1] > limit_ms:
                    want.add((order, *run[0][1:3], *run[-1][7:9], run[0][-1], r[-1] if r else None))
                run = []
    got = overdue.read_overdue_orders(spark, f"{scratch}/out", limit_ms)
    got = got.withColumns({c: F.unix_millis(c) for c in ("waiting_since", "ended_at")})
    assert set(map(tuple, got.collect())) == want and got.count() == len(want) > 0


def order_message(order, status, hour):
    """A made-up change of an order."""
    row = {"order_id": str(order), "user_id": "7", "amount": "1.50", "status": status, "remark": None, "update_time": "2026-10-05 00:00:00"}
    return {"data": [row], "old": None if status == "CREATED" else [{"status": "CREATED"}], "type": "INSERT" if status == "CREATED" else "UPDATE",
            "database": "shop", "table": "tb_order", "isDdl": False, "es": hour * 3_600_000, "ts": hour * 3_600_000, "pkNames": ["order_id"]}


def test_waits_outlast_the_batches_that_repeat_them(spark, scratch):
    messages = [[(1, "CREATED", 0), (2, "CREATED", 1)], [(3, "CREATED", 2)], [(4, "CREATED", 3)], [(1, "PAID", 40)]]
    for i, batch in enumerate(messages):
        capture = records(spark, [order_message(*x) for x in batch], offsets=[10 * i + k for k in range(len(batch))])
        capture.coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        stream = jobs.open_stream(spark, f"{scratch}/in", 1)
        overdue.start_order_waits(stream, f"{scratch}/out", f"{scratch}/checkpoint", full_every=2).awaitTermination()
    got = overdue.read_overdue_orders(spark, f"{scratch}/out").select("order_id", "src_offset", F.unix_millis("waiting_since") / 3_600_000, F.unix_millis("ended_at") / 3_600_000)
    assert sorted(map(tuple, got.collect())) == [(1, 0, 0, 40), (2, 1, 1, None), (3, 10, 2, None), (4, 20, 3, None)]
