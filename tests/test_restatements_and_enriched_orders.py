"""Restated payment days and enriched orders against the batch jobs they must agree with."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from helpers import records
from tidemark.plans import canal_views as cv, debezium_views as dv
from tidemark.sources.topics import read_capture_stream
from tidemark.streaming import enriched


def _time(record):
    return F.coalesce(F.get_json_object(record, "$.source.ts_ms"), F.get_json_object(record, "$.ts_ms")).cast("bigint")


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_restatements_equal_the_totals_computed_on_every_day(spark, data_root, folder):
    capture = spark.read.parquet(os.path.join(data_root, folder, "debezium_records.parquet")).filter(F.col("topic") == dv.PAYMENTS_TOPIC)
    timed = capture.withColumn("_t", _time(F.col("value").cast("string"))).persist()
    first, last = (dt.datetime.fromtimestamp(x / 1000, dt.timezone.utc).date() for x in timed.agg(F.min("_t"), F.max("_t")).first())
    want, known = {}, {}
    for day in (first + dt.timedelta(k) for k in range((last - first).days + 1)):
        end = int(dt.datetime.combine(day, dt.time(), dt.timezone.utc).timestamp() + 86400) * 1000
        totals = dv.payments_daily_totals(timed.filter(F.col("_t") < end).drop("_t")).collect()
        now = {(r.pay_day, r.currency): (r.payments, r.total_amount) for r in totals}
        for group in now.keys() | known.keys():
            new, old = now.get(group, (0, 0)), known.get(group, (0, 0))
            if new != old:
                want[*group, day] = (*new, new[0] - old[0], (new[1] or 0) - (old[1] or 0))
        known = now
    got = {tuple(r)[:3]: tuple(r)[3:] for r in dv.payment_day_restatements(capture).collect()}
    assert got == want and want


def test_the_last_event_in_the_log_counts_not_the_last_in_time(spark):
    """Made-up payment events."""
    day = 86_400_000

    def event(op, at, paid, amount):
        image = {"id": 1, "amount": amount, "currency": None, "status": "PAID", "paid_at": paid * day}
        return {"op": op, "before": None if op == "c" else image, "after": None if op == "d" else image, "source": {"db": "billing", "ts_ms": at * day}}

    events = [event("c", 1, 1, 5), event("u", 2, 2, 7), event("u", 1, 1, None), event("d", 9, 2, 7)]
    rows = dv.payment_day_restatements(records(spark, events, topic=dv.PAYMENTS_TOPIC)).orderBy("known_on", "pay_day").collect()
    got = [(r.pay_day.day, r.known_on.day, r.payments, r.total_amount, r.payments_change, r.amount_change) for r in rows]
    assert got == [(2, 2, 1, None, 1, 0), (2, 10, 0, 0, -1, 0)]


@pytest.mark.parametrize("full_every", [2, 50])
def test_enriched_orders_equal_the_joined_tables(spark, data_root, scratch, full_every):
    capture = spark.read.parquet(os.path.join(data_root, "sf0.001", "canal_records.parquet"))
    copies = capture.unionByName(capture.filter("offset % 7 = 0"))
    inbox, root = f"{scratch}/in", f"{scratch}/out"
    for part in (2, 0, 1):  # later records arrive first, and the job restarts in between
        copies.filter(F.pmod(F.shiftright("offset", 4), F.lit(3)) == part).repartition(2).write.mode("append").parquet(inbox)
        enriched.start_enriched_orders(read_capture_stream(spark, inbox, 1), root, f"{scratch}/checkpoint", full_every=full_every).awaitTermination()
    users = cv.latest_users(capture).select("user_id", F.lit(True).alias("found"), "user_name", "mobile")
    want = cv.latest_orders(capture).join(users, "user_id", "left").select(
        "order_id", "user_id", "amount", "status", F.coalesce("found", F.lit(False)), "user_name", "mobile").collect()
    got = enriched.read_enriched_orders(spark, root, full_every).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(map(tuple, want), key=repr)
    assert {r.user_found for r in got} == {True, False}
