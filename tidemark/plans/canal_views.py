"""Jobs over a Canal topic capture: changelogs, listings, tables and reports.

Every function takes the raw topic records (a DataFrame with Spark's Kafka
source columns) and returns a DataFrame; nothing is collected to the driver.
Captured-twice records (same topic, partition and offset) are removed after
the data has been narrowed to what each job needs, so the de-duplication
shuffle carries as few bytes as possible.  Keyed results use partial
aggregates, so a hot key costs one candidate row per task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.columns import (
    epoch_ms, epoch_ms_to_timestamp, json_record, long_from_text, processing_time, utc_date_of_ms, utc_hour_of_ms,
)
from tidemark.operators import canal, changelog, records as rec
from tidemark.operators.sequence import Count, Following, next_value, previous_value, scan
from tidemark.session import checkpoint_root
from tidemark.sources.topics import dedupe_on, distinct_capture

USERS = ("shop", "tb_user")
ORDERS = ("shop", "tb_order")

#: Payload columns of the user table, in table order.
USER_FIELDS = ["username", "mobile", "password", "create_time"]
#: Log order of a key's changes.
LOG_ORDER = ["src_partition", "src_offset", "row_index", "step"]
ROW_ID = ["topic", "src_partition", "src_offset", "row_index", "step"]
MESSAGE_ID = ["topic", "src_partition", "src_offset"]

ORDER_SCHEMA = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("amount", T.DecimalType(12, 2)),
    T.StructField("status", T.StringType()),
    T.StructField("remark", T.StringType()),
    T.StructField("update_time", T.TimestampNTZType()),
])


def _user_rows(records: DataFrame, table: tuple[str, str] = USERS, keyed: bool = True) -> DataFrame:
    """Changelog rows of the user table with typed key and text payload.

    A ``-U`` row whose old key (from ``old``) is not an integer has no key to
    apply it to: ``keyed`` leaves it out, otherwise its key is null.
    """
    rows = canal.expand(canal.good_messages(canal.decode_messages(records), *table))
    rows = rows.select(
        "*",
        long_from_text(F.col("pk")).alias("user_id"),
        long_from_text(F.col("new_pk")).alias("new_user_id"),
        *[F.col("image")[c].alias(c) for c in USER_FIELDS],
    )
    return rows.filter(F.col("user_id").isNotNull()) if keyed else rows


def _row_time():
    """A change's time: the event time, or the capture time when it is missing."""
    return epoch_ms_to_timestamp(F.coalesce(F.col("es"), F.col("ts")))


def changelog_rows(records: DataFrame) -> DataFrame:
    """Every Canal message of every table expanded to text changelog rows.

    The output carries every image, so copies are removed from the raw
    records first (a hash aggregate on the record and its bytes) rather than
    from the expanded rows, whose maps only a sorting aggregate can compare.
    """
    rows = canal.expand(canal.decode_messages(distinct_capture(records)))
    return rows.select(*canal.CHANGELOG_COLUMNS)


def quarantined(records: DataFrame) -> DataFrame:
    """Records that cannot be decoded, with the reason and the raw text."""
    msgs = canal.decode_messages(records).filter(F.col("decode_status").isin(*canal.REASONS))
    return msgs.select(
        "topic", "src_partition", "src_offset", F.col("decode_status").alias("reason"), "raw"
    ).transform(dedupe_on, MESSAGE_ID).drop("topic")


def _listing(records: DataFrame, change_type: str, with_proc_time: bool) -> DataFrame:
    msgs = canal.decode_messages(records)
    msgs = canal.good_messages(msgs, *USERS).filter(F.col("type") == change_type)
    el = canal.elements(msgs)
    cols = [
        F.col("type").alias("binlog_type"),
        epoch_ms_to_timestamp(F.col("es")).alias("binlog_es"),
    ]
    if with_proc_time:
        cols.append(processing_time().alias("procTime"))
    image = F.col("after")
    cols += [long_from_text(F.col("pk")).alias("user_id")]
    cols += [image[c].alias(c) for c in USER_FIELDS]
    cols += ["src_partition", "src_offset", "row_index"]
    out = el.select("topic", *cols)
    return dedupe_on(out, ["topic", "src_partition", "src_offset", "row_index"]).drop("topic")


def inserts(records: DataFrame) -> DataFrame:
    """Every user row ever inserted, as inserted, with change type and times.

    The flagship question: which rows were inserted, and when?  A key
    inserted twice appears twice; later updates and deletes change nothing.
    """
    return _listing(records, "INSERT", with_proc_time=True)


def deletes(records: DataFrame) -> DataFrame:
    """Every user row ever deleted, with its last image and delete time."""
    return _listing(records, "DELETE", with_proc_time=False)


def with_metadata(records: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Changelog rows with the requested envelope fields attached.

    Unknown keys fail here, before any data is read.
    """
    keys = list(canal.METADATA_KEYS) if keys is None else keys
    meta = canal.metadata_columns(keys, {"table": "table_name", "sql-type": "sql_type", "pk-names": "pk_names",
                                         "ingestion-timestamp": "ingestion_ts", "event-timestamp": "event_ts"})
    rows = canal.expand(canal.decode_messages(distinct_capture(records)))
    return rows.select(*meta, "src_partition", "src_offset", "row_index", "step")


def latest_users(records: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """The current user table: last row image per user_id, deletes left out.

    With ``as_of``, only changes whose event time is known and at most
    ``as_of`` count, giving the table as it stood then.
    """
    rows = _user_rows(records)
    if as_of is not None:
        rows = rows.filter(F.col("es").isNotNull() & (F.col("es") <= F.lit(epoch_ms(as_of))))
    latest = changelog.latest_by_key(rows, ["user_id"], LOG_ORDER, USER_FIELDS)
    return latest.select("user_id", F.col("username").alias("user_name"), "mobile", "password", "create_time")


def user_states(records: DataFrame) -> DataFrame:
    """Last change per user_id with its order and kind, deleted keys included.

    The streaming form of ``latest_users``: the sink needs deletes, and the
    order columns let an upsert log be compacted later.
    """
    rows = _user_rows(records)
    return changelog.latest_by_key(rows, ["user_id"], LOG_ORDER, USER_FIELDS, keep_deleted=True, keep_order=True)


def _user_payload():
    return ["user_id", F.col("username").alias("user_name"), "mobile", "password", "create_time"]


def to_upsert(records: DataFrame, on_key_change: str = "tombstone") -> DataFrame:
    """Keyed upsert records of the user table, with tombstones.

    A ``-U`` whose update gives the row another user_id emits a tombstone for
    the old key; the pair is known within the element, so no shuffle is
    needed to find it.  ``on_key_change="keep"`` drops every ``-U`` instead,
    leaving the old key alive as a plain upsert sink would.
    """
    if on_key_change not in ("tombstone", "keep"):
        raise ValueError(f"on_key_change must be 'tombstone' or 'keep', not {on_key_change!r}")
    rows = _user_rows(records).select(
        "topic", "op", *_user_payload(), "new_user_id", "src_partition", "src_offset", "row_index", "step"
    )
    changed = ~F.col("user_id").eqNullSafe(F.col("new_user_id")) if on_key_change == "tombstone" else F.lit(False)
    out = rec.upsert_records(
        rows, ["user_id"], ["user_id", "user_name", "mobile", "password", "create_time"],
        key_changed=changed,
        carry=["topic", "src_partition", "src_offset", "row_index", "step"],
    )
    return dedupe_on(out, ROW_ID).drop("topic")


def to_history(records: DataFrame, with_key: bool = False) -> DataFrame:
    """History records ``{data, op}`` of the user table, all four row kinds; ``with_key`` adds their ``user_id``."""
    rows = _user_rows(records, keyed=False).select("topic", "op", *_user_payload(), *LOG_ORDER)
    out = rec.history_records(rows, ["user_id", "user_name", "mobile", "password", "create_time"],
                              carry=["topic", *LOG_ORDER, *(["user_id"] if with_key else [])])
    return dedupe_on(out, ROW_ID).drop("topic")


def to_table_upserts(records: DataFrame) -> DataFrame:
    """Keyed upsert records of every table: ``key`` and ``value`` as JSON text, with database and table_name.

    The key holds the columns that the message names as primary key.  A ``-U`` becomes a tombstone only
    if its ``+U`` has another key.
    """
    rows = canal.expand(canal.decode_messages(records))
    names = F.array_distinct("pk_names")

    def key(image: Column) -> Column:
        return F.to_json(F.map_from_arrays(names, F.transform(names, lambda k: image[k])), {"ignoreNullFields": "false"})

    emit = (F.col("op") != "-U") | ~key(F.col("image")).eqNullSafe(key(F.col("new_image")))
    value = F.when(F.col("op").isin(*changelog.LIVE_OPS), F.to_json("image", {"ignoreNullFields": "false"}))
    out = rows.filter(emit).select("topic", "database", "table_name", key(F.col("image")).alias("key"), value.alias("value"), *LOG_ORDER)
    return dedupe_on(out, ROW_ID).drop("topic")


def _order_rows(records: DataFrame) -> DataFrame:
    msgs = canal.good_messages(canal.decode_messages(records), *ORDERS)
    msgs = msgs.filter(~canal.conversion_errors(ORDER_SCHEMA))
    rows = canal.expand(msgs)
    return canal.fit_images(rows, ORDER_SCHEMA)


def order_changes(records: DataFrame) -> DataFrame:
    """Typed changelog of the order table.

    A message with a value that does not convert (such as a non-numeric
    amount) is left out whole; ``order_conversion_quarantine`` lists it.
    """
    rows = _order_rows(records).select("topic", "op", *ORDER_SCHEMA.fieldNames(), *LOG_ORDER)
    return dedupe_on(rows, ROW_ID).drop("topic")


def order_conversion_quarantine(records: DataFrame) -> DataFrame:
    """Order messages with a value that does not fit the declared schema."""
    msgs = canal.good_messages(canal.decode_messages(records), *ORDERS)
    bad = msgs.filter(canal.conversion_errors(ORDER_SCHEMA))
    return bad.select("topic", "src_partition", "src_offset", F.lit("bad_value").alias("reason"), "raw") \
        .transform(dedupe_on, MESSAGE_ID).drop("topic")


def latest_orders(records: DataFrame) -> DataFrame:
    """The current order table implied by the log, deleted orders left out."""
    rows = _order_rows(records).filter(F.col("order_id").isNotNull())
    payload = ["user_id", "amount", "status", "remark", "update_time"]
    out = changelog.latest_by_key(rows, ["order_id"], LOG_ORDER, payload)
    return out.select("order_id", *payload)


def timed_order_changes(records: DataFrame) -> DataFrame:
    """Every change of an order with its place in the log and its time in epoch milliseconds."""
    rows = _order_rows(records).filter(F.col("order_id").isNotNull())
    return rows.select("order_id", *LOG_ORDER, "op", "status", "user_id", "amount", F.coalesce("es", "ts").alias("time"))


def last_order_changes(records: DataFrame) -> DataFrame:
    """Last change per order_id with its order and kind, deleted orders included (see ``user_states``)."""
    rows = _order_rows(records).filter(F.col("order_id").isNotNull())
    return changelog.latest_by_key(rows, ["order_id"], LOG_ORDER, ["user_id", "amount", "status"], keep_deleted=True, keep_order=True)


OPEN_STATUSES = ("CREATED", "PAID", "SHIPPED")


def user_order_totals(records: DataFrame) -> DataFrame:
    """Per current user: number of current orders, open ones, exact total."""
    users = latest_users(records).select("user_id", "user_name")
    orders = latest_orders(records)
    per_user = orders.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count(F.when(F.col("status").isin(*OPEN_STATUSES), 1)).alias("open_orders"),
        F.sum("amount").alias("total_amount"),
    )
    joined = users.join(per_user, "user_id", "left")
    return joined.select(
        "user_id", "user_name",
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce("open_orders", F.lit(0)).cast("bigint").alias("open_orders"),
        F.coalesce("total_amount", F.lit(0).cast("decimal(22,2)")).cast("decimal(22,2)").alias("total_amount"),
    )


def dangling_order_users(records: DataFrame) -> DataFrame:
    """Current orders whose user is not current; tells deleted from never seen."""
    users = latest_users(records).select("user_id")
    seen = _user_rows(records).select("user_id").filter(F.col("user_id").isNotNull()).distinct() \
        .withColumn("user_seen", F.lit(True))
    orders = latest_orders(records).join(users, "user_id", "left_anti")
    out = orders.join(seen, "user_id", "left")
    return out.select("order_id", "user_id", "status", "amount",
                      F.coalesce("user_seen", F.lit(False)).alias("user_seen"))


def key_change_updates(records: DataFrame) -> DataFrame:
    """User updates that change the primary key, with old and new key."""
    msgs = canal.good_messages(canal.decode_messages(records), *USERS).filter(F.col("type") == "UPDATE")
    el = canal.elements(msgs).select(
        "topic",
        long_from_text(F.col("pk")).alias("old_user_id"),
        long_from_text(F.col("new_pk")).alias("new_user_id"),
        "src_partition", "src_offset", "row_index",
        epoch_ms_to_timestamp(F.col("es")).alias("event_ts"),
    )
    out = el.filter(~F.col("old_user_id").eqNullSafe(F.col("new_user_id")))
    return dedupe_on(out, ["topic", "src_partition", "src_offset", "row_index"]).drop("topic")


def ddl_events(records: DataFrame) -> DataFrame:
    """Schema-change statements carried by the topic, per table."""
    msgs = canal.decode_messages(records)
    ddl = msgs.filter((F.col("decode_status") != "malformed") & F.coalesce(F.col("is_ddl"), F.lit(False)))
    out = ddl.select(
        "topic", "database", "table_name", F.col("type").alias("ddl_type"), F.col("sql").alias("statement"),
        epoch_ms_to_timestamp(F.col("es")).alias("event_ts"), "src_partition", "src_offset",
    )
    return dedupe_on(out, MESSAGE_ID).drop("topic")


def late_captures(records: DataFrame, threshold_ms: int = 600_000) -> DataFrame:
    """Messages captured more than ``threshold_ms`` after their binlog event."""
    msgs = canal.decode_messages(records).filter(~F.col("decode_status").isin("malformed", "empty"))
    lag = F.col("ts") - F.col("es")
    out = msgs.filter(lag > threshold_ms).select(
        "topic", "src_partition", "src_offset", "database", "table_name", F.col("type").alias("binlog_type"),
        epoch_ms_to_timestamp(F.col("es")).alias("event_ts"), epoch_ms_to_timestamp(F.col("ts")).alias("ingest_ts"),
        lag.alias("lag_ms"),
    )
    return dedupe_on(out, MESSAGE_ID).drop("topic")


def resent_messages(records: DataFrame) -> DataFrame:
    """Messages delivered more than once: identical bytes at several offsets.

    Values are grouped by their SHA-256 digest and length, so the shuffles
    carry about 40 bytes per record instead of the message.  A valid JSON
    object is valid UTF-8, so the digest of its text is the digest of its
    bytes and no second pass over the records is needed.
    """
    msgs = canal.decode_messages(records).filter(~F.col("decode_status").isin("malformed", "empty"))
    body = F.col("raw").cast("binary")
    digests = msgs.select(*MESSAGE_ID, F.sha2(body, 256).alias("digest"), F.length(body).alias("size"))
    valid = dedupe_on(digests, MESSAGE_ID)
    groups = valid.groupBy("topic", "src_partition", "digest", "size").agg(
        F.min("src_offset").alias("first_offset"), F.max("src_offset").alias("last_offset"),
        F.count(F.lit(1)).alias("copies"),
    )
    return groups.filter(F.col("copies") >= 2).select("src_partition", "first_offset", "last_offset", "copies")


def _counted_messages(records: DataFrame) -> DataFrame:
    """Decodable row messages, one per distinct record, narrowed for reports."""
    msgs = canal.decode_messages(records).filter(F.col("decode_status") == "ok")
    return msgs.select(*MESSAGE_ID, "database", "table_name", "type", "es", "ts",
                       F.size("data").alias("elements"))


def change_counts_hourly(records: DataFrame) -> DataFrame:
    """Messages and changed rows per table, change type and event hour."""
    msgs = _counted_messages(records).transform(dedupe_on, MESSAGE_ID)
    hour = utc_hour_of_ms(F.col("es"))
    return msgs.groupBy("database", "table_name", F.col("type").alias("binlog_type"), hour.alias("event_hour")).agg(
        F.count(F.lit(1)).alias("messages"), F.sum("elements").cast("bigint").alias("rows_changed"),
    )


def _lags(records: DataFrame) -> DataFrame:
    msgs = _counted_messages(records).filter(F.col("es").isNotNull()).transform(dedupe_on, MESSAGE_ID)
    return msgs.select("database", "table_name", "es", (F.col("ts") - F.col("es")).alias("lag_ms"))


def replication_lag_hourly(records: DataFrame) -> DataFrame:
    """Exact nearest-rank median, 95th percentile and maximum of capture lag.

    Exact percentiles come from a histogram: lags are counted per distinct
    value (a distributed aggregation), then a running sum over each group's
    sorted histogram finds the first value whose rank reaches ``q * n``.  The
    histogram grows with the number of distinct lag values, not with the
    number of messages, so no task holds a whole group.
    """
    lags = _lags(records).withColumn("event_hour", utc_hour_of_ms(F.col("es")))
    group = ["database", "table_name", "event_hour"]
    hist = lags.groupBy(*group, "lag_ms").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy(*group).orderBy("lag_ms").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    wt = Window.partitionBy(*group)
    ranked = hist.select(*group, "lag_ms", F.sum("n").over(w).alias("cum"), F.sum("n").over(wt).alias("total"))
    return ranked.groupBy(*group).agg(
        F.first("total").cast("bigint").alias("messages"),
        F.min(F.when(F.col("cum") * 100 >= F.col("total") * 50, F.col("lag_ms"))).alias("p50_ms"),
        F.min(F.when(F.col("cum") * 100 >= F.col("total") * 95, F.col("lag_ms"))).alias("p95_ms"),
        F.max("lag_ms").alias("max_ms"),
    )


def _grid(q: float, half_width: float = 0.01, step: float = 0.0005) -> list[float]:
    n = int(round(2 * half_width / step))
    return [round(min(max(q - half_width + i * step, 0.0), 1.0), 6) for i in range(n + 1)]


def _nearest_rank_pick(values, probs: list[float], q: float, n):
    """From sketch answers at ``probs``, the one whose target rank is nearest ``q * n``.

    A quantile sketch answers probability ``p`` with the value of rank about
    ``ceil(p * n)``; picking among a fine grid of ``p`` gives a value whose
    rank is as close to ``q * n`` as the data allows, also for small groups.
    """
    cands = F.transform(F.sequence(F.lit(0), F.lit(len(probs) - 1)), lambda j: F.struct(
        F.abs(F.ceil(F.element_at(F.array(*[F.lit(p) for p in probs]), j + 1) * n) - F.lit(q) * n).alias("d"),
        j.alias("j"), F.element_at(values, j + 1).alias("v")))
    return F.array_min(cands)["v"]


def replication_lag_approx(records: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate daily lag quantiles with bounded memory per group.

    ``percentile_approx`` keeps a quantile sketch per group and merges sketches
    across tasks; with ``accuracy`` 10000 the rank error is at most n/10000.
    The sketch is asked for a grid of probabilities around each quantile and
    the answer whose rank is nearest ``q * n`` is kept.  Message counts and
    maxima are exact.
    """
    lags = _lags(records).withColumn("event_day", utc_date_of_ms(F.col("es")))
    g50, g95 = _grid(0.5), _grid(0.95)
    out = lags.groupBy("database", "table_name", "event_day").agg(
        F.count(F.lit(1)).alias("messages"),
        F.percentile_approx("lag_ms", g50 + g95, accuracy).alias("_q"),
        F.max("lag_ms").alias("max_ms"),
    )
    n = F.col("messages")
    q50 = F.slice("_q", 1, len(g50))
    q95 = F.slice("_q", len(g50) + 1, len(g95))
    return out.select("database", "table_name", "event_day", "messages",
                      _nearest_rank_pick(q50, g50, 0.5, n).alias("p50_ms"),
                      _nearest_rank_pick(q95, g95, 0.95, n).alias("p95_ms"), "max_ms")


def _key_changes(records: DataFrame) -> DataFrame:
    """Changed-element counts per (database, table, key text)."""
    msgs = canal.decode_messages(records).filter(F.col("decode_status") == "ok")
    pk_col = F.get(F.col("pk_names"), 0)
    keyed = msgs.select(*MESSAGE_ID, "database", "table_name",
                        F.transform("data", lambda e: e[pk_col]).alias("pks")).transform(dedupe_on, MESSAGE_ID)
    return keyed.select("database", "table_name", F.explode("pks").alias("pk")) \
        .groupBy("database", "table_name", "pk").agg(F.count(F.lit(1)).alias("changes"))


def hot_keys_top(records: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most often changed keys of each table (ties by key text).

    The ``row_number() <= k`` filter lets Spark keep only ``k`` rows per table
    in each task before the shuffle by table.
    """
    counts = _key_changes(records)
    w = Window.partitionBy("database", "table_name").orderBy(F.col("changes").desc(), F.col("pk").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select("database", "table_name", "pk", "changes", F.col("rank").cast("int"))


def hot_keys_approx(records: DataFrame, share: float = 0.01) -> DataFrame:
    """Keys with at least ``share`` of their table's changed rows.

    Counts come from a partial aggregate per key, so they are exact; the
    per-table totals are one row per table, and Spark broadcasts them when
    their measured size allows.
    """
    counts = _key_changes(records)
    totals = counts.groupBy("database", "table_name").agg(F.sum("changes").alias("n"))
    out = counts.join(totals, ["database", "table_name"])
    return out.filter(F.col("changes") >= F.col("n") * F.lit(share)).select(
        "database", "table_name", "pk", F.col("changes").alias("est_changes"))


def distinct_keys_daily_approx(records: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct changed keys per table and day.

    Repeated records do not change a distinct count, so no de-duplication
    shuffle is needed; sketches merge across tasks.
    """
    msgs = canal.decode_messages(records).filter((F.col("decode_status") == "ok") & F.col("es").isNotNull())
    pk_col = F.get(F.col("pk_names"), 0)
    keys = msgs.select("database", "table_name", utc_date_of_ms(F.col("es")).alias("event_day"),
                       F.explode(F.transform("data", lambda e: e[pk_col])).alias("pk"))
    return keys.groupBy("database", "table_name", "event_day").agg(
        F.approx_count_distinct("pk", rsd).cast("double").alias("est_keys"))


def column_change_counts(records: DataFrame) -> DataFrame:
    """How often each column is named in ``old`` and how often it really changed."""
    msgs = canal.decode_messages(records).filter((F.col("decode_status") == "ok") & (F.col("type") == "UPDATE"))
    pairs = F.arrays_zip(F.col("data").alias("d"), F.col("old").alias("o"))
    per_msg = msgs.select(
        *MESSAGE_ID, "database", "table_name",
        F.flatten(F.transform(pairs, lambda p: F.transform(
            F.coalesce(F.map_keys(p["o"]), F.array().cast("array<string>")),
            lambda k: F.struct(k.alias("column_name"), (~p["o"][k].eqNullSafe(p["d"][k])).alias("changed"))
        ))).alias("cols"),
    ).transform(dedupe_on, MESSAGE_ID)
    cols = per_msg.select("database", "table_name", F.inline("cols"))
    return cols.groupBy("database", "table_name", "column_name").agg(
        F.count(F.lit(1)).alias("named"), F.count(F.when(F.col("changed"), 1)).alias("changed"))


def live_users_daily(records: DataFrame, first_day: dt.date = dt.date(2026, 10, 5),
                     last_day: dt.date = dt.date(2026, 10, 11)) -> DataFrame:
    """Live user rows at the end of each UTC day, replaying the log.

    Each key is reduced to its last change per event day (a partial
    aggregate), then a running maximum over its few days gives its state at
    each day; live/dead transitions are summed per day.
    """
    rows = _user_rows(records).filter(F.col("es").isNotNull() & F.col("user_id").isNotNull())
    day = utc_date_of_ms(F.col("es"))
    rows = rows.filter(day <= F.lit(last_day)).withColumn(
        "day", F.greatest(day, F.lit(first_day)))
    packed = F.struct(*[F.col(c) for c in LOG_ORDER], F.col("op").isin(*changelog.LIVE_OPS).alias("live"))
    per_day = rows.groupBy("user_id", "day").agg(F.max(packed).alias("last"))
    w = Window.partitionBy("user_id").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    wp = Window.partitionBy("user_id").orderBy("day")
    states = per_day.select("user_id", "day", F.max("last").over(w)["live"].alias("live"))
    deltas = states.select(
        "day",
        (F.col("live").cast("int") - F.coalesce(F.lag("live").over(wp).cast("int"), F.lit(0))).alias("delta"),
    ).groupBy("day").agg(F.sum("delta").alias("delta"))
    spark = records.sparkSession
    days = spark.range(1).select(F.explode(F.sequence(F.lit(first_day), F.lit(last_day))).alias("day"))
    joined = days.join(deltas, "day", "left").select("day", F.coalesce("delta", F.lit(0)).alias("delta"))
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return joined.select("day", F.sum("delta").over(running).cast("bigint").alias("live_users"))


def net_changes(records: DataFrame, start: dt.datetime = dt.datetime(2026, 10, 6),
                end: dt.datetime = dt.datetime(2026, 10, 8)) -> DataFrame:
    """Net effect per key of the user changes with event time in [start, end)."""
    rows = _user_rows(records).filter(F.col("user_id").isNotNull())
    rows = rows.filter(F.col("es").isNotNull() & (F.col("es") >= F.lit(epoch_ms(start)))
                       & (F.col("es") < F.lit(epoch_ms(end))))
    packed = F.struct(*[F.col(c) for c in LOG_ORDER], "op", changelog.sorted_entries(F.col("image")).alias("entries"),
                      *USER_FIELDS)
    ends = rows.groupBy("user_id").agg(F.min(packed).alias("f"), F.max(packed).alias("l"))
    before_present = F.col("f.op") != "+I"
    after_present = F.col("l.op").isin(*changelog.LIVE_OPS)
    net = (
        F.when(~before_present & after_present, "+I")
        .when(before_present & ~after_present, "-D")
        .when(before_present & after_present & ~F.col("f.entries").eqNullSafe(F.col("l.entries")), "+U")
    )
    out = ends.select("user_id", net.alias("net_op"), "f", "l").filter(F.col("net_op").isNotNull())
    src = F.when(F.col("net_op") == "-D", F.col("f")).otherwise(F.col("l"))
    return out.select("user_id", "net_op", src["username"].alias("user_name"), src["mobile"].alias("mobile"),
                      src["password"].alias("password"), src["create_time"].alias("create_time"))


def to_debezium_events(records: DataFrame) -> DataFrame:
    """User changes as Debezium-style events with full before and after images."""
    msgs = canal.good_messages(canal.decode_messages(records), *USERS)
    el = canal.elements(msgs)

    def image(img):
        return F.when(img.isNotNull(), json_record(
            long_from_text(img["user_id"]).alias("user_id"), *[img[c].alias(c) for c in USER_FIELDS]))

    op = F.when(F.col("type") == "INSERT", "c").when(F.col("type") == "UPDATE", "u").otherwise("d")
    after = F.when(F.col("type") != "DELETE", F.col("after"))
    out = el.select(
        "topic", op.alias("op"), image(F.col("before")).alias("before"), image(after).alias("after"),
        F.lit(USERS[0]).alias("db"), F.lit(USERS[1]).alias("table_name"), F.col("es").alias("ts_ms"),
        "src_partition", "src_offset", "row_index",
    )
    return dedupe_on(out, ["topic", "src_partition", "src_offset", "row_index"]).drop("topic")


def user_lifetimes(records: DataFrame) -> DataFrame:
    """Per user key: first insert, last delete, counts, and whether it is live."""
    rows = _user_rows(records).filter(F.col("user_id").isNotNull()).select(
        "topic", "user_id", "op", *LOG_ORDER, _row_time().alias("t"))
    rows = dedupe_on(rows, ROW_ID)
    seq = F.struct(*[F.col(c) for c in LOG_ORDER])
    out = rows.groupBy("user_id").agg(
        F.min(F.when(F.col("op") == "+I", F.struct(seq.alias("s"), F.col("t").alias("t"))))["t"].alias("first_insert"),
        F.max(F.when(F.col("op") == "-D", F.struct(seq.alias("s"), F.col("t").alias("t"))))["t"].alias("last_delete"),
        F.count(F.when(F.col("op") == "+I", 1)).alias("inserts"),
        F.count(F.when(F.col("op") == "-D", 1)).alias("deletes"),
        F.max(F.struct(seq.alias("s"), F.col("op").alias("op")))["op"].isin(*changelog.LIVE_OPS).alias("live"),
    )
    return out


def user_versions(records: DataFrame) -> DataFrame:
    """Version history (SCD type 2) of user rows with validity intervals.

    Ordinals and next-change times come from chunked scans (see
    ``operators.sequence``), so a hot key is split across many tasks.
    """
    rows = _user_rows(records).filter(F.col("user_id").isNotNull()).select(
        "topic", "user_id", "op", *USER_FIELDS, *LOG_ORDER, _row_time().alias("t"))
    rows = dedupe_on(rows, ROW_ID)
    live = F.col("op").isin(*changelog.LIVE_OPS)
    rows = scan(rows, ["user_id"], LOG_ORDER, [Count("version", live), Following("valid_to", F.col("t"))])
    out = rows.filter(live).select(
        "user_id", F.col("username").alias("user_name"), "mobile", "password", "create_time",
        F.col("version").cast("int"), F.col("t").alias("valid_from"), "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )
    return out


def order_status_durations(records: DataFrame) -> DataFrame:
    """Seconds each order spent in each status, from closed intervals."""
    rows = _order_rows(records).filter(F.col("order_id").isNotNull()).withColumn("t", _row_time())
    rows = rows.select("topic", "op", "order_id", "status", "t", *LOG_ORDER).transform(dedupe_on, ROW_ID)
    rows = next_value(rows, ["order_id"], LOG_ORDER, F.col("t"), "t_end")
    closed = rows.filter(F.col("op").isin(*changelog.LIVE_OPS) & F.col("t_end").isNotNull())
    secs = (F.unix_micros(F.col("t_end")) - F.unix_micros(F.col("t"))) / F.lit(1_000_000.0)
    return closed.groupBy("order_id", "status").agg(
        F.sum(secs).cast("double").alias("seconds"), F.count(F.lit(1)).alias("intervals"))


def before_image_breaks(records: DataFrame) -> DataFrame:
    """Updates and deletes whose before image differs from the key's last after image."""
    # Images travel as entry arrays, which a hash aggregate can compare, so
    # copies are removed after decoding and the decode runs once.
    rows = _user_rows(records).select("topic", "user_id", "op", F.map_entries("image").alias("_entries"), *LOG_ORDER)
    rows = dedupe_on(rows, ROW_ID).select("user_id", "op", F.map_from_entries("_entries").alias("image"), *LOG_ORDER)
    live = F.col("op").isin(*changelog.LIVE_OPS)
    carried = F.struct(F.col("src_offset").alias("offset"), F.col("image").alias("image"))
    rows = previous_value(rows, ["user_id"], LOG_ORDER, carried, "prev", where=live)
    checked = rows.filter(F.col("op").isin("-U", "-D") & F.col("prev").isNotNull()).select(
        "user_id", "src_partition", "src_offset", "row_index", "op",
        F.col("prev.offset").alias("prev_offset"),
        changelog.differing_columns(F.col("image"), F.col("prev.image")).alias("columns"),
    )
    return checked.filter(F.size("columns") > 0)


def key_rename_chains(records: DataFrame) -> DataFrame:
    """Link every renamed user_id to the id it carries at the end of the log.

    Each id keeps only its last outgoing rename.  A walk from an id stops at an
    id without an outgoing edge, or before revisiting an id (a cycle).  Walks
    are built by pointer doubling: every round, each unfinished walk appends
    the walk already computed for the id it has reached, cut before the first
    id it repeats, so the number of rounds grows with the logarithm of the
    longest chain.  All walks advance together in one join per round, and each
    round is checkpointed to keep the plan short.
    """
    checkpoint_root(records.sparkSession)
    renames = key_change_updates(records).filter(F.col("old_user_id").isNotNull() & F.col("new_user_id").isNotNull())
    last = renames.groupBy("old_user_id").agg(
        F.max(F.struct("src_partition", "src_offset", "row_index", "new_user_id")).alias("_e"))
    edges = last.select(F.col("old_user_id").alias("src"), F.col("_e.new_user_id").alias("dst"))
    starts = edges.select(F.col("src").alias("_node"))
    walks = edges.join(starts, edges["dst"] == starts["_node"], "left").select(
        F.col("src").alias("start"), F.array("src", "dst").alias("path"),
        (F.col("_node").isNull() | (F.col("dst") == F.col("src"))).alias("done"),
    ).checkpoint()
    while True:
        active = walks.filter(~F.col("done"))
        if active.isEmpty():
            break
        reached = walks.select(F.col("start").alias("_s2"), F.col("path").alias("_p2"), F.col("done").alias("_d2"))
        step = active.join(reached, F.element_at("path", -1) == F.col("_s2"))
        tail = F.slice("_p2", 2, F.size("_p2") - 1)
        hits = F.filter(F.sequence(F.lit(1), F.size(tail)), lambda i: F.array_contains(F.col("path"), F.element_at(tail, i)))
        step = step.select("start", "path", tail.alias("_tail"), F.array_min(hits).alias("_hit"), "_d2")
        grown = F.when(F.col("_hit").isNull(), F.concat("path", "_tail")).otherwise(
            F.concat("path", F.slice("_tail", 1, F.col("_hit") - 1)))
        advanced = step.select("start", grown.alias("path"), (F.col("_hit").isNotNull() | F.col("_d2")).alias("done"))
        walks = walks.filter(F.col("done")).unionByName(advanced).checkpoint()
    return walks.select(F.col("start").alias("user_id"), F.element_at("path", -1).alias("final_user_id"),
                        (F.size("path") - 1).cast("int").alias("hops"))


def topic_metadata(records: DataFrame) -> DataFrame:
    """Each record's envelope as columns; values are reduced to their length."""
    out = records.select(
        "topic", "partition", "offset", F.col("timestamp").alias("record_ts"),
        F.col("timestampType").alias("timestamp_type"), "headers",
        F.lit(None).cast("int").alias("leader_epoch"),
        F.col("key").cast("string").alias("key_text"),
        F.length("value").alias("value_bytes"),
    )
    return dedupe_on(out, ["topic", "partition", "offset"])


def topic_progress(tables: dict[str, DataFrame]) -> DataFrame:
    """Per topic partition: records, offset bounds, resume offset, time bounds."""
    parts = None
    for name, df in tables.items():
        narrow = df.select(F.lit(name).alias("source_table"), "topic", "partition", "offset", "timestamp",
                           F.col("value").isNull().alias("null_value")).transform(dedupe_on, ["topic", "partition", "offset"])
        parts = narrow if parts is None else parts.unionByName(narrow)
    out = parts.groupBy("source_table", "topic", "partition").agg(
        F.count(F.lit(1)).alias("records"), F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"),
        F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts"),
        F.count(F.when(F.col("null_value"), 1)).alias("null_values"),
    )
    return out.select("source_table", "topic", "partition", "records", "min_offset", "max_offset",
                      (F.col("max_offset") + 1).alias("next_offset"), "first_ts", "last_ts", "null_values")


# ---- reference SQL ---------------------------------------------------------
# DuckDB statements over views named after the captured tables.  They decode
# the messages with DuckDB's own JSON functions, so they share no code with the
# Spark jobs above and serve as an independent statement of their results.

DECODED_CANAL_MESSAGES_SQL = """
WITH canal_distinct AS (
    SELECT DISTINCT topic, "partition" AS src_partition, "offset" AS src_offset, value
    FROM canal_records
), canal_text AS (
    SELECT topic, src_partition, src_offset, try(decode(value)) AS v
    FROM canal_distinct
    WHERE value IS NOT NULL AND octet_length(value) > 0
), canal_obj AS (
    SELECT *, CASE WHEN v IS NOT NULL AND json_valid(v) THEN json_type(v) = 'OBJECT' ELSE false END AS is_obj
    FROM canal_text
), canal_msg AS (
    SELECT topic, src_partition, src_offset, is_obj,
           CASE WHEN is_obj THEN json_extract_string(v, '$.type') END AS type,
           CASE WHEN is_obj THEN coalesce(json_extract(v, '$.isDdl')::VARCHAR = 'true', false)
                ELSE false END AS is_ddl,
           CASE WHEN is_obj THEN json_extract_string(v, '$.database') END AS database,
           CASE WHEN is_obj THEN json_extract_string(v, '$.table') END AS table_name,
           CASE WHEN is_obj THEN json_extract_string(v, '$.sql') END AS sql,
           CASE WHEN is_obj THEN TRY_CAST(json_extract(v, '$.es')::VARCHAR AS BIGINT) END AS es,
           CASE WHEN is_obj THEN TRY_CAST(json_extract(v, '$.ts')::VARCHAR AS BIGINT) END AS ts,
           CASE WHEN is_obj THEN json_extract_string(v, '$.pkNames[0]') END AS pk_col,
           CASE WHEN is_obj AND json_type(v, '$.data') = 'ARRAY' THEN json_extract(v, '$.data[*]') END AS data,
           CASE WHEN is_obj AND json_type(v, '$.old') = 'ARRAY' THEN json_extract(v, '$.old[*]') END AS old
    FROM canal_obj
), canal_status AS (
    SELECT *,
        CASE WHEN NOT is_obj THEN 'malformed'
             WHEN coalesce(type NOT IN ('INSERT', 'UPDATE', 'DELETE'), true) AND NOT is_ddl THEN 'unknown_type'
             WHEN type IN ('INSERT', 'UPDATE', 'DELETE') AND data IS NULL THEN 'no_data'
             WHEN type IN ('INSERT', 'UPDATE', 'DELETE') AND list_bool_or(list_transform(data, lambda e:
                  NOT coalesce(regexp_full_match(json_extract_string(e, '$."' || pk_col || '"'), '[+-]?[0-9]+')
                      AND TRY_CAST(json_extract_string(e, '$."' || pk_col || '"') AS BIGINT) IS NOT NULL, false)))
                  THEN 'bad_key'
             WHEN is_ddl THEN 'ddl'
             ELSE 'ok' END AS status
    FROM canal_msg
), canal_elems AS (
    SELECT *, data[i + 1] AS after_json, old[i + 1] AS old_json
    FROM (SELECT *, unnest(range(len(data))) AS i FROM canal_status WHERE status = 'ok')
)
"""

DELETED_USER_ROWS_SQL = DECODED_CANAL_MESSAGES_SQL + """
SELECT 'DELETE' AS binlog_type, epoch_ms(es) AS binlog_es,
       CAST(json_extract_string(after_json, '$.user_id') AS BIGINT) AS user_id,
       json_extract_string(after_json, '$.username') AS username,
       json_extract_string(after_json, '$.mobile') AS mobile,
       json_extract_string(after_json, '$.password') AS password,
       json_extract_string(after_json, '$.create_time') AS create_time,
       src_partition, src_offset, CAST(i AS INTEGER) AS row_index
FROM canal_elems
WHERE database = 'shop' AND table_name = 'tb_user' AND type = 'DELETE'
"""

CURRENT_USERS_SQL = DECODED_CANAL_MESSAGES_SQL + """
, user_rows AS (
    SELECT CAST(CASE WHEN type = 'UPDATE' AND json_exists(old_json, '$.user_id')
                     THEN json_extract_string(old_json, '$.user_id')
                     ELSE json_extract_string(after_json, '$.user_id') END AS BIGINT) AS user_id,
           '-U' AS op, src_partition, src_offset, i, 0 AS step, NULL AS after_json
    FROM canal_elems WHERE database = 'shop' AND table_name = 'tb_user' AND type = 'UPDATE'
    UNION ALL
    SELECT CAST(json_extract_string(after_json, '$.user_id') AS BIGINT),
           CASE type WHEN 'INSERT' THEN '+I' WHEN 'UPDATE' THEN '+U' ELSE '-D' END,
           src_partition, src_offset, i, CASE WHEN type = 'UPDATE' THEN 1 ELSE 0 END, after_json
    FROM canal_elems WHERE database = 'shop' AND table_name = 'tb_user'
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY user_id
                                 ORDER BY src_partition DESC, src_offset DESC, i DESC, step DESC) AS rn
    FROM user_rows
)
SELECT user_id, json_extract_string(after_json, '$.username') AS user_name,
       json_extract_string(after_json, '$.mobile') AS mobile,
       json_extract_string(after_json, '$.password') AS password,
       json_extract_string(after_json, '$.create_time') AS create_time
FROM ranked WHERE rn = 1 AND op IN ('+I', '+U')
"""

HOURLY_CHANGE_COUNTS_SQL = DECODED_CANAL_MESSAGES_SQL + """
SELECT database, table_name, type AS binlog_type, epoch_ms(es - es % 3600000) AS event_hour,
       count(*) AS messages, CAST(sum(len(data)) AS BIGINT) AS rows_changed
FROM canal_status WHERE status = 'ok'
GROUP BY ALL
"""

DDL_STATEMENTS_SQL = DECODED_CANAL_MESSAGES_SQL + """
SELECT database, table_name, type AS ddl_type, sql AS statement, epoch_ms(es) AS event_ts,
       src_partition, src_offset
FROM canal_status WHERE status <> 'malformed' AND is_ddl
"""

KEY_CHANGING_UPDATES_SQL = DECODED_CANAL_MESSAGES_SQL + """
SELECT * FROM (
    SELECT CAST(CASE WHEN json_exists(old_json, '$.user_id') THEN json_extract_string(old_json, '$.user_id')
                     ELSE json_extract_string(after_json, '$.user_id') END AS BIGINT) AS old_user_id,
           CAST(json_extract_string(after_json, '$.user_id') AS BIGINT) AS new_user_id,
           src_partition, src_offset, CAST(i AS INTEGER) AS row_index, epoch_ms(es) AS event_ts
    FROM canal_elems WHERE database = 'shop' AND table_name = 'tb_user' AND type = 'UPDATE'
) WHERE old_user_id IS DISTINCT FROM new_user_id
"""

QUARANTINED_RECORDS_SQL = DECODED_CANAL_MESSAGES_SQL + """
SELECT s.src_partition, s.src_offset, s.status AS reason, try(decode(d.value)) AS raw
FROM canal_status s JOIN canal_distinct d USING (topic, src_partition, src_offset)
WHERE s.status IN ('malformed', 'unknown_type', 'no_data', 'bad_key')
"""

TOPIC_PARTITION_PROGRESS_SQL = """
WITH t AS (
    SELECT DISTINCT 'canal_records' AS source_table, topic, "partition", "offset",
           timezone('UTC', "timestamp") AS ts, value IS NULL AS null_value FROM canal_records
    UNION ALL
    SELECT DISTINCT 'debezium_records', topic, "partition", "offset",
           timezone('UTC', "timestamp"), value IS NULL FROM debezium_records
    UNION ALL
    SELECT DISTINCT 'history_records', topic, "partition", "offset",
           timezone('UTC', "timestamp"), value IS NULL FROM history_records
)
SELECT source_table, topic, "partition" AS "partition", count(*) AS records,
       min("offset") AS min_offset, max("offset") AS max_offset, max("offset") + 1 AS next_offset,
       min(ts) AS first_ts, max(ts) AS last_ts, count(*) FILTER (WHERE null_value) AS null_values
FROM t GROUP BY ALL
"""


def table_freshness(records: DataFrame) -> DataFrame:
    """Per Canal table: when it last changed, and how far it trails the topic.

    ``last_event_ts`` and ``last_ingest_ts`` are the newest event and capture
    times of the table's decodable row messages; ``topic_last_ts`` is the
    newest record timestamp of the whole capture, and ``behind_seconds`` the
    gap between the two capture times, which grows for a table that stopped
    changing or whose capture stalled.  One aggregation per table covers every
    record (undecodable ones under a null table); the topic-wide maximum is a
    window over those few per-table rows.  Copies do not change maxima, so no
    de-duplication is needed.
    """
    msgs = canal.decode_messages(records)
    ok = F.col("decode_status") == "ok"
    per_table = msgs.groupBy("database", "table_name").agg(
        F.count(F.when(ok, 1)).alias("_n"),
        F.max(F.when(ok, F.col("es"))).alias("_es"),
        F.max(F.when(ok, F.col("ts"))).alias("_ts"),
        F.max("record_ts").alias("_record_ts"),
    )
    topic_last = F.max("_record_ts").over(Window.partitionBy())
    out = per_table.select("*", topic_last.alias("topic_last_ts")).filter(F.col("_n") > 0)
    last_ingest = epoch_ms_to_timestamp(F.col("_ts"))
    behind = (F.unix_micros("topic_last_ts") - F.unix_micros(last_ingest)) / F.lit(1_000_000.0)
    return out.select("database", "table_name", epoch_ms_to_timestamp(F.col("_es")).alias("last_event_ts"),
                      last_ingest.alias("last_ingest_ts"), "topic_last_ts", behind.alias("behind_seconds"))


LATE_MESSAGES_SQL = DECODED_CANAL_MESSAGES_SQL + """
SELECT src_partition, src_offset, database, table_name, type AS binlog_type,
       epoch_ms(es) AS event_ts, epoch_ms(ts) AS ingest_ts, ts - es AS lag_ms
FROM canal_status
WHERE status <> 'malformed' AND es IS NOT NULL AND ts IS NOT NULL AND ts - es > 600000
"""

REPEATED_MESSAGES_SQL = DECODED_CANAL_MESSAGES_SQL + """
SELECT d.src_partition, min(d.src_offset) AS first_offset, max(d.src_offset) AS last_offset, count(*) AS copies
FROM canal_distinct d JOIN canal_status s USING (topic, src_partition, src_offset)
WHERE s.status <> 'malformed'
GROUP BY d.topic, d.src_partition, d.value
HAVING count(*) >= 2
"""
