"""Jobs over Debezium topic captures and a table export.

The member table (``crm.members``) is captured twice: as an export taken at
a known binlog position, and as the Debezium log, which starts before the
export.  These jobs turn the log into change logs and typed changelogs,
replay it onto the export, and check the two against each other.  Log order
of one row is its binlog position ``(file number, pos)``, then the record
offset.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.columns import epoch_ms_to_timestamp, utc_date, utc_date_of_ms
from tidemark.operators import debezium as dbz, records as rec
from tidemark.operators.sequence import Count, Following, previous_value, scan
from tidemark.sources.topics import dedupe_on, distinct_capture

MEMBERS_TOPIC = "east.crm.members"
PAYMENTS_TOPIC = "east.billing.payments"
MEMBER_FIELDS = ["username", "mobile", "password", "create_time"]
#: Binlog position of the member export: file ``mysql-bin.001003``, pos 4.
EXPORT_POSITION = (1003, 4)
RECORD_ID = ["topic", "src_partition", "src_offset"]

MEMBER_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    *[T.StructField(f, T.StringType()) for f in MEMBER_FIELDS],
])

PAYMENT_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("member_id", T.LongType()),
    T.StructField("amount", T.DecimalType(38, 2)),
    T.StructField("currency", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("paid_at", T.TimestampType()),
    T.StructField("note", T.StringType()),
    T.StructField("channel", T.StringType()),
])


def _events(records: DataFrame, topic: str | None = None) -> DataFrame:
    return dbz.decode_events(records if topic is None else records.filter(F.col("topic") == topic))


def _unfit_payment() -> Column:
    """True for a payment event with a value that the payment schema cannot hold exactly."""
    before, after = (F.coalesce(dbz.conversion_errors(F.col(c), PAYMENT_SCHEMA, ("paid_at",)), F.lit(False))
                     for c in ("before", "after"))
    return before | after


def payment_conversion_quarantine(records: DataFrame) -> DataFrame:
    """Payment events with a value that does not fit the declared schema; typed payment jobs leave them out."""
    events = _events(records).filter((F.col("topic") == PAYMENTS_TOPIC)
                                     & ((F.col("decode_status") == "ok") | F.col("missing_before_only")))
    bad = events.filter(_unfit_payment())
    return bad.select(*RECORD_ID, F.lit("bad_value").alias("reason"), "raw").transform(dedupe_on, RECORD_ID)


def change_log(records: DataFrame, databases: Sequence[str] = ("crm", "billing")) -> DataFrame:
    """One JSON change log ``{source, data, op}`` for the listed databases.

    ``data`` is the row image as a JSON object with null fields left out and
    numbers exact; ``source`` is the record's topic.
    """
    rows = dbz.expand(_events(records).filter(F.col("db").isin(*databases)))
    out = rows.select(
        F.col("topic").alias("source"), dbz.image_json(F.col("image"), drop_nulls=True).alias("data"),
        F.col("row_op").alias("op"), "src_partition", "src_offset", "step", "topic",
    )
    return dedupe_on(out, ["topic", "src_partition", "src_offset", "step"]).drop("topic")


def change_feed(records: DataFrame, databases: Sequence[str] = ("crm",)) -> DataFrame:
    """All events of the listed databases in one typed envelope, no row schema."""
    events = _events(records).filter(~F.col("decode_status").isin("tombstone", "malformed"))
    events = events.filter(F.col("db").isin(*databases))
    out = events.select(
        "op", "db", "table_name", "server", "binlog_file", "binlog_pos", "snapshot",
        epoch_ms_to_timestamp(F.col("source_ts_ms")).alias("source_ts"),
        dbz.image_json(F.col("before"), drop_nulls=False).alias("before"),
        dbz.image_json(F.col("after"), drop_nulls=False).alias("after"),
        "src_partition", "src_offset", "topic",
    )
    return dedupe_on(out, RECORD_ID).drop("topic")


def quarantined(records: DataFrame) -> DataFrame:
    """Debezium records that cannot become changelog rows, with the reason."""
    return dbz.quarantine(_events(records)).transform(dedupe_on, RECORD_ID)


def payment_changes(records: DataFrame) -> DataFrame:
    """Typed changelog of ``billing.payments`` with exact decimal amounts."""
    rows = dbz.expand(_events(records, PAYMENTS_TOPIC).filter(~_unfit_payment()))
    out = rows.select(
        F.col("row_op").alias("op"), *dbz.fit(F.col("image"), PAYMENT_SCHEMA, epoch_ms_fields=("paid_at",)),
        "src_partition", "src_offset", "step", "topic",
    )
    return dedupe_on(out, ["topic", "src_partition", "src_offset", "step"]).drop("topic")


def _row_images(records: DataFrame, topic: str, key: str, schema: T.StructType,
                order: Sequence[Column], epoch_ms_fields: tuple[str, ...] = (), also: Sequence[Column] = ()) -> DataFrame:
    """What each event says of its row: place in the log (``_seq``), op, the typed new image, and ``also``."""
    usable = (F.col("decode_status") == "ok") | (F.col("decode_status") == "missing_image") & F.col("missing_before_only")
    events = _events(records, topic).filter(usable)
    # An image that the schema can't hold is left out; of a delete, only the key counts.
    image = F.when(F.col("op") == "d", F.map_filter("before", lambda name, _: name == key)).otherwise(F.col("after"))
    events = events.filter(~F.coalesce(dbz.conversion_errors(image, schema, epoch_ms_fields), F.lit(False)))
    return events.select(F.struct(*order).alias("_seq"), "op", *dbz.fit(image, schema, epoch_ms_fields), *also)


def _payment_images(records: DataFrame, *also: Column) -> DataFrame:
    return _row_images(records, PAYMENTS_TOPIC, "id", PAYMENT_SCHEMA,
                       [F.col("src_partition"), F.col("src_offset")], ("paid_at",), also)


def latest_payments(records: DataFrame) -> DataFrame:
    """The current payments table: last event per id (partial max aggregate), deleted ids left out."""
    payload = [f for f in PAYMENT_SCHEMA.fieldNames() if f != "id"]
    last = _payment_images(records).groupBy("id").agg(F.max(F.struct("_seq", "op", *payload)).alias("_l"))
    return last.filter(F.col("_l.op") != "d").select("id", *[F.col(f"_l.{c}").alias(c) for c in payload])


def payments_daily_totals(records: DataFrame) -> DataFrame:
    """Exact totals of currently paid payments per UTC day and currency."""
    paid = latest_payments(records).filter((F.col("status") == "PAID") & F.col("paid_at").isNotNull())
    return paid.groupBy(utc_date(F.col("paid_at")).alias("pay_day"), "currency").agg(
        F.count(F.lit(1)).alias("payments"), F.sum("amount").cast("decimal(38,2)").alias("total_amount"))


def payment_day_restatements(records: DataFrame) -> DataFrame:
    """How the totals of each payment day changed after it, by the UTC day on which each change became known.

    A row per payment day, currency and ``known_on`` whose totals differ from those known the day before.  An
    event's time is its ``source.ts_ms``, or ``ts_ms`` without one; events with neither are never known.  Each payment is
    first reduced to its last event per day, so later steps see at most one row per payment and day, and one
    per group and day, however often a payment changed.
    """
    known_on = utc_date_of_ms(F.coalesce("source_ts_ms", "ts_ms")).alias("known_on")
    counts = F.coalesce((F.col("op") != "d") & (F.col("status") == "PAID") & F.col("paid_at").isNotNull(), F.lit(False))
    state = F.struct("_seq", counts.alias("counts"), utc_date(F.col("paid_at")).alias("pay_day"), "currency", "amount")
    daily = _payment_images(records, known_on).filter("known_on IS NOT NULL").groupBy("id", "known_on").agg(F.max(state).alias("_s"))

    days = Window.partitionBy("id").orderBy("known_on")
    states = daily.select(
        "known_on", F.max("_s").over(days.rowsBetween(Window.unboundedPreceding, 0)).alias("now"),
        F.max("_s").over(days.rowsBetween(Window.unboundedPreceding, -1)).alias("before"))
    moves = states.select("known_on", F.explode(F.array(
        F.struct(F.lit(-1).alias("sign"), F.col("before").alias("row")), F.struct(F.lit(1).alias("sign"), F.col("now").alias("row")))).alias("m"))
    amount = F.col("m.row.amount")
    changes = moves.filter("m.row.counts").groupBy(F.col("m.row.pay_day").alias("pay_day"), F.col("m.row.currency").alias("currency"), "known_on").agg(
        F.sum("m.sign").alias("payments"), F.sum(F.when(amount.isNotNull(), F.col("m.sign"))).alias("amounts"),
        F.sum(F.when(F.col("m.sign") < 0, -amount).otherwise(amount)).alias("amount"))

    group = Window.partitionBy("pay_day", "currency").orderBy("known_on")
    so_far = group.rowsBetween(Window.unboundedPreceding, 0)
    zero = F.lit(0).cast("decimal(38,2)")
    payments = F.sum("payments").over(so_far)
    # Payments of which none has an amount have no total, as in the daily totals.
    unknown = (payments > 0) & (F.coalesce(F.sum("amounts").over(so_far), F.lit(0)) == 0)
    total = F.when(~unknown, F.coalesce(F.sum("amount").over(so_far), zero)).cast("decimal(38,2)")
    totals = changes.select("pay_day", "currency", "known_on", payments.alias("payments"), total.alias("total_amount"))
    last = totals.withColumns({"_payments": F.lag("payments", 1, 0).over(group), "_first": F.row_number().over(group) == 1, "_total": F.lag("total_amount").over(group)})
    last = last.withColumn("_total", F.when(F.col("_first"), zero).otherwise(F.col("_total")))
    changed = (F.col("payments") != F.col("_payments")) | ~F.col("total_amount").eqNullSafe(F.col("_total"))
    return last.filter(changed).select(
        "pay_day", "currency", "known_on", "payments", "total_amount", (F.col("payments") - F.col("_payments")).alias("payments_change"),
        (F.coalesce("total_amount", zero) - F.coalesce("_total", zero)).cast("decimal(38,2)").alias("amount_change"))


def dedup_events(records: DataFrame) -> DataFrame:
    """Each event once, at its first offset, with the number of copies sent.

    An event's identity is its topic, key, binlog position, row and op; a
    connector restart re-sends events with their original positions.
    """
    events = _events(records).filter(~F.col("decode_status").isin("tombstone", "malformed"))
    ids = events.select(*RECORD_ID, "key_text", "binlog_file", "binlog_pos", "binlog_row", "op").transform(dedupe_on, RECORD_ID)
    groups = ids.groupBy("topic", "key_text", "binlog_file", "binlog_pos", "binlog_row", "op").agg(
        F.min(F.struct("src_offset", "src_partition")).alias("_first"), F.count(F.lit(1)).alias("copies"))
    return groups.select("topic", F.col("_first.src_partition").alias("src_partition"),
                         F.col("_first.src_offset").alias("src_offset"), "copies")


def first_records(records: DataFrame) -> DataFrame:
    """The records that ``dedup_events`` keeps, as they were captured."""
    kept = dedup_events(records).select("topic", F.col("src_partition").alias("partition"), F.col("src_offset").alias("offset"))
    return distinct_capture(records).join(kept, ["topic", "partition", "offset"], "left_semi")


def schema_drift(records: DataFrame) -> DataFrame:
    """Columns carried by each table's row images, with first and last sighting."""
    events = _events(records).filter(~F.col("decode_status").isin("tombstone", "malformed"))
    images = events.select(*RECORD_ID, "db", "table_name", "source_ts_ms",
                           F.filter(F.array(F.map_keys("before"), F.map_keys("after")),
                                    lambda x: x.isNotNull()).alias("_keys")).transform(dedupe_on, RECORD_ID)
    cols = images.select("db", "table_name", "source_ts_ms", F.explode("_keys").alias("_k")) \
        .select("db", "table_name", "source_ts_ms", F.explode("_k").alias("column_name"))
    return cols.groupBy("db", "table_name", "column_name").agg(
        epoch_ms_to_timestamp(F.min("source_ts_ms")).alias("first_seen"),
        epoch_ms_to_timestamp(F.max("source_ts_ms")).alias("last_seen"),
        F.count(F.lit(1)).alias("images"),
    )


def snapshot_rows(snapshot: DataFrame) -> DataFrame:
    """Every distinct export row as an insert ordered before any log change."""
    rows = snapshot.select("user_id", *MEMBER_FIELDS).distinct()
    return rows.select(F.lit("+I").alias("op"), "user_id", *MEMBER_FIELDS,
                       F.lit(-1).cast("bigint").alias("seq_major"), F.lit(0).cast("bigint").alias("seq_minor"))


def _member_log_rows(records: DataFrame, updates_without_before: bool = False) -> DataFrame:
    rows = dbz.expand(_events(records, MEMBERS_TOPIC), updates_without_before=updates_without_before)
    return rows.select(
        F.col("row_op").alias("op"), *dbz.fit(F.col("image"), MEMBER_SCHEMA),
        dbz.binlog_file_number(F.col("binlog_file")).alias("seq_major"), F.col("binlog_pos").alias("seq_minor"),
        "step", "src_partition", "src_offset", "topic",
    ).transform(dedupe_on, ["topic", "src_partition", "src_offset", "step"]).drop("topic")


def export_feed_rows(snapshot: DataFrame) -> DataFrame:
    """The export part of ``table_change_feed``."""
    return snapshot_rows(snapshot).select(
        "op", "user_id", *MEMBER_FIELDS, "seq_major", "seq_minor",
        F.lit(0).alias("step"), F.lit(None).cast("bigint").alias("src_offset"))


def log_feed_rows(records: DataFrame) -> DataFrame:
    """The log part of ``table_change_feed``."""
    return _member_log_rows(records).select("op", "user_id", *MEMBER_FIELDS, "seq_major", "seq_minor",
                                            "step", "src_offset")


def table_change_feed(snapshot: DataFrame, records: DataFrame) -> DataFrame:
    """The member table as one changelog: export rows first, then the log.

    Order of a key: ``(seq_major, seq_minor, src_offset, step)``; export rows
    have ``seq_major`` -1 so they sort first.
    """
    return export_feed_rows(snapshot).unionByName(log_feed_rows(records))


def _member_payload():
    return ["user_id", F.col("username").alias("user_name"), "mobile", "password", "create_time"]


_UPSERT_FIELDS = ["user_id", "user_name", "mobile", "password", "create_time"]


def export_upserts(snapshot: DataFrame) -> DataFrame:
    """Upsert records of the export rows (origin ``snapshot``)."""
    snap = snapshot_rows(snapshot).select("op", *_member_payload(),
                                          F.lit("snapshot").alias("origin"),
                                          F.lit(None).cast("int").alias("src_partition"),
                                          F.lit(None).cast("bigint").alias("src_offset"), F.lit(0).alias("step"))
    return rec.upsert_records(snap, ["user_id"], _UPSERT_FIELDS, carry=["origin", "src_partition", "src_offset", "step"])


def log_upserts(records: DataFrame) -> DataFrame:
    """Upsert records of the member log (origin ``log``); ``-U`` rows emit nothing."""
    log = _member_log_rows(records, updates_without_before=True).select(
        "op", *_member_payload(), F.lit("log").alias("origin"), "src_partition", "src_offset", "step")
    return rec.upsert_records(log, ["user_id"], _UPSERT_FIELDS, carry=["origin", "src_partition", "src_offset", "step"])


def snapshot_to_upsert(snapshot: DataFrame, records: DataFrame) -> DataFrame:
    """Upsert records of the member table: export rows first, then the log."""
    return export_upserts(snapshot).unionByName(log_upserts(records))


def member_events(records: DataFrame) -> DataFrame:
    """Member events that can be applied to a table, with their binlog position.

    One row per record: op, ``file_no``, ``pos``, the record position and the
    typed image (the old image for a delete).
    """
    return _member_events(records)


def _member_events(records: DataFrame) -> DataFrame:
    events = _events(records, MEMBERS_TOPIC).filter(
        (F.col("decode_status") == "ok") | (F.col("decode_status") == "missing_image") & F.col("missing_before_only"))
    # An insert or update needs its new image; a delete names its key in the old one.
    events = events.filter((F.col("op").isin("c", "r", "u") & F.col("after").isNotNull())
                           | ((F.col("op") == "d") & F.col("before").isNotNull()))
    file_no = dbz.binlog_file_number(F.col("binlog_file"))
    image = F.when(F.col("op") == "d", F.col("before")).otherwise(F.col("after"))
    return events.select(
        *RECORD_ID, "op", file_no.alias("file_no"), F.col("binlog_pos").alias("pos"),
        *dbz.fit(image, MEMBER_SCHEMA),
    ).transform(dedupe_on, RECORD_ID)


def _at_or_after(position: tuple[int, int]) -> Column:
    f, p = position
    return (F.col("file_no") > f) | ((F.col("file_no") == f) & (F.col("pos") >= p))


def snapshot_merge(snapshot: DataFrame, records: DataFrame, position: tuple[int, int] = EXPORT_POSITION) -> DataFrame:
    """The export brought up to date with every logged change at or after its position."""
    snap = snapshot.select("user_id", *MEMBER_FIELDS).distinct().select(
        F.struct(F.lit(-1).cast("bigint").alias("file_no"), F.lit(0).cast("bigint").alias("pos"),
                 F.lit(-1).cast("bigint").alias("offset")).alias("_seq"),
        F.lit("c").alias("op"), "user_id", *MEMBER_FIELDS)
    events = _member_events(records).filter(F.col("op").isin("c", "u", "d") & _at_or_after(position))
    log = events.select(
        F.struct(F.col("file_no"), F.col("pos"), F.col("src_offset").alias("offset")).alias("_seq"),
        "op", "user_id", *MEMBER_FIELDS)
    packed = F.struct("_seq", "op", *MEMBER_FIELDS)
    last = snap.unionByName(log).groupBy("user_id").agg(F.max(packed).alias("_l"))
    return last.filter(F.col("_l.op") != "d").select("user_id", *[F.col(f"_l.{c}").alias(c) for c in MEMBER_FIELDS])


def snapshot_log_reconcile(snapshot: DataFrame, records: DataFrame,
                           position: tuple[int, int] = EXPORT_POSITION) -> DataFrame:
    """Keys where the export and the log replayed up to the export's position differ."""
    events = _member_events(records).filter(~_at_or_after(position))
    packed = F.struct(F.struct("file_no", "pos", "src_offset").alias("_seq"), "op", *MEMBER_FIELDS)
    log = events.groupBy("user_id").agg(F.max(packed).alias("_l")).filter(F.col("_l.op") != "d") \
        .select("user_id", *[F.col(f"_l.{c}").alias(f"l_{c}") for c in MEMBER_FIELDS], F.lit(True).alias("_in_log"))
    exp = snapshot.select("user_id", *MEMBER_FIELDS).distinct() \
        .select("user_id", *[F.col(c).alias(f"e_{c}") for c in MEMBER_FIELDS], F.lit(True).alias("_in_export"))
    both = exp.join(log, "user_id", "full_outer")
    diff = F.filter(F.array(*[F.when(~F.col(f"e_{c}").eqNullSafe(F.col(f"l_{c}")), F.lit(c)) for c in MEMBER_FIELDS]),
                    lambda x: x.isNotNull())
    status = (F.when(F.col("_in_log").isNull(), "only_export").when(F.col("_in_export").isNull(), "only_log")
              .when(F.size(diff) > 0, "different"))
    out = both.select("user_id", status.alias("status"),
                      F.when(status == "different", diff).otherwise(F.array().cast("array<string>")).alias("columns"))
    return out.filter(F.col("status").isNotNull())


def map_changes(records: DataFrame, mapper: Callable[[DataFrame], Column], schema: T.StructType | str) -> DataFrame:
    """Apply a user's event-to-rows function to every event but tombstones and malformed values.

    ``mapper`` receives the decoded events and returns a column of
    ``array<struct>`` matching ``schema``; each struct becomes one output row.
    Written with built-in expressions, the mapper runs inside the JVM; Python
    logic can use ``map_changes_in_arrow``.
    """
    events = _events(distinct_capture(records)).filter(~F.col("decode_status").isin("tombstone", "malformed"))
    out_type = T._parse_datatype_string(schema) if isinstance(schema, str) else schema
    rows = mapper(events).cast(T.ArrayType(out_type))
    return events.select(F.inline(rows))


def map_changes_in_arrow(records: DataFrame, fn, schema: T.StructType | str) -> DataFrame:
    """Apply a Python function to batches of decoded events via Arrow.

    ``fn`` takes an iterator of ``pyarrow.RecordBatch`` (columns ``op``,
    ``db``, ``table_name``, ``before``, ``after`` as JSON text, positions) and
    yields batches of ``schema``.  Spark runs it per partition, in parallel.
    """
    events = _events(distinct_capture(records)).filter(~F.col("decode_status").isin("tombstone", "malformed"))
    flat = events.select("topic", "src_partition", "src_offset", "op", "db", "table_name",
                         dbz.image_json(F.col("before"), False).alias("before"),
                         dbz.image_json(F.col("after"), False).alias("after"))
    return flat.mapInArrow(fn, schema)


FIELD_CHANGE_SCHEMA = "table_name string, key string, column_name string, op string, old_value string, new_value string, src_partition int, src_offset bigint"


def field_changes(events: DataFrame) -> Column:
    """An example mapper: one row per field an event sets, changes or clears.

    Inserts list every field of the new image, deletes every field of the old
    one, and updates only the fields whose JSON value differs.
    """
    before = F.coalesce(F.col("before"), F.create_map().cast("map<string,variant>"))
    after = F.coalesce(F.col("after"), F.create_map().cast("map<string,variant>"))
    names = F.array_distinct(F.concat(F.map_keys(before), F.map_keys(after)))

    def text(img, k):
        return F.when(F.map_contains_key(img, k), F.to_json(img[k]))

    changed = F.filter(names, lambda k: ~text(before, k).eqNullSafe(text(after, k)))
    return F.transform(changed, lambda k: F.struct(
        F.col("table_name"), F.col("key_text").alias("key"), k.alias("column_name"), F.col("op"),
        text(before, k).alias("old_value"), text(after, k).alias("new_value"),
        F.col("src_partition"), F.col("src_offset")))


def merge_member_changes(spark, target: str, snapshot: DataFrame, records: DataFrame,
                         position: tuple[int, int] = EXPORT_POSITION) -> int:
    """Write the current member table to ``target`` by merging logged changes.

    The first run seeds the table from the export; each run merges every
    event at or after the export's position, by key, into the latest version
    and commits the next one.  Merging the same events again leaves the table
    unchanged.  Returns the committed version number.
    """
    from tidemark.operators.merge import merge_into_folder

    seed = snapshot.select("user_id", *MEMBER_FIELDS).distinct()
    events = _member_events(records).filter(F.col("op").isin("c", "u", "d") & _at_or_after(position))
    changes = events.select("user_id", "file_no", "pos", "src_offset", "op", *MEMBER_FIELDS)
    return merge_into_folder(spark, target, seed, changes, ["user_id"], ["file_no", "pos", "src_offset"],
                             MEMBER_FIELDS, F.col("op") == "d")


BINLOG_ORDER = ["file_no", "pos", "src_offset", "step"]


def _timed_log_rows(records: DataFrame, topic: str, schema: T.StructType, epoch_ms_fields: tuple[str, ...] = ()) -> DataFrame:
    """Typed changelog rows of one table with binlog order and event time."""
    events = _events(records, topic)
    rows = dbz.expand(events.filter(~_unfit_payment()) if topic == PAYMENTS_TOPIC else events).select(
        "topic", F.col("row_op").alias("op"), *dbz.fit(F.col("image"), schema, epoch_ms_fields),
        dbz.binlog_file_number(F.col("binlog_file")).alias("file_no"), F.col("binlog_pos").alias("pos"),
        "src_partition", "src_offset", "step", epoch_ms_to_timestamp(F.col("source_ts_ms")).alias("t"),
    )
    return dedupe_on(rows, ["topic", "src_partition", "src_offset", "step"])


def member_versions(records: DataFrame) -> DataFrame:
    """Version history (SCD type 2) of members from the Debezium log.

    Per user_id in binlog order, every ``+I`` or ``+U`` row opens a version
    valid from its event time (``source.ts_ms``) until the key's next change
    of any kind.  Ordinals and next times come from chunked scans, so a hot key
    is split across tasks.
    """
    rows = _timed_log_rows(records, MEMBERS_TOPIC, MEMBER_SCHEMA).filter(F.col("user_id").isNotNull())
    live = F.col("op").isin("+I", "+U")
    rows = scan(rows, ["user_id"], BINLOG_ORDER, [Count("version", live), Following("valid_to", F.col("t"))])
    return rows.filter(live).select(
        "user_id", *MEMBER_FIELDS, F.col("version").cast("int"), F.col("t").alias("valid_from"), "valid_to",
        F.col("valid_to").isNull().alias("is_current"))


def payment_status_durations(records: DataFrame) -> DataFrame:
    """Seconds each payment spent in each status, from closed intervals.

    Per payment id in binlog order, each ``+I`` or ``+U`` row starts an
    interval in its status that ends at the event time of the id's next row
    of any kind; the last, open interval is left out.
    """
    rows = _timed_log_rows(records, PAYMENTS_TOPIC, PAYMENT_SCHEMA, ("paid_at",)).filter(F.col("id").isNotNull())
    rows = scan(rows.select("id", "op", "status", "t", *BINLOG_ORDER, "src_partition"), ["id"], BINLOG_ORDER,
                [Following("t_end", F.col("t"))])
    closed = rows.filter(F.col("op").isin("+I", "+U") & F.col("t_end").isNotNull())
    secs = (F.unix_micros("t_end") - F.unix_micros("t")) / F.lit(1_000_000.0)
    return closed.groupBy("id", "status").agg(F.sum(secs).alias("seconds"), F.count(F.lit(1)).alias("intervals"))


def payments_with_member(records: DataFrame) -> DataFrame:
    """Every new or changed payment with its member's row as it stood at that moment in the binlog.

    Payments and member events are put in one sequence per member, in binlog order, in which each payment
    looks back for the last event.  The sequence is cut at binlog files (see ``operators.sequence``), so the changes of a
    member with a large share of the log are not gathered, and no pairs are formed.  Among events at one position, the record
    with the largest offset counts.  ``member_state`` is live, deleted, or unknown if no event stands before.
    """
    rows = dbz.expand(_events(records, PAYMENTS_TOPIC).filter(~_unfit_payment())).filter(F.col("row_op").isin("+I", "+U"))
    payments = rows.select(
        "topic", *dbz.fit(F.col("image"), PAYMENT_SCHEMA, ("paid_at",)), dbz.binlog_file_number(F.col("binlog_file")).alias("file_no"),
        F.col("binlog_pos").alias("pos"), "src_partition", "src_offset").transform(dedupe_on, RECORD_ID)
    events = _member_events(records).filter("user_id IS NOT NULL AND file_no IS NOT NULL AND pos IS NOT NULL")
    both = payments.withColumn("member", F.lit(None).cast("struct<op:string,username:string,mobile:string>")).select(
        "member_id", "file_no", "pos", F.lit(1).alias("is_payment"), "src_partition", "src_offset", "member", "id", "amount", "currency", "status",
    ).unionByName(events.select(
        F.col("user_id").alias("member_id"), "file_no", "pos", F.lit(0).alias("is_payment"), "src_partition", "src_offset",
        F.struct("op", "username", "mobile").alias("member")), allowMissingColumns=True)
    # Payments without a member are spread over all tasks: they have nothing to look back for.
    both = both.withColumn("_spread", F.when(F.col("member_id").isNull(), F.col("id")).otherwise(0))
    order = ["file_no", "pos", "is_payment", "src_offset", "src_partition"]
    found = previous_value(both, ["member_id", "_spread"], order, F.col("member"), "_member", F.col("is_payment") == 0, F.col("file_no"))
    found = found.filter("is_payment = 1")
    state = F.when(F.col("_member").isNull(), "unknown").when(F.col("_member.op") == "d", "deleted").otherwise("live")
    live = state == "live"
    return found.select(
        "id", "member_id", "amount", "currency", "status", state.alias("member_state"),
        *[F.when(live, F.col(f"_member.{c}")).alias(c) for c in ("username", "mobile")], "src_partition", "src_offset")
