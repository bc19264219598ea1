"""Undoing changes of a database, and erasing deleted users from its archived topic."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.columns import epoch_ms, long_from_text
from tidemark.operators import canal
from tidemark.plans import canal_views as cv
from tidemark.sources.topics import TOPIC_COLUMNS, distinct_capture

#: Columns of the user table that name a person.
PERSONAL_FIELDS = ("username", "mobile", "password")


def undo_order() -> list[Column]:
    """The order in which undo changes are applied: newest change first, and the removal before the old row."""
    return [F.col("src_partition").desc(), F.col("src_offset").desc(), F.col("row_index").desc(), F.col("step")]


def undo_changes(records: DataFrame, start: dt.datetime, end: dt.datetime, database: str = "shop") -> DataFrame:
    """The changes that undo everything done to ``database`` from ``start`` up to, not including, ``end``.

    An insert is undone by a delete of the same row, a delete by an insert, and an update by the update back.  A
    change's time is its event time, or the capture time if that is missing.  See ``undo_order``.
    """
    messages = canal.good_messages(canal.decode_messages(distinct_capture(records)), database)
    time = F.coalesce("es", "ts")
    rows = canal.expand(messages.filter((time >= epoch_ms(start)) & (time < epoch_ms(end))))
    back = F.create_map(*[F.lit(x) for pair in (("+I", "-D"), ("-D", "+I"), ("+U", "-U"), ("-U", "+U")) for x in pair])
    op = back[F.col("op")]
    return rows.select("database", "table_name", op.alias("op"), "image", "pk", "src_partition", "src_offset", "row_index",
                       F.when(op == "+U", 1).otherwise(0).alias("step"))


def erased_users(records: DataFrame) -> DataFrame:
    """The ids (column user_id) of deleted users, former ids of users that were renamed before their deletion included."""
    last = cv.user_states(records).select("user_id", "op")
    deleted = last.filter("op = '-D'").select("user_id")
    renamed = cv.key_rename_chains(records).join(last.filter("op = '-U'"), "user_id", "left_semi")
    former = renamed.join(deleted.withColumnRenamed("user_id", "final_user_id"), "final_user_id", "left_semi").select("user_id")
    return deleted.unionByName(former).distinct()


def _without_personal_data(raw: Column, rows: Column) -> Column:
    """The message with the personal fields of the given elements of ``data`` and ``old`` set to null."""
    fields = F.from_json(raw, "map<string,variant>")
    nothing = F.parse_json(F.lit("null"))

    def cleared(name: str) -> Column:
        images = F.from_json(raw, f"{name} array<map<string,variant>>")[name]
        return F.transform(images, lambda image, i: F.when(
            F.array_contains(rows, i), F.transform_values(image, lambda k, v: F.when(k.isin(*PERSONAL_FIELDS), nothing).otherwise(v))
        ).otherwise(image))

    def value(name: Column, old: Column) -> Column:
        changed = F.when(name == "data", F.to_json(cleared("data"))).when(name == "old", F.to_json(cleared("old")))
        return F.coalesce(F.parse_json(changed), old)

    return F.to_json(F.transform_values(fields, value))


def erase_deleted_users(records: DataFrame) -> DataFrame:
    """The topic's records without the personal data of deleted users; ``erased_rows`` counts the cleared elements.

    User name, mobile and password become null wherever a deleted user's row stands; all else of a message stays as
    it is, and messages without such rows keep their bytes.  Every record comes once, undecodable ones not at all.  All jobs
    can read the result as they read the topic, and erasing it again changes nothing.
    """
    once = records.select(*TOPIC_COLUMNS).distinct()
    place = ["topic", "partition", "offset"]
    messages = canal.decode_messages(once)
    good = canal.good_messages(messages, *cv.USERS)
    ids = good.select("topic", F.col("src_partition").alias("partition"), F.col("src_offset").alias("offset"),
                      F.posexplode(F.transform("data", lambda image: long_from_text(image["user_id"]))).alias("row_index", "user_id"))
    hits = ids.join(erased_users(records), "user_id", "left_semi").groupBy(*place).agg(F.collect_set("row_index").alias("_rows"))
    bad = messages.filter(F.col("decode_status").isin(*canal.REASONS)).select(
        "topic", F.col("src_partition").alias("partition"), F.col("src_offset").alias("offset"))
    kept = once.join(bad, place, "left_anti").join(hits, place, "left")
    text = F.col("value").cast("string")
    value = F.when(F.col("_rows").isNull(), F.col("value")).otherwise(_without_personal_data(text, F.col("_rows")).cast("binary"))
    return kept.withColumns({"value": value, "erased_rows": F.when(F.col("_rows").isNull(), 0).otherwise(F.size("_rows"))}).select(*TOPIC_COLUMNS, "erased_rows")
