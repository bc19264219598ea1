"""Round trips between record formats, used as end-to-end consistency checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators import history, records as rec
from tidemark.plans import canal_views as cv

USER_TUPLE = ["user_id", "user_name", "mobile", "password", "create_time"]


def materialize_user_upserts(upserts: DataFrame) -> DataFrame:
    """The user table an upsert topic stands for (last value per key)."""
    return rec.materialize_upserts(
        upserts, "user_id bigint",
        "user_id bigint, user_name string, mobile string, password string, create_time string",
        ["src_partition", "src_offset", "row_index", "step"],
    ).select(*USER_TUPLE)


def inserts_roundtrip(records: DataFrame) -> DataFrame:
    """Insert tuples whose count differs between the Canal topic and its history copy.

    History records are built from the Canal records, parsed back as a
    history reader would, and compared as multisets with the inserts listed
    straight from the Canal topic.  A correct round trip gives no rows.
    """
    hist = cv.to_history(records).select("value", "src_partition", "src_offset", "row_index", "step")
    back = history.decode_records(hist)
    back = back.filter((F.col("decode_status") == "ok") & (F.col("op") == "+I"))
    roundtrip = back.groupBy(*USER_TUPLE).agg(F.count(F.lit(1)).alias("roundtrip"))
    direct = cv.inserts(records).select(F.col("user_id"), F.col("username").alias("user_name"),
                                        "mobile", "password", "create_time")
    direct = direct.groupBy(*USER_TUPLE).agg(F.count(F.lit(1)).alias("direct"))
    d, r = direct.alias("d"), roundtrip.alias("r")
    cond = [F.col(f"d.{c}").eqNullSafe(F.col(f"r.{c}")) for c in USER_TUPLE]
    joined = d.join(r, cond, "full_outer")
    out = joined.select(
        *[F.coalesce(F.col(f"d.{c}"), F.col(f"r.{c}")).alias(c) for c in USER_TUPLE],
        F.coalesce(F.col("direct"), F.lit(0)).alias("direct"),
        F.coalesce(F.col("roundtrip"), F.lit(0)).alias("roundtrip"),
    )
    return out.filter(F.col("direct") != F.col("roundtrip"))
