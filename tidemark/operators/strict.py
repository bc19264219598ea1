"""Decoding that stops at the first bad record, for jobs that may not skip any."""

from __future__ import annotations

import contextlib
import contextvars
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_STRICT = contextvars.ContextVar("tidemark_strict_decoding", default=False)


@contextlib.contextmanager
def strict_decoding():
    """Within this block, every job that decodes a Canal, Debezium or history topic is built to fail at a bad record.

    The setting is part of the job from then on, also if it runs after the block.
    """
    token = _STRICT.set(True)
    try:
        yield
    finally:
        _STRICT.reset(token)


def stop_if_strict(decoded: DataFrame, reasons: Sequence[str]) -> DataFrame:
    """The decoded records; with strict decoding, the job fails at one whose status is among ``reasons``."""
    return fail_on_bad_records(decoded, reasons) if _STRICT.get() else decoded


def fail_on_bad_records(decoded: DataFrame, reasons: Sequence[str]) -> DataFrame:
    """Fail the job at a record that cannot be decoded, naming its topic, partition, offset and the reason."""
    place = [F.coalesce(F.col(c).cast("string"), F.lit("?")) for c in ("topic", "src_partition", "src_offset")]
    message = F.concat(F.lit("undecodable record in topic "), place[0], F.lit(" partition "), place[1], F.lit(" offset "), place[2],
                       F.lit(": "), F.col("decode_status"))
    good = F.when(F.col("decode_status").isin(*reasons), F.raise_error(message)).isNull()
    # A condition with a row number is not moved behind the filters that later steps add, which would skip bad records.
    return decoded.filter(good & (F.monotonically_increasing_id() >= 0))
