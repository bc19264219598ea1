"""Removing passages that an earlier document holds too, byte by byte.

A suffix array over sampled places: every stretch of 50 bytes holds an anchor, the 16-byte gram of least hash in it.
Grams are the initial buckets, identified by their hash. Buckets are refined by sorting on the bucket identifiers
at other offsets, which have been computed already, instead of comparing texts. Places that stay in one bucket with
all 34 bytes on each side are settled; only at the edges of repeated passages are texts compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.shared import GOLDEN, mix, settled

#: Bytes of a repeated stretch, of a gram, and on each side of a gram within a stretch.
SPAN, GRAM = 50, 16
SIDE = SPAN - GRAM
#: Bytes around an anchor that the stretches with it cover.
CONTEXT = SIDE + SPAN
#: Bytes of text whose anchors a task gathers before it passes them on.
CHUNK = 16 << 20
#: Bytes of a long text that are handled at once.
BLOCK = 1 << 20
#: Lists of places of up to this many bytes in all are sent to every task.
BROADCAST_BYTES = 64 << 20

ENTRY = np.dtype([("left", "<u8"), ("right", "<u8"), ("document", "<u4"), ("place", "<u4")])


def _grams(data: np.ndarray) -> np.ndarray:
    """The bucket identifier of the gram at each place."""
    words = np.ndarray(len(data) - 7, "<u8", np.ascontiguousarray(data), strides=(1,))
    out = words[:-8] * GOLDEN
    out ^= out >> np.uint64(32)
    out += words[8:]
    out *= np.uint64(0xD6E8FEB86659FD93)
    out ^= out >> np.uint64(32)
    return out


def _sliding(values: np.ndarray, width: int, best: np.ufunc) -> np.ndarray:
    """The best of each `width` neighbours, from those of 2, 4, 8 and so on."""
    size = 1
    while 2 * size <= width:
        values, size = best(values[:-size], values[size:]), 2 * size
    return best(values[: len(values) - width + size], values[width - size :]) if size < width else values


def anchors(text: bytes) -> np.ndarray:
    """The anchors of a text: bucket identifiers with those at other offsets, and places."""
    out = [np.zeros(0, ENTRY)]
    data = np.frombuffer(b"\xff" * SIDE + text + b"\xff" * SPAN, np.uint8)  # no text holds this byte
    for begin in range(0, len(text) - SPAN + 1, BLOCK):
        end = min(begin + BLOCK, len(text) - SPAN + 1)  # stretches that start here
        grams = _grams(data[begin : end + SPAN + SIDE + SPAN])
        inner = (grams[SIDE : SIDE + end - begin + SIDE] >> np.uint64(32)).astype(np.uint32)
        least = _sliding(inner, SIDE + 1, np.minimum)
        padded = np.concatenate([np.zeros(SIDE, np.uint32), least, np.zeros(SIDE, np.uint32)])
        at = np.flatnonzero(_sliding(padded, SIDE + 1, np.maximum) == inner) + SIDE
        around = np.zeros(len(at), np.uint64)
        for offset in (-SIDE, -SIDE // 2 - 1, -2, GRAM, 2 * GRAM, SIDE):
            around = (around ^ grams[at + offset]) * GOLDEN
            around ^= around >> np.uint64(32)
        found = np.zeros(len(at), ENTRY)
        low = np.uint64(24)
        found["left"] = grams[at] >> low << low | grams[at - GRAM - 1] >> np.uint64(40)
        found["right"] = grams[at + GRAM + 1] >> np.uint64(40) << np.uint64(40) | around >> low
        found["place"] = at - SIDE + begin
        out.append(found)
    return np.concatenate(out)


def _firsts(*keys: np.ndarray) -> np.ndarray:
    """For sorted rows: the first row with the same keys."""
    new = np.ones(len(keys[0]), bool)
    new[1:] = np.logical_or.reduce([k[1:] != k[:-1] for k in keys])
    return np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))


def _shared(keys: np.ndarray, documents: np.ndarray) -> np.ndarray:
    """Which rows have a key that another document has too."""
    order = np.lexsort((documents, keys))
    first = _firsts(keys[order])
    last = len(keys) - 1 - _firsts(keys[order][::-1])[::-1]
    out = np.zeros(len(keys), bool)
    out[order] = documents[order][first] != documents[order][last]
    return out


def refine(left: np.ndarray, right: np.ndarray, documents: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which anchors an earlier document has with the same surroundings, and which need a comparison of texts."""
    order = np.lexsort((documents, right, left))
    repeated = np.zeros(len(left), bool)
    repeated[order] = documents[order] > documents[order][_firsts(left[order], right[order])] if len(left) else False
    rest = np.flatnonzero(~repeated)
    low, high = np.uint64(24), np.uint64(40)
    partly = _shared(left[rest], documents[rest]) | _shared(left[rest] >> low << low | right[rest] >> high, documents[rest])
    unclear = np.zeros(len(left), bool)
    unclear[rest[partly]] = True
    return repeated, unclear


def compare(contexts: np.ndarray, documents: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For anchors with the bytes around them: the first and last start of a stretch that an earlier document has.

    Stretches of one anchor in an earlier document may leave gaps, but all cover the anchor, so that the bytes
    covered are one run. Returns offsets into the context; the first is -1 if there is none.
    """
    first, last = np.full(len(contexts), -1), np.full(len(contexts), -1)
    for start in range(SIDE + 1):
        stretch = np.ascontiguousarray(contexts[:, start : start + SPAN])
        whole = (stretch[:, 0] != 0xFF) & (stretch[:, -1] != 0xFF)
        keys = np.zeros(len(contexts), np.uint64)
        for k in (*range(0, SPAN - 8, 8), SPAN - 8):
            keys = mix(keys * GOLDEN + np.ascontiguousarray(stretch[:, k : k + 8]).view("<u8")[:, 0])
        order = np.lexsort((documents, keys))
        hit = np.zeros(len(contexts), bool)
        hit[order] = documents[order] > documents[order][_firsts(keys[order])]
        hit &= whole
        first[hit & (first < 0)] = start
        last[hit] = start
    return first, last


def covered(spans: np.ndarray) -> np.ndarray:
    """The maximal runs covered by spans, given and returned as rows of start and end."""
    if not len(spans):
        return spans
    spans = spans[np.argsort(spans[:, 0], kind="stable")]
    ends = np.maximum.accumulate(spans[:, 1])
    new = np.concatenate([[True], spans[1:, 0] > ends[:-1]])
    return np.stack([spans[new, 0], ends[np.append(np.flatnonzero(new)[1:] - 1, len(spans) - 1)]], axis=1)


RESULT = T.StructType([T.StructField(x, T.LongType()) for x in ("n_bytes", "n_removed", "n_spans")] + [T.StructField("kept", T.BinaryType())])


def _matching(rows: DataFrame, places: DataFrame, how: str) -> DataFrame:
    """The rows with their list of places (row_key, places); the lists go to every task if they are small enough."""
    size = places.agg(F.sum(32 + F.octet_length("places"))).first()[0] or 0
    return rows.join(F.broadcast(places) if size <= BROADCAST_BYTES else places, "row_key", how)


def _packed(places: pd.Series) -> bytes:
    return np.asarray(places, "<i8").tobytes()


def without_repeats(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents with a column `unrepeated`: n_bytes, n_removed, n_spans and kept, the bytes that remain.

    Texts are taken as UTF-8. A byte is removed if it lies in a stretch of 50 bytes that also starts in a document of
    smaller id; what is removed elsewhere doesn't matter. Ids are integers; rows without one come after all others,
    and rows of equal id don't count against each other. Null texts are empty.

    Anchors are dealt by their gram. A task passes on only the earliest document of each surrounding that it meets,
    so a passage in many documents burdens no single task. Documents with anchors to compare, and those that lose
    bytes, are found by a join that moves texts only where the lists of places are too large to send out.
    """
    buckets = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = documents.select(F.xxhash64(id_column, text_column).alias("row_key"), F.coalesce(F.col(id_column).cast("long"), F.lit(2**63 - 1)).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[np.ndarray] = []
        keys: list[int] = []
        ids: list[int] = []
        size = 0

        def dealt() -> Iterator[pa.RecordBatch]:
            every, key, number = np.concatenate(found), np.array(keys, np.int64), np.array(ids, np.int64)
            order = np.lexsort((number[every["document"]], every["right"], every["left"]))
            every = every[order]
            document = number[every["document"]]
            here = document > document[_firsts(every["left"], every["right"])]  # repeated within this chunk
            known = every[here]
            for at in range(0, len(known), 1_000_000):
                part = known[at : at + 1_000_000]
                yield pa.RecordBatch.from_arrays([pa.array((part["place"] % buckets).astype(np.int32)), pa.array(key[part["document"]]), pa.array(part["place"].astype(np.int64)), pa.nulls(len(part), pa.binary())], ["bucket", "row_key", "place", "entries"])
            every = every[~here]
            bucket = (mix(every["left"] >> np.uint64(24)) % np.uint64(buckets)).astype(np.int32)
            order = np.argsort(bucket, kind="stable")
            every, edges = every[order], np.searchsorted(bucket[order], np.arange(buckets + 1))
            blobs, numbers = [], []
            for k in range(buckets):
                part = every[edges[k] : edges[k + 1]].copy()
                if len(part):
                    own, part["document"] = np.unique(part["document"], return_inverse=True)
                    blobs.append(np.int64(len(own)).tobytes() + key[own].tobytes() + number[own].tobytes() + part.tobytes())
                    numbers.append(k)
            none = np.zeros(len(blobs), np.int64)  # a null would make pandas turn the column's keys to floats
            yield pa.RecordBatch.from_arrays([pa.array(numbers, pa.int32()), pa.array(none), pa.array(none), pa.array(blobs, pa.binary())], ["bucket", "row_key", "place", "entries"])

        for batch in batches:
            for key, number, text in zip(*(c for c in batch.columns), strict=True):
                raw = text.as_py().encode("utf-8", "surrogatepass")
                if len(raw) >= SPAN:
                    own = anchors(raw)
                    own["document"] = len(keys)
                    found.append(own)
                    keys.append(key.as_py())
                    ids.append(number.as_py())
                    size += len(raw)
                if size >= CHUNK:
                    yield from dealt()
                    found, keys, ids, size = [], [], [], 0
        if found:
            yield from dealt()

    def sort_bucket(group: pd.DataFrame) -> pd.DataFrame:
        known = group[group["entries"].isna()]
        parts, keys, ids = [np.zeros(0, ENTRY)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        count = 0
        for blob in group["entries"].dropna():
            (n,) = np.frombuffer(blob, np.int64, 1)
            part = np.frombuffer(blob, ENTRY, offset=8 + 16 * n).copy()
            part["document"] += np.uint32(count)
            parts.append(part)
            keys.append(np.frombuffer(blob, np.int64, n, 8))
            ids.append(np.frombuffer(blob, np.int64, n, 8 + 8 * n))
            count += int(n)
        every, key, number = np.concatenate(parts), np.concatenate(keys), np.concatenate(ids)
        repeated, unclear = refine(every["left"], every["right"], number[every["document"]])
        some = repeated | unclear
        place = every["place"][some].astype(np.int64)
        found = pd.DataFrame({"row_key": key[every["document"][some]], "place": place, "unclear": unclear[some]})
        return pd.concat([found, pd.DataFrame({"row_key": known["row_key"], "place": known["place"], "unclear": False})])

    entries = rows.select("row_key", "id", "text").mapInArrow(gather, "bucket int, row_key long, place long, entries binary")
    sorted_out = settled(entries.groupBy("bucket").applyInPandas(sort_bucket, "row_key long, place long, unclear boolean"))

    pack = F.pandas_udf(lambda lists: lists.map(_packed), T.BinaryType())
    unclear = settled(sorted_out.where("unclear").groupBy("row_key").agg(F.collect_set("place").alias("places")).select("row_key", pack("places").alias("places")))

    @F.arrow_udf("array<struct<place:long,context:binary>>")
    def contexts(texts: pa.Array, places: pa.Array) -> pa.Array:
        out = []
        for text, own in zip(texts, places, strict=True):
            raw = b"\xff" * SIDE + text.as_py().encode("utf-8", "surrogatepass") + b"\xff" * SPAN
            out.append([{"place": p, "context": raw[p : p + CONTEXT]} for p in np.frombuffer(own.as_py(), "<i8").tolist()])
        return pa.array(out, pa.list_(pa.struct([("place", pa.int64()), ("context", pa.binary())])))

    def compare_bucket(group: pd.DataFrame) -> pd.DataFrame:
        around = np.frombuffer(b"".join(group["context"]), np.uint8).reshape(-1, CONTEXT)
        first, last = compare(around, group["id"].to_numpy())
        hit, place = first >= 0, group["place"].to_numpy() - SIDE
        return pd.DataFrame({"row_key": group["row_key"][hit], "start": (place + first)[hit], "end": (place + last + SPAN)[hit]})

    compared = _matching(rows, unclear, "inner").select("row_key", "id", F.explode(contexts("text", "places")).alias("at")).select("row_key", "id", "at.*")
    gram = F.substring("context", SIDE + 1, GRAM)
    edges = compared.groupBy(F.pmod(F.xxhash64(gram), F.lit(buckets)).alias("bucket")).applyInPandas(compare_bucket, "row_key long, start long, end long")

    # A settled anchor's bytes are those of all stretches with it, which end where the text does.
    inner = sorted_out.where("not unclear").select("row_key", F.greatest(F.col("place") - SIDE, F.lit(0)).alias("start"), (F.col("place") + SPAN).alias("end"))

    @F.pandas_udf(T.BinaryType())
    def joined(lists: pd.Series) -> pd.Series:
        return lists.map(lambda x: covered(np.array([(s["start"], s["end"]) for s in x], np.int64)).astype("<i8").tobytes())

    spans = inner.unionByName(edges).groupBy("row_key").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    spans = settled(spans.select("row_key", joined("spans").alias("places")))

    @F.arrow_udf(RESULT)
    def remove(texts: pa.Array, places: pa.Array) -> pa.Array:
        out = []
        for text, own in zip(texts, places, strict=True):
            raw = (text.as_py() or "").encode("utf-8", "surrogatepass")
            runs = np.minimum(np.frombuffer(own.as_py() or b"", "<i8").reshape(-1, 2), len(raw)).tolist()
            starts, ends = [0, *(e for _, e in runs)], [*(s for s, _ in runs), len(raw)]
            kept = b"".join(raw[a:b] for a, b in zip(starts, ends, strict=True))
            out.append({"n_bytes": len(raw), "n_removed": len(raw) - len(kept), "n_spans": len(runs), "kept": kept})
        return pa.array(out, pa.struct([*((x, pa.int64()) for x in ("n_bytes", "n_removed", "n_spans")), ("kept", pa.binary())]))

    keyed = documents.withColumn("row_key", F.xxhash64(id_column, text_column))
    return _matching(keyed, spans, "left").withColumn("unrepeated", remove(text_column, "places")).drop("row_key", "places")
