"""Passages of benchmark items in training documents, found by joining winnowed fingerprints."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import from_arrow_type

from tidemark.llm.shared import GOLDEN, mix, settled, texts_of, unused

#: Words that a passage must share to count, and in a hashed gram. The least hash of the grams in a passage is its
#: fingerprint, so that equal passages have equal fingerprints, and neighbouring ones mostly the same.
WINDOW, GRAM = 10, 5
#: Bits that tell tasks which fingerprints no benchmark item has: 8 MB, however large the benchmark is.
FILTER_BITS = 1 << 26
#: Positions in each of the bitmaps that Spark's bitmap functions build.
BITMAP = 32768

#: Words are runs of digits, letters and all characters beyond ASCII; capitals A to Z count as small letters.
WORD_BYTES = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256)
)

PASSAGES_ARROW = pa.list_(pa.struct([("fingerprint", pa.int64()), ("digest", pa.binary()), ("size", pa.int32()), ("starts", pa.list_(pa.int32()))]))
PASSAGES = from_arrow_type(PASSAGES_ARROW)


def words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(WORD_BYTES).split()


def fingerprints(codes: np.ndarray, size: int) -> np.ndarray:
    """The fingerprint of each run of `size` words, given the words' hashes: the least hash of its grams."""
    gram = min(GRAM, size)
    hashes = np.zeros(max(0, len(codes) - gram + 1), np.uint64)
    for k in range(gram):
        hashes = (hashes + codes[k : k + len(hashes)]) * GOLDEN
        hashes ^= hashes >> np.uint64(31)
    hashes = mix(hashes)
    n = max(0, len(codes) - size + 1)
    least = hashes[:n].copy()
    for k in range(1, size - gram + 1):
        np.minimum(least, hashes[k : k + n], out=least)
    return least


def _passages(found: list[bytes], sizes: list[int], bits: np.ndarray | None) -> Iterator[dict]:
    """The different runs of `sizes` words whose fingerprints the filter lets through, with their places."""
    codes = np.fromiter(map(xxhash.xxh64_intdigest, found), np.uint64, len(found))
    for size in sizes:
        prints = fingerprints(codes, size)
        at = np.arange(len(prints))
        if bits is not None:
            slots = prints % np.uint64(FILTER_BITS)
            at = np.flatnonzero(bits[slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype(np.uint8) & 1)
        places: dict[bytes, list[int]] = {}
        for i in at.tolist():
            places.setdefault(xxhash.xxh3_128_digest(b" ".join(found[i : i + size])), []).append(i)
        for digest, starts in places.items():
            yield {"fingerprint": int(prints[starts[0]].astype(np.int64)), "digest": digest, "size": size, "starts": starts}


@F.arrow_udf(PASSAGES)
def item_passages(texts: pa.Array) -> pa.Array:
    """Every run of ten words of an item, or the whole of a shorter one."""
    found = map(words, texts_of(texts))
    return pa.array([list(_passages(x, [min(WINDOW, len(x))] if x else [], None)) for x in found], PASSAGES_ARROW)


def _document_passages(sizes: list[int], bitmaps: dict[int, bytes]) -> Column:
    bits = np.zeros(FILTER_BITS // 8, np.uint8)
    for k, part in bitmaps.items():
        bits[k * BITMAP // 8 : (k + 1) * BITMAP // 8] = np.frombuffer(part, np.uint8)

    @F.arrow_udf(PASSAGES)
    def passages(texts: pa.Array) -> pa.Array:
        return pa.array([list(_passages(words(text), sizes, bits)) for text in texts_of(texts)], PASSAGES_ARROW)

    return passages("text")


@F.arrow_udf(T.LongType())
def word_count(texts: pa.Array) -> pa.Array:
    return pa.array([len(words(text)) for text in texts_of(texts)], pa.int64())


@F.arrow_udf(T.ArrayType(T.LongType()))
def covered(runs: pa.Array) -> pa.Array:
    """The words that runs cover, as starts and ends in turn; each run has a size and several starts."""
    out = []
    for row in runs:
        spans: list[int] = []
        for start, end in sorted((start, start + run["size"]) for run in row.as_py() for start in run["starts"]):
            if spans and start <= spans[-1]:
                spans[-1] = max(spans[-1], end)
            else:
                spans += [start, end]
        out.append(spans)
    return pa.array(out, pa.list_(pa.int64()))


def _known_passages(benchmark: DataFrame) -> DataFrame:
    """The different passages of all items, each with the ids of its items."""
    item = F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item")
    rows = benchmark.select(item, F.explode(item_passages("text")).alias("p")).select("item", "p.fingerprint", "p.digest", "p.size")
    return settled(rows.groupBy("fingerprint", "digest", "size").agg(F.array_sort(F.collect_set("item")).alias("items")))


def _found_passages(documents: DataFrame, known: DataFrame) -> DataFrame:
    """Spans and items of each different text that shares a passage, by the text's MD5 digest."""
    slot = F.pmod(F.col("fingerprint"), F.lit(FILTER_BITS)) + 1  # Spark's bitmaps count from 1
    filled = known.groupBy(F.bitmap_bucket_number(slot).alias("k")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
    bitmaps = {r.k - 1: bytes(r.bits) for r in filled.collect()}
    sizes = sorted(r.size for r in known.select("size").distinct().collect())
    shared = documents.select(F.md5("text").alias("digest_of_text"), F.explode(_document_passages(sizes, bitmaps)).alias("p"))
    # Copies of a text count once, so that a text with many copies is no larger than any other.
    shared = shared.select("digest_of_text", "p.*").dropDuplicates(["digest_of_text", "digest"])
    hits = shared.join(known.drop("size"), ["fingerprint", "digest"])
    found = hits.groupBy("digest_of_text").agg(F.collect_list(F.struct("size", "starts")).alias("runs"), F.collect_set("items").alias("items"))
    return found.select("digest_of_text", covered("runs").alias("spans"), F.array_sort(F.array_distinct(F.flatten("items"))).alias("items"))


def benchmark_passages(documents: DataFrame, benchmark: DataFrame, into: str = "passages") -> DataFrame:
    """The documents with a column `into`: n_words, spans (hit words, as starts and ends in turn) and items.

    `documents` needs a column text, `benchmark` item_id and text. A word is hit if it lies in a run of ten words
    that an item holds too; an item of one to nine words is looked for whole. Null texts have no words; null item
    ids are written as an empty string. Repeated rows and items change nothing; a column named like `into` is replaced.

    Documents and benchmark are fingerprinted in tasks and joined on fingerprint and passage. A filter of fixed size
    keeps nearly all passages that no item has out of that join.
    """
    found = _found_passages(documents, _known_passages(benchmark))
    key = unused(documents, "digest_of_text")
    found = found.select(F.col("digest_of_text").alias(key), F.struct("spans", "items").alias(unused(documents, "found")))
    hit = F.col(found.columns[1])
    out = documents.withColumn(key, F.md5("text")).join(found, key, "left")
    passages = F.struct(
        word_count("text").alias("n_words"), F.coalesce(hit["spans"], F.array().cast("array<long>")).alias("spans"),
        F.coalesce(hit["items"], F.array().cast("array<string>")).alias("items"))
    return out.withColumn(into, passages).drop(*found.columns)


def without_benchmark_passages(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents in which no benchmark passage is found; columns as given."""
    into = unused(documents, "passages")
    return benchmark_passages(documents, benchmark, into).where(F.size(f"{into}.spans") == 0).select(documents.columns)
