"""Web archives: WARC records, each in a Zstandard frame of its own, with a dictionary in front."""

from __future__ import annotations

import struct
from base64 import b32encode
from collections.abc import Iterator
from hashlib import sha1

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: A frame that decoders skip has one of 16 magic numbers; the last but two marks the dictionary's.
SKIPPED = range(0x184D2A50, 0x184D2A60)
DICTIONARY = 0x184D2A5D
FRAME = zstandard.FRAME_HEADER
#: An empty skipped frame. It consists of ASCII characters, so that Spark's text writer can put it after each row.
EMPTY_FRAME = struct.pack("<II", SKIPPED[0], 0)
#: Payloads, and bytes of each, that the dictionary is trained on.
SAMPLES, SAMPLE_BYTES = 1000, 8192
END = b"\r\n\r\n"
RECORD = "archive string, record_type string, record_id string, uri string, payload_bytes long, payload_digest string, refers_to string, payload binary, problem string"


def _dictionary(payloads: DataFrame, size: int) -> bytes:
    """A dictionary for the payloads (column payload), from a bounded sample; empty if there are too few."""
    rows = payloads.where(F.length("payload") > 0).select(F.substring("payload", 1, SAMPLE_BYTES)).limit(SAMPLES).collect()
    try:
        return zstandard.train_dictionary(size, [bytes(r[0]) for r in rows]).as_bytes()
    except zstandard.ZstdError:
        return b""


def _record(headers: dict[str, str | None], block: bytes) -> bytes:
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    return "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"]).encode() + END + block + END


def write_archives(pages: DataFrame, path: str, record_id: Column, uri: Column, payload: Column, least: int = 0, dictionary_bytes: int = 65536) -> None:
    """Writes every page as a WARC record to files in the new folder `path`.

    `record_id` is an integer that becomes `<urn:x-page:N>`. Of pages with equal payloads of at least `least` bytes, the one with the
    largest id holds the payload as a response; the others are revisit records that refer to it. A null payload is
    empty, a null id the smallest, and a null uri is left out. Pages that share an id with the response are responses too. Each task writes
    one file, which any WARC reader for Zstandard can read; its name ends in .txt, as Spark's text writer names it.
    """
    body = F.coalesce(payload.cast("binary"), F.lit(b""))
    rows = pages.select(record_id.cast("long").alias("id"), F.regexp_replace(uri, r"[\x00-\x20]", "%20").alias("uri"), body.alias("payload"))
    shared = _dictionary(rows, dictionary_bytes)
    rows = rows.select("id", "uri", "payload", F.length("payload").cast("long").alias("size"), F.sha1("payload").alias("digest"))
    newest = rows.where(F.col("size") >= least).groupBy("digest").agg(F.max("id").alias("newest"))
    refers = F.when(~F.col("id").eqNullSafe(F.col("newest")), F.col("newest"))
    # A page that many share makes a large group here; adaptive execution splits it.
    rows = rows.join(newest, "digest", "left").select("id", "uri", "size", "digest", refers.alias("refers"), F.when(refers.isNull(), F.col("payload")).alias("payload"), F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("date"))

    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(shared) if shared else None, write_checksum=True)
        front = [struct.pack("<II", DICTIONARY, len(shared)) + shared] if shared else []
        for batch in batches:
            for at in range(0, batch.num_rows, 200):  # bounds the memory for frames
                out, front = front, []
                out += [compressor.compress(_page_record(**row)) for row in batch.slice(at, 200).to_pylist()]
                yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], ["value"])

    rows.mapInArrow(frames, "value binary").select(F.col("value").cast("string")).write.option("lineSep", EMPTY_FRAME.decode()).text(path)


def _page_record(id: int | None, uri: str | None, size: int, digest: str, refers: int | None, payload: bytes | None, date: str) -> bytes:
    """The record of one page. A revisit holds the HTTP headers only, which tell the payload's length."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}".encode() + END
    headers = {
        "WARC-Type": "response" if refers is None else "revisit",
        "WARC-Record-ID": f"<urn:x-page:{'' if id is None else id}>",
        "WARC-Date": date,
        "WARC-Target-URI": uri,
        "WARC-Payload-Digest": "sha1:" + b32encode(bytes.fromhex(digest)).decode(),
        "WARC-Refers-To": None if refers is None else f"<urn:x-page:{refers}>",
        "WARC-Profile": None if refers is None else "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "Content-Type": "application/http; msgtype=response",
    }
    return _record(headers, http + (payload or b""))


def frames_of(data: memoryview) -> Iterator[bytes]:
    """The content of each frame of an archive, decoded one by one with the dictionary that its first frame may hold."""
    at, shared = 0, None
    while at < len(data):
        magic = int.from_bytes(data[at : at + 4], "little")
        if magic in SKIPPED:
            size = int.from_bytes(data[at + 4 : at + 8], "little")
            if at + 8 + size > len(data):
                raise ValueError("the archive ends within a skipped frame")
            if magic == DICTIONARY and at == 0:
                content = bytes(data[8 : 8 + size])
                if content[:4] == FRAME:  # the dictionary may be compressed itself
                    content = zstandard.ZstdDecompressor().decompressobj().decompress(content)
                shared = zstandard.ZstdCompressionDict(content)
            at += 8 + size
            continue
        frame, parts = zstandard.ZstdDecompressor(dict_data=shared).decompressobj(), []
        while not frame.eof:
            if at >= len(data):
                raise ValueError("the archive ends within a frame")
            piece = data[at : at + 16384]
            parts.append(frame.decompress(piece))
            at += len(piece)
        at -= len(frame.unused_data)
        yield b"".join(parts)


def _fields(head: bytes) -> tuple[str, dict[str, str]]:
    first, *lines = head.decode("utf-8", "replace").split("\r\n")
    pairs = (line.partition(":") for line in lines)
    return first, {name.strip().lower(): value.strip() for name, _, value in pairs}


def parse_record(content: bytes) -> dict[str, object]:
    """The columns of one record; `problem` names the first header or length that is wrong, or is null."""
    head, _, rest = content.partition(END)
    version, fields = _fields(head)
    row: dict[str, object] = {name: fields.get(header) for name, header in (("record_type", "warc-type"), ("record_id", "warc-record-id"), ("uri", "warc-target-uri"), ("refers_to", "warc-refers-to"))}
    digest = fields.get("warc-payload-digest", "")
    row["payload_digest"] = digest.removeprefix("sha1:") or None
    missing = [x for x in ("warc-type", "warc-record-id", "warc-date", "content-length") if x not in fields]
    if not version.startswith("WARC/1."):
        return row | {"problem": "no WARC version"}
    if missing:
        return row | {"problem": f"no header {missing[0]}"}
    if not rest.endswith(END) or fields["content-length"] != str(len(rest) - len(END)):
        return row | {"problem": "wrong content-length"}
    payload = rest[: -len(END)]
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = payload.partition(END)
        length = _fields(http)[1].get("content-length", "")
        if row["record_type"] == "revisit":
            return row | {"payload_bytes": int(length) if length.isdecimal() else None}
        if length and length != str(len(payload)):
            return row | {"problem": "wrong length of the payload"}
    row |= {"payload": payload, "payload_bytes": len(payload)}
    if digest.startswith("sha1:") and digest[5:] != b32encode(sha1(payload).digest()).decode():
        return row | {"problem": "wrong digest of the payload"}
    return row


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """The records of all archives under `path`, with the columns of `RECORD`.

    A revisit has the length and digest of the payload it refers to, but not the payload; `payloads=False` leaves out all
    of them. A wrong record is returned with its problem. An archive that breaks off or can't be decoded further gives one more
    row that says so. Spark holds a whole archive in memory, so it can have 2 GB at most.
    """
    names = [x.split()[0] for x in RECORD.split(", ")]
    kinds = pa.schema([(x, pa.int64() if x == "payload_bytes" else pa.binary() if x == "payload" else pa.string()) for x in names])

    def rows(archive: str, data: memoryview) -> Iterator[dict[str, object]]:
        try:
            for content in frames_of(data):
                row = parse_record(content) | {"archive": archive}
                yield row if payloads else row | {"payload": None}
        except (ValueError, zstandard.ZstdError) as error:
            yield {"archive": archive, "problem": f"unreadable from here on: {error}"}

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive, content in zip(batch.column(0), batch.column(1), strict=True):
                part: list[dict[str, object]] = []
                for row in rows(archive.as_py(), memoryview(content.as_buffer())):
                    part.append(row)
                    if len(part) == 200:
                        yield pa.RecordBatch.from_pylist(part, kinds)
                        part = []
                if part:
                    yield pa.RecordBatch.from_pylist(part, kinds)

    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(records, RECORD)
