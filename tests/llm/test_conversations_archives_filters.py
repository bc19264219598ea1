"""Prefix trees, web archives and filter audits against plain versions, on small rows made up for the tests."""

import base64
import hashlib
import os
import random
from itertools import permutations

import numpy as np
import pytest
import zstandard
from pyspark.sql import functions as F

from tidemark.llm import filter_audit, prefix_tree, queries, web_archives


def _plain_tree(conversations):
    """The tree by its definition: conversations is a dict of lists of (role, text)."""
    members = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    rows = []
    for node, convs in members.items():
        below = [x for x in members if x[: len(node)] == node]
        leaves = [x for x in below if not any(y[:-1] == x and y for y in members)]
        saved = sum((len(members[x]) - 1) * len(x[-1][1].encode()) for x in below if x)
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node))
        children = sum(len(x) == len(node) + 1 for x in below)
        parent = min(members[node[:-1]]) if node else None
        rows.append((min(convs), len(node), parent, len(convs), children, len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


@pytest.mark.parametrize("shard", [1, 30, 200_000])
def test_prefix_tree_equals_its_definition(spark, monkeypatch, shard):
    monkeypatch.setattr(prefix_tree, "SHARD", shard)
    rng = random.Random(shard)
    conversations = {c: [(rng.choice("ab"), rng.choice(["", "é", "long text"])) for _ in range(rng.randrange(6))] for c in range(-3, 60)}
    conversations[100] = conversations[7] = [("a", "é")] * 40
    rows = [(c, k, *turn, True) for c, turns in conversations.items() for k, turn in enumerate(turns)]
    rows += [(c, None, None, None, False) for c in conversations]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, said boolean")
    tree = prefix_tree.prefix_tree(turns, *map(F.col, ("conv_id", "turn", "role", "text")), is_turn=F.col("said"))
    assert sorted(map(tuple, tree.collect()), key=str) == _plain_tree(conversations)


def test_prefix_tree_of_odd_rows(spark):
    columns = [F.col(c) for c in ("conv_id", "turn", "role", "text")]
    schema = "conv_id long, turn long, role string, text string, node string, shard long"
    assert prefix_tree.prefix_tree(spark.createDataFrame([], schema), *columns).count() == 0
    rows = [(1, None, None, "x", "", 0), (1, 5, "b", None, "", 0), (2, 0, "", "x", "", 0), (2, 1, "b", "", "", 0), (None, 1, "a", "a", "", 0)]
    tree = prefix_tree.prefix_tree(spark.createDataFrame(rows, schema), *columns)
    assert sorted((r.depth, r.n_convs) for r in tree.collect()) == [(0, 2), (1, 2), (2, 2)]


def test_slots_are_minimal_and_verified():
    keys = np.random.default_rng(1).integers(0, 2**63, (5000, 2)).astype(np.uint64)
    slots = prefix_tree.Slots(keys)
    assert sorted(slots.of(keys)) == list(range(5000))
    with pytest.raises(KeyError):
        slots.of(keys[:1] + np.uint64(1))


PAGES = [(1, "http://a/1", "same"), (2, "http://a/2 x\r\ny", "same"), (3, None, "same"), (4, "é", ""), (5, "u", None), (6, "u", "<p>" + "é" * 50_000), (None, "u", "alone"), (8, "u", "\r\n\r\nx\r\n\r\n")]


def _archive(spark, path, rows=PAGES, **options):
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    web_archives.write_archives(pages, path, F.col("page_id"), F.col("url"), F.col("html"), **options)
    return web_archives.read_archives(spark, path)


def test_archives_round_trip(spark, scratch):
    many = [(k, "http://a", f"<html><p>page {k}</p> with the same words on every page {k % 7}</html>" * 9) for k in range(100, 700)]
    rows = {r.record_id: r for r in _archive(spark, f"{scratch}/warc", PAGES + many).collect()}
    assert len(rows) == len(PAGES) + len(many) and not any(r.problem for r in rows.values())
    newest = {}
    for page, _, html in PAGES + many:
        newest[html or ""] = max(newest.get(html or "", -1), -1 if page is None else page)
    for page, _, html in PAGES + many:
        row, data = rows[f"<urn:x-page:{'' if page is None else page}>"], (html or "").encode()
        assert (row.payload_bytes, row.payload_digest) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
        if page in (None, newest[html or ""]):
            assert (row.record_type, row.refers_to, bytes(row.payload)) == ("response", None, data)
        else:
            assert (row.record_type, row.refers_to, row.payload) == ("revisit", f"<urn:x-page:{newest[html or '']}>", None)


def test_small_payloads_are_not_shared(spark, scratch):
    assert {r.record_type for r in _archive(spark, f"{scratch}/warc", least=5).where("payload_bytes < 5").collect()} == {"response"}


def test_empty_table_gives_an_empty_archive(spark, scratch):
    assert _archive(spark, f"{scratch}/warc", []).count() == 0


def test_wrong_records_are_reported(spark, scratch):
    head = "WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:x:1>\r\nWARC-Date: 2026-01-01T00:00:00Z\r\n"
    good = f"{head}Content-Length: 2\r\n\r\nok\r\n\r\n"
    texts = [good, good.replace("2\r\n\r\nok", "3\r\n\r\nok"), good.replace("WARC-Date", "Date"), good.replace("WARC/1.0", "HTTP/1.0"), head + "WARC-Payload-Digest: sha1:AAAA\r\nContent-Length: 2\r\n\r\nok\r\n\r\n"]
    shared = zstandard.ZstdCompressionDict(good.encode() * 9)
    front = zstandard.ZstdCompressor().compress(shared.as_bytes())  # a dictionary may be compressed
    frames = [zstandard.ZstdCompressor(dict_data=shared).compress(t.encode()) for t in texts]
    os.mkdir(f"{scratch}/warc")
    with open(f"{scratch}/warc/a.warc.zst", "wb") as file:
        file.write(web_archives.DICTIONARY.to_bytes(4, "little") + len(front).to_bytes(4, "little") + front + b"".join(frames) + frames[0][:-3])
    rows = web_archives.read_archives(spark, f"{scratch}/warc").collect()
    assert [r.problem for r in rows] == [None, "wrong content-length", "no header warc-date", "no WARC version", "wrong digest of the payload", "unreadable from here on: the archive ends within a frame"]
    assert bytes(rows[0].payload) == b"ok"


def _plain_audit(documents, labels):
    """Applies the filters one after the other, for every order."""
    def fails(row):
        doc, text, _ = row
        words = [w for w in "".join(" " if c in "\t\n\v\f\r" else c for c in text or "").split(" ") if w]
        return {
            "A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words), "C": 100 * sum("A" <= c <= "Z" for c in text or "") > 10 * len(text or ""),
            "D": any(c in "#$%&*|" for c in text or ""), "E": any((t or "") == (text or "") and d < doc for d, t, _ in documents),
        }

    failed = {row[0]: fails(row) for row in documents}
    rows, total = [], {}
    for part in {lang or "" for *_, lang in documents}:
        for order in map("".join, permutations("ABCDE")):
            left, gone = [d for d, _, lang in documents if (lang or "") == part], []
            for step, name in enumerate(order, 1):
                out = [d for d in left if failed[d][name]]
                left = [d for d in left if not failed[d][name]]
                alone = sum(failed[d][name] and sum(failed[d].values()) == 1 for d in left + out + gone)
                good, toxic = (sum(labels.get(d, (0, 0))[k] == 1 for d in out) for k in (0, 1))
                rows.append((part, order, step, len(left), len(out), sum(failed[d][name] for d in gone), alone, good, toxic))
                total[part, name] = total.get((part, name), 0) + len(out)
                gone += out
    return sorted((*r, total[r[0], r[1][r[2] - 1]]) for r in rows)


def test_filter_audit_equals_filtering_in_every_order(spark, scratch):
    rng = random.Random(3)
    texts = [None, "", "x\x85y\x1cz ", "word", "LOUD", "a & b"] + [" ".join(f"{rng.choice('aAb')}{rng.randrange(k)}" for _ in range(k)) + rng.choice(["", "$"]) for k in (99, 100, 101, 300)]
    documents = [(d, rng.choice(texts), rng.choice(["en", "de", None])) for d in range(150)]
    labels = {d: (rng.choice([0, 1, None]), rng.choice([0, 1])) for d in range(0, 170, 2)}
    spark.createDataFrame([(*d, 1, 2) for d in documents], "doc_id long, text string, lang string, n long, mask int").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(d, *x) for d, x in labels.items()] * 2, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    assert sorted(map(tuple, queries.filter_interactions(spark, scratch).collect())) == _plain_audit(documents, labels)


def test_repeated_and_missing_ids_in_a_filter_audit(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")

    def repeated(rows):
        counts = filter_audit.failure_counts(spark.createDataFrame(rows, "doc_id long, text string, lang string"), labels, F.col("lang"))
        return {r["mask"] & filter_audit.REPEATED: r.n for r in counts.where("n > 0").collect()}

    assert repeated([(1, "a", "x"), (1, "a", "x"), (2, "a", "x"), (None, "a", "x")]) == {0: 2, 16: 2}
    assert repeated([(None, "a", "x"), (None, "a", "x")]) == {0: 2}
    assert repeated([]) == {}
