"""Corpus jobs against plain versions of what they compute, on small rows made up for the tests."""

import hashlib
import os
import random
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm import decontamination, embedding_dedup, language_id, license_scan, minhash_dedup, packing, queries, repeated_text, secret_scan, token_counts, token_files

ODD = ["", None, " ", "\n\n", "a  b", "x\n  y", "é日本 'S 's", "<|endoftext|> a", "a\0b", "0 " * 3000, "word"]


@pytest.fixture()
def tokenizer():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR names no folder of tokenizers")
    return os.path.join(folder, "word_bpe_49k.json")


def _documents(spark, texts):
    return spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")


def _library_ids(path, texts):
    from tokenizers import Tokenizer

    return [x.ids for x in Tokenizer.from_file(path).encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_token_counts_equal_the_library(spark, tokenizer):
    rng = random.Random(1)
    texts = ODD + ["".join(rng.choice("aesth .,'\n1é") for _ in range(rng.randrange(60))) for _ in range(300)]
    got = _documents(spark, texts).select("doc_id", token_counts.token_count("text", tokenizer).alias("n")).collect()
    assert [r.n for r in sorted(got)] == [len(x) for x in _library_ids(tokenizer, texts)]


def test_token_files_round_trip(spark, tokenizer, scratch):
    docs = _documents(spark, ODD)
    token_files.write_token_files(docs, f"{scratch}/ids", tokenizer, end_id=2)
    rows = token_files.read_token_files(spark, f"{scratch}/ids").orderBy("doc_id").collect()
    start = 0
    for row, ids in zip(rows, _library_ids(tokenizer, ODD), strict=True):
        assert token_files.unpack_ids(row.codes).tolist() == [*ids, 2]
        assert (row.start, row.n_tokens) == (start, len(ids) + 1)
        start += row.n_tokens


def test_any_id_can_be_read_alone():
    ids = np.random.default_rng(1).choice([0, 1, 255, 256, 65535, 65536, 2**32 - 1], 3000).astype(np.uint32)
    data = token_files.pack_ids(ids)
    assert [token_files.token_at(data, k) for k in range(0, 3000, 7)] == ids[::7].tolist()


def test_packing_keeps_every_token_once(spark, tokenizer):
    docs = _documents(spark, ODD + ["one two three"] * 40)
    rows = packing.pack(packing.pieces(docs, tokenizer, end_id=2, length=16), 16, documents=4).collect()
    ids = _library_ids(tokenizer, [r.text for r in docs.orderBy("doc_id").collect()])
    filled = {}
    for r in rows:
        assert crc32(np.array([*ids[r.doc_id], 2], "<u4")[r.start : r.start + r.length]) == r.ids_crc32
        filled.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert sum(r.length for r in rows) == sum(len(x) + 1 for x in ids)
    for spans in filled.values():
        at = 0
        for offset, length in sorted(spans):
            assert offset == at
            at += length
        assert at <= 16 and len(spans) <= 4


def test_repeats_equal_brute_force(spark):
    rng = random.Random(3)
    base = "".join(rng.choice("abc dé") for _ in range(300))
    texts = ["".join(base[a : a + rng.choice([20, 49, 50, 60, 99])] + rng.choice("xyz") for a in rng.choices(range(220), k=rng.randrange(5))) for _ in range(40)]
    texts += ["a" * 200, "a" * 70, "ab" * 50, None, ""]
    first = {}
    for i, t in enumerate(texts):
        raw = (t or "").encode()
        for k in range(len(raw) - 49):
            first.setdefault(raw[k : k + 50], i)
    got = {r.doc_id: r.unrepeated for r in repeated_text.without_repeats(_documents(spark, texts)).collect()}
    for i, t in enumerate(texts):
        raw = (t or "").encode()
        gone = {x for k in range(len(raw) - 49) if first[raw[k : k + 50]] < i for x in range(k, k + 50)}
        assert got[i].kept == bytes(x for k, x in enumerate(raw) if k not in gone)
        assert got[i].n_removed == len(gone)


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(5)
    words = ["w%d" % k for k in range(500)]
    texts = [None, "", "   ", "one two", "one  two"]
    for _ in range(12):
        base = rng.choices(words, k=80)
        for edits in (0, 0, 1, 2, 3, 6):
            own = list(base)
            for at in rng.sample(range(80), edits):
                own[at] = "new"
            texts.append(" ".join(own))
    bags = [Counter(minhash_dedup.shingles(t).tolist()) for t in texts]
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if bags[a] and sum((bags[a] & bags[b]).values()) >= 0.8 * sum((bags[a] | bags[b]).values()):
                low, high = sorted((group[a], group[b]))
                group = [low if x == high else x for x in group]
    docs = _documents(spark, texts)
    assert {r.id: r.component_id for r in minhash_dedup.near_duplicates(docs).collect()} == dict(enumerate(group))
    kept = minhash_dedup.without_near_duplicates(docs.unionByName(docs))  # repeated rows are one document
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == sorted(set(group))


def test_signature_estimates_weighted_similarity():
    rng = np.random.default_rng(1)
    items = rng.integers(0, 2**63, 600).astype(np.uint64)
    a, b = rng.integers(1, 9, (2, 600)).astype(float)
    equal = minhash_dedup.signature(items, a, 4000) == minhash_dedup.signature(items, b, 4000)
    assert abs(equal.mean() - np.minimum(a, b).sum() / np.maximum(a, b).sum()) < 0.03


def test_linked_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((20, 16))
    vectors = [(c + rng.standard_normal(16) * s).tolist() for c in centres for s in (0, 0, 0.1, 0.2, 0.3, 0.4)]
    rows = [(i, v, i % 2) for i, v in enumerate(vectors)] + [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, vectors[0], None)]
    got = {r.id: r for r in embedding_dedup.linked_vectors(spark.createDataFrame(rows, "id long, v array<double>, label int"), "id", "v", "label").collect()}
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.93) & (np.arange(120)[:, None] % 2 == np.arange(120) % 2)
    assert [got[i].n_links for i in range(120)] == (linked.sum(axis=1) - 1).tolist()
    assert all((got[i].n_links, got[i].component_id) == (0, i) for i in range(900, 904))


def test_benchmark_passages(spark):
    item = "The quick brown fox jumps over the lazy dog and runs far away"
    docs = _documents(spark, ["x " + item.upper() + " y", item[:30], "before, Short item! after", None, ""])
    items = spark.createDataFrame([(1, item), (2, "short item"), (3, None)], "item_id long, text string")
    got = {r.doc_id: r.passages for r in decontamination.benchmark_passages(docs, items).collect()}
    assert (got[0].spans, got[0].items) == ([1, 14], ["1"]) and (got[2].spans, got[2].items) == ([1, 3], ["2"])
    assert not got[1].spans and not got[3].spans and got[4].n_words == 0
    named = docs.withColumn("passages", F.lit(1)).withColumn("digest_of_text", F.lit(2)).withColumn("found", F.lit(3))
    clean = decontamination.without_benchmark_passages(named, items)
    assert clean.columns == named.columns and sorted(map(tuple, clean.select("doc_id", "passages", "found").collect())) == [(1, 1, 3), (3, 1, 3), (4, 1, 3)]


def test_contaminated_documents_equal_brute_force(spark, scratch):
    rng = random.Random(3)
    vocabulary = ["a", "B", "c1", "été", "日本", "x"]

    def text(n):
        return "".join(rng.choice(vocabulary) + rng.choice([" ", ", ", "\n", "_"]) for _ in range(n))

    items = [(f"i{k}", text(rng.choice([0, 4, 7, 9, 10, 11, 30]))) for k in range(40)] + [("i0", text(12)), ("none", None)]
    texts = [text(rng.randrange(60)) for _ in range(60)] + [text(3) + rng.choice(items[:40])[1] + text(3) for _ in range(60)]
    texts += [texts[70]] * 30 + ODD + [(text(40) + items[5][1]) * 300]
    _documents(spark, texts).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")

    def words(x):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), x or ""))

    windows = {}
    for name, x in items:
        found = words(x)
        for k in range(max(1, len(found) - 9) if found else 0):
            windows.setdefault(tuple(found[k : k + 10]), set()).add(name)
    want = {}
    for i, x in enumerate(texts):
        found, hit, names = words(x), set(), set()
        for size in {len(w) for w in windows}:
            for k in range(len(found) - size + 1):
                if (owners := windows.get(tuple(found[k : k + size]))) is not None:
                    hit.update(range(k, k + size))
                    names |= owners
        want[i] = (len(found), len(hit), len(names), hashlib.sha256(",".join(sorted(names)).encode()).hexdigest(), bool(hit))
    got = {r.doc_id: tuple(r)[1:] for r in queries.contaminated_documents(spark, scratch).collect()}
    assert got == want and {x[-1] for x in want.values()} == {True, False}


def test_secrets(spark):
    """All credentials here are made up."""
    opaque = "x9Kd83mQzR7pLw2VbN5tYc1H"
    texts = [
        "é password = hunter22x and token: abc", "AKIA" + "B2" * 9, "id " + "0af" * 10, None, "",
        f"user: alice\nkey {opaque}\nhttps://db.example.com", f"{opaque}\n\nuser: alice",
    ]
    docs = _documents(spark, texts)
    got = [[(texts[r.doc_id][s.start : s.end], s.kind) for s in r.secrets] for r in secret_scan.secrets(docs).orderBy("doc_id").collect()]
    assert got == [[("password = hunter22x", "assign")], [("AKIA" + "B2" * 9, "access")], [("0af" * 10, "hex")], [], [], [(opaque, "linked")], []]
    clean = [r.text for r in secret_scan.without_secrets(docs).orderBy("doc_id").collect()]
    assert clean[0] == "é [secret] and token: abc" and clean[3] is None and clean[6] == texts[6]


def test_base_secrets_equal_brute_force(spark, scratch):
    """Texts of made-up credentials; one has thousands of them."""
    rng = random.Random(4)
    parts = ["password=", "Token : ", "api_key='", "abc12", "hunter22x", "AKIA", "B2" * 8, "0af" * 9, " ", "\n", "é", "😀", '"', "="]
    texts = ["".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(300)] + ["token=abcdef1 é " * 20_000, None, ""]
    _documents(spark, texts).write.parquet(f"{scratch}/documents.parquet")
    kinds = {
        "assign": r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        "access": "(AKIA[A-Z0-9]+)", "hex": "([0-9a-f]+)",
    }
    least = {"assign": 6, "access": 20, "hex": 24}
    for row in queries.document_secrets(spark, scratch).collect():
        spans = [(m.start(), i, f"{kind}:{m.start()}:{m.end()}") for i, (kind, pattern) in enumerate(kinds.items())
                 for m in re.finditer(pattern, texts[row.doc_id] or "") if len(m[1]) >= least[kind]]
        assert row.base_sha256 == hashlib.sha256(",".join(x for _, _, x in sorted(spans)).encode()).hexdigest()
        assert [row.n_assign, row.n_access, row.n_hex] == [sum(i == k for _, i, _ in spans) for k in range(3)]


def test_pipeline_stages_accept_odd_rows_and_clashing_columns(spark, tokenizer, scratch):
    corpus_pipeline = pytest.importorskip("corpus_pipeline")
    spark.createDataFrame([("1", "one two three four five six seven eight nine ten")], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    texts = ODD + ["the cat sat on the mat and looked at the dog for a while"] * 3 + ["a token = abcdef123 that was made up for this test"]
    docs = _documents(spark, texts).selectExpr("doc_id", "text", "'en' AS lang", "CAST(NULL AS string) AS source", "length(text) AS n_chars")
    extra = ["language", "secrets", "passages", "offset", "sequence_id", "piece", "found"]
    for rows in (docs, docs.where("doc_id < 0")):
        rows = rows.select("*", *[F.lit("own").alias(c) for c in extra])
        for name, stage in corpus_pipeline.STAGES:
            got = stage(spark, rows, scratch)
            kept = [tuple(r) for r in got.select(*extra).collect()] if name != "best-fit packing" else []
            assert all(r == ("own",) * len(extra) for r in kept)
            assert name == "best-fit packing" or got.columns == rows.columns
            assert name != "best-fit packing" or got.select("doc_id").distinct().count() == rows.count()


def test_languages_held_out(spark):
    words = {"en": "the of and to in that was with for this", "de": "der die und das mit von den nicht ist ein", "fr": "le la les des dans une est pour que avec"}
    rng = random.Random(1)
    rows = [(i, " ".join(rng.choices(words[c].split(), k=12)), c if i % 5 else None, "h%d.example.com" % (i % 3)) for i, c in enumerate(rng.choices(list(words), k=400))]
    rows += [(1000, None, "en", None), (1001, "123 !!", "de", "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, host string")
    got = {r.doc_id: r.language for r in language_id.identify(docs, F.col("text"), F.col("lang"), F.col("host")).collect()}
    unlabelled = [(i, t) for i, t, c, _ in rows if c is None]
    assert unlabelled and all(re.search(rf"\b({'|'.join(words[got[i].code].split())})\b", t) for i, t in unlabelled)
    assert not got[1000].accepted and not got[1001].accepted and got[0].accepted


def test_rare_languages_are_fitted_and_wrong_labels_are_not(spark):
    """Rows of a few common words each. Labels "xx" stand on German texts."""
    words = {"en": "the of and to in that was with for this", "de": "der die und das mit von den nicht ist ein", "cy": "yn mae wedi hwn ond ddim gan bod oedd eich"}
    rng = random.Random(2)
    drawn = [("en", "en")] * 1500 + [("de", "de")] * 1500 + [("cy", "cy")] * 4 + [("de", "xx")] * 8 + [("cy", None)] * 3
    rows = [(i, " ".join(rng.choices(words[c].split(), k=30)), label, "h.example.com") for i, (c, label) in enumerate(drawn)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, host string")
    got = language_id.identify(docs, F.col("text"), F.col("lang"), F.col("host")).orderBy("doc_id").collect()
    assert [r.language.code for r in got] == [c for c, _ in drawn]


def test_licenses_come_from_the_nearest_directory(spark):
    rows = [
        ("a/LICENSE", "Released under the MIT License."), ("a/b/c/code.py", "x = 1"), ("a/b/COPYING", "Licensed under the Apache License, Version 2.0."),
        ("a/own.py", "# This work is licensed under the GNU General Public License, version 3."), ("a/plain.py", ""), ("z/none.py", None), (None, "x"),
    ]
    files = spark.createDataFrame(rows, "path string, text string")
    got = license_scan.file_licenses(files, license_scan.templates(spark), F.col("path"), F.col("text")).collect()
    assert {r.path: (r.license.id, r.license.source) for r in got} == {
        "a/LICENSE": ("MIT", "stated"), "a/b/c/code.py": ("Apache-2.0", "inherited"), "a/b/COPYING": ("Apache-2.0", "stated"),
        "a/own.py": ("GPL-3.0", "stated"), "a/plain.py": ("MIT", "inherited"), "z/none.py": (None, None), None: (None, None),
    }


def test_licenses_in_whole_texts_and_usual_notices(spark):
    """Licence texts are real; the notices follow the usual wording."""
    gnu = " * This program is free software; you can redistribute it and/or modify\n * it under the terms of the GNU {}General Public License as published by\n * the Free Software Foundation; either version {} of the License, or\n * (at your option) any later version.\n"
    full = {r.license: r.text for r in license_scan.templates(spark).collect() if len(r.text) > 300}
    untitled = full["MIT"].split("\n", 1)[1]
    cases = [(x, text) for x, text in full.items()] + [(x, text[:700]) for x, text in full.items() if x in ("BSD-3-Clause", "GPL-2.0", "LGPL-3.0")]
    cases += [
        ("MIT", untitled), ("MIT", "/*\n * " + untitled.replace("\n", "\n * ") + "\n */\nint main() { return 0; }\n" * 50), ("BSD-2-Clause", "BSD License\n\n" + full["BSD-2-Clause"]),
        ("GPL-2.0", "/*\n" + gnu.format("", "2") + " */\nint x;"), ("AGPL-3.0", gnu.format("Affero ", "3")), ("LGPL-2.1", gnu.format("Lesser ", "2.1")),
        ("AGPL-3.0", "GNU AFFERO GENERAL PUBLIC LICENSE\n  Version 3, 19 November 2007\n\n Copyright (C) 2007"), ("GPL-3.0", "Distributed under version 3 of the GNU General Public License."),
        ("MIT", "// SPDX-License-Identifier: MIT\nint x;"), ("GPL-2.0", "# SPDX-License-Identifier: GPL-2.0-or-later"), ("CC-BY-4.0", "Licensed under CC BY 4.0."),
        ("CC-BY-SA-4.0", "<p>Licensed under <a href='/terms'>CC BY-SA 4.0</a></p>"), ("CC-BY-NC-ND-3.0", '<a rel="license" href="https://creativecommons.org/licenses/by-nc-nd/3.0/"><img src="x.png"></a>'),
        ("CC-BY-4.0", "This work is licensed under a Creative Commons\nAttribution 4.0 International License."), ("ISC", "Released under the ISC license."),
        ("MIT", "The parser was written over two summers, is released under the MIT License, and may be copied by anyone who keeps this line in the file."),
        ("BSD-3-Clause", "// Use of this source code is governed by a BSD-style\n// license that can be found in the LICENSE file."), ("MPL-2.0", "subject to the terms of the Mozilla Public\nLicense, v. 2.0."),
        ("Apache-2.0", '# Licensed under the Apache License, Version 2.0 (the "License");'), (None, "Copyright 2020 by the authors. All rights reserved."), (None, "Lizenz: fragen Sie mit Namen an."),
    ]
    files = spark.createDataFrame([(f"{i}/x", t) for i, (_, t) in enumerate(cases)], "path string, text string")
    got = {r.path: r.license.id for r in license_scan.file_licenses(files, license_scan.templates(spark), F.col("path"), F.col("text")).collect()}
    assert [(x, t[:60], got[f"{i}/x"]) for i, (x, t) in enumerate(cases) if got[f"{i}/x"] != x] == []


def test_denied_licenses_are_not_stated(spark):
    """The notices are made up for the test."""
    cases = [
        (None, "This program is not licensed under the GPL."), (None, "Unlike projects under the MIT License, this one is proprietary."), (None, "It is no longer released under the terms of the Apache License 2.0."),
        ("MIT", "Do not remove this line. Licensed under the MIT License."), ("Apache-2.0", "This program is not licensed under the GPL.\nIt is released under the Apache License, Version 2.0."),
        ("MIT", "This file may not be copied except under the terms of the MIT License."), ("CC-BY-NC-4.0", "Not for sale, licensed under CC BY-NC 4.0."),
    ]
    files = spark.createDataFrame([(f"{i}/x", t) for i, (_, t) in enumerate(cases)], "path string, text string")
    got = {r.path: r.license.id for r in license_scan.file_licenses(files, license_scan.templates(spark), F.col("path"), F.col("text")).collect()}
    assert [(x, t, got[f"{i}/x"]) for i, (x, t) in enumerate(cases) if got[f"{i}/x"] != x] == []


def test_documents_state_licenses(spark, scratch):
    _documents(spark, ["Some prose.\nReleased under the MIT License.\nMore prose.", "no notice", None]).write.parquet(f"{scratch}/documents.parquet")
    assert {r.doc_id: r.license for r in queries.document_licenses(spark, scratch).collect()} == {0: "MIT", 1: None, 2: None}


def test_empty_tables(spark, tokenizer):
    none = _documents(spark, ["x"]).where("doc_id < 0")
    assert minhash_dedup.near_duplicates(none).count() == 0
    assert repeated_text.without_repeats(none).count() == 0
    assert packing.pack(packing.pieces(none, tokenizer, 2)).count() == 0
    assert decontamination.benchmark_passages(none, none.withColumnRenamed("doc_id", "item_id")).count() == 0
    empty = none.select("doc_id", F.array(F.lit(1.0)).alias("v"), F.lit(1).alias("label"))
    assert embedding_dedup.linked_vectors(empty, "doc_id", "v", "label").count() == 0
    assert language_id.identify(none, F.col("text"), F.lit("en"), F.lit("h")).count() == 0


def test_an_encoder_that_forgets_pieces_still_equals_the_library(tokenizer):
    from tidemark.llm.tokenizing import PieceEncoder

    rng = random.Random(5)
    texts = [" ".join(rng.choice(["the", "and", f"x{rng.randrange(10**6)}"]) for _ in range(40)) for _ in range(60)]
    encoder = PieceEncoder(tokenizer, limit=50)
    got = [ids.tolist() for k in range(0, 60, 7) for ids in encoder.encode(texts[k : k + 7])]
    assert got == _library_ids(tokenizer, texts)
    assert " ".join(encoder.codes).count("the") and len(encoder.codes) < 1000
