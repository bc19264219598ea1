"""The language of texts, from the text itself and from what is known of where it stands."""

from __future__ import annotations

from collections.abc import Iterator
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.shared import settled, texts_of

#: Hash buckets for runs of three bytes.
BUCKETS = 1 << 14
#: Labelled rows that the text model is fitted on, about.
FIT_ROWS = 20_000
#: The share of each language's chances that is the mean of all languages, so that runs not seen in a small language cost no less than in a large one.
SHARED = 0.05
#: Labels are wrong if their texts fit a commoner language as well as its own texts do, within this log chance a run.
MISFIT = 0.3
#: A text's weight against other evidence grows with its length only up to this many independent runs.
RUNS = 50
#: The chance that a declared language, or the language of a country's suffix, is the text's.
DECLARED, SUFFIX = 0.9, 0.7
#: How many rows of a host weigh as much as what is known of its parent.
SMOOTHING = 20.0
#: Host tables of up to this many rows are sent to every task.
BROADCAST_HOSTS = 100_000

#: Languages that the country suffix of an address speaks for.
SUFFIX_LANGUAGES = {"de": "de", "at": "de", "fr": "fr", "es": "es", "mx": "es", "ar": "es", "uk": "en", "us": "en", "au": "en", "ie": "en"}


def _runs(text: str | None) -> np.ndarray:
    """The buckets of the text's runs of three bytes; capitals count as small letters, and only letters and spaces count."""
    raw = " ".join((text or "").lower().split())
    found = np.frombuffer(f" {raw} ".encode("utf-8", "replace"), np.uint8).astype(np.uint32)
    letter = (found >= 128) | ((found >= 97) & (found <= 122)) | (found == 32)
    if len(found) < 3:
        return np.zeros(0, np.int64)
    codes = (found[:-2] * 961 + found[1:-1] * 31 + found[2:]) * np.uint32(2654435761)
    keep = letter[:-2] & letter[1:-1] & letter[2:] & ((found[:-2] != 32) | (found[2:] != 32))
    return (codes[keep] >> np.uint32(18)).astype(np.int64)


def _fit(table: np.ndarray, text: str | None, most: int = 1) -> np.ndarray | None:
    """The mean log chance of the text's runs in each language, times their number or `most`; None without runs."""
    found = _runs(text)
    if not len(found):
        return None
    counts = np.bincount(found, minlength=BUCKETS)
    present = np.flatnonzero(counts)
    return table[:, present] @ (counts[present] * (min(len(found), most) / len(found)))


def language_code(column: Column) -> Column:
    """A declared language's main code in small letters: en for en-GB; null if it has none."""
    return F.nullif(F.regexp_extract(F.lower(column.cast("string")), "^\\s*([a-z]{2,3})(?:[-_].*)?\\s*$", 1), F.lit(""))


def fit(labelled: DataFrame, rows: int = FIT_ROWS) -> dict[str, np.ndarray]:
    """Log chances of each run for each language, from about `rows` rows of `labelled` (columns text, declared).

    Each declared language gives an equal number of rows, or all it has, so that rare languages are fitted as well. The
    rows are drawn by a hash of their text. A language is left out only if its labels are wrong: its texts fit commoner
    languages as well as those languages' own texts do.
    """
    known = labelled.where("declared is not null and text is not null").withColumn("draw", F.pmod(F.xxhash64("text", F.lit(17)), F.lit(1_000_000)))
    sizes = {r.declared: r for r in known.groupBy("declared").agg(F.count("*").alias("n"), F.min("draw").alias("first")).collect()}
    if not sizes:
        return {}
    codes = sorted(sizes, key=lambda x: (-sizes[x].n, x))
    limits = [(x, k, max(int(min(1.0, rows / len(codes) / sizes[x].n) * 1_000_000), sizes[x].first + 1)) for k, x in enumerate(codes)]
    limits = F.broadcast(labelled.sparkSession.createDataFrame(limits, "declared string, own int, below long"))

    def count_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros((len(codes), BUCKETS), np.int64)
        for batch in batches:
            for own, text in zip(batch.column("own").to_pylist(), texts_of(batch.column("text")), strict=True):
                found[own] += np.bincount(_runs(text), minlength=BUCKETS)
        own, run = np.nonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(own), pa.array(run), pa.array(found[own, run])], ["own", "run", "n"])

    drawn = known.join(limits, "declared").where("draw < below")
    counts = drawn.select("own", "text").mapInArrow(count_runs, "own long, run long, n long").groupBy("own", "run").agg(F.sum("n").alias("n")).toArrow()
    table = np.zeros((len(codes), BUCKETS), np.float32)
    table[counts["own"].to_numpy(), counts["run"].to_numpy()] = counts["n"].to_numpy()
    table /= np.maximum(1, table.sum(axis=1, keepdims=True))
    table = np.log((1 - SHARED) * table + SHARED * (0.99 * table.mean(axis=0) + 0.01 / BUCKETS))

    @F.arrow_udf(T.ArrayType(T.FloatType()))
    def fits(texts: pa.Array) -> pa.Array:
        """The mean log chance of a text's runs in each language; null for a text without letters."""
        return pa.array([_fit(table, x) for x in texts_of(texts)], pa.list_(pa.float32()))

    each = settled(drawn.select("own", fits("text").alias("fits")).where("fits is not null"))
    usual = {r.own: r.fit for r in each.groupBy("own").agg(F.avg(F.get("fits", F.col("own"))).alias("fit")).collect()}
    usual = F.lit([usual.get(k, 0.0) for k in range(len(codes))])
    gap = F.array_min(F.zip_with(F.slice(usual, 1, F.col("own")), F.slice("fits", 1, F.col("own")), lambda mean, own: mean - own))
    gaps = {r.own: r.gap for r in each.groupBy("own").agg(F.avg(gap).alias("gap")).collect()}
    return {x: table[k] for k, x in enumerate(codes) if k in gaps and (gaps[k] is None or gaps[k] >= MISFIT)}


def identify(documents: DataFrame, text: Column, declared: Column, host: Column, address: Column | None = None, model: dict[str, np.ndarray] | None = None, into: str = "language") -> DataFrame:
    """The documents with a column `into`: code, chance, and whether the row is accepted.

    Bayes' rule joins four kinds of evidence: the text's likelihood by its runs of three bytes, the language that the
    row or its markup declares, the country suffix of its address, and how often each language occurs at its
    host. Host counts are smoothed towards the host's parent domain, and those towards the whole table.
    `model` comes from `fit`; without one, it is fitted on these rows. A row is accepted if it has a
    letter and its likeliest language has a chance of at least a half. Null and empty texts are of no language and
    aren't accepted. If no row declares a language, all codes are null and all rows with a letter accepted.
    """
    taken = "_language"
    rows = documents.withColumn(taken, F.struct(text.alias("text"), language_code(declared).alias("declared"), F.coalesce(F.lower(host), F.lit("")).alias("host"), (F.lower(F.regexp_extract(address, "^(?:[a-z]+://)?[^/?#:]*\\.([A-Za-z]{2})(?:[/:?#]|$)", 1)) if address is not None else F.lit("")).alias("suffix")))
    if model is None:
        model = fit(rows.select(f"{taken}.text", f"{taken}.declared"))
    codes = sorted(model)
    table = np.stack([model[x] for x in codes]) if codes else np.zeros((0, BUCKETS))

    @F.arrow_udf(T.ArrayType(T.DoubleType()))
    def likelihood(texts: pa.Array) -> pa.Array:
        """By language; null for a text without letters."""
        return pa.array([_fit(table, x, RUNS) for x in texts_of(texts)], pa.list_(pa.float64()))

    def evidence(value: Column, trust: float) -> Column:
        """The log chance of seeing this language stated, for each language; zeros if it is not in the model."""
        other = log((1 - trust) / max(1, len(codes) - 1))
        return F.transform(F.lit(codes), lambda x: F.when(x == value, F.lit(log(trust))).when(F.array_contains(F.lit(codes), value), F.lit(other)).otherwise(F.lit(0.0)))

    def plus(a: Column | str, b: Column) -> Column:
        return F.zip_with(a, b, lambda x, y: x + y)

    found = T.ArrayType(T.DoubleType())
    own = likelihood(F.col(f"{taken}.text"))
    rows = rows.withColumn("_scores", own)
    if codes:
        suffix = F.try_element_at(F.create_map(*[F.lit(x) for pair in SUFFIX_LANGUAGES.items() for x in pair]), F.col(f"{taken}.suffix"))
        rows = rows.withColumn("_scores", plus(plus("_scores", evidence(F.col(f"{taken}.declared"), DECLARED)), evidence(suffix, SUFFIX)))
        rows = rows.withColumn("_host", F.col(f"{taken}.host"))
        priors = host_priors(rows.where("_scores is not null").select("_host", F.array_position("_scores", F.array_max("_scores")).alias("best")), len(codes))
        if priors.count() <= BROADCAST_HOSTS:
            priors = F.broadcast(priors)
        rows = rows.join(priors, "_host", "left").withColumn("_scores", plus("_scores", F.coalesce("_prior", F.lit([0.0] * len(codes)).cast(found)))).drop("_host", "_prior")
    top = F.array_max("_scores")
    chance = 1 / F.aggregate("_scores", F.lit(0.0), lambda total, x: total + F.exp(x - top))
    code = F.when(top.isNotNull(), F.element_at(F.array(*map(F.lit, codes)), F.array_position("_scores", top).cast("int"))) if codes else F.lit(None).cast("string")
    language = F.struct(code.alias("code"), chance.alias("chance"), F.coalesce(chance >= 0.5 if codes else F.col("_scores").isNotNull(), F.lit(False)).alias("accepted"))
    return rows.withColumn(into, language).drop(taken, "_scores")


def host_priors(rows: DataFrame, languages: int) -> DataFrame:
    """Per host (column _host, best being a language's number from 1): the log chance of each language, as _prior."""
    counts = settled(rows.groupBy("_host", "best").count())
    parent = F.regexp_replace("_host", "^[^.]+\\.(?=[^.]+\\.)", "")

    def counted(key: Column, name: str) -> DataFrame:
        each = counts.groupBy(key.alias("_key"), "best").agg(F.sum("count").cast("double").alias("n"))
        found = each.groupBy("_key").agg(F.map_from_entries(F.collect_list(F.struct("best", "n"))).alias("found"))
        return found.select("_key", F.transform(F.sequence(F.lit(1), F.lit(languages)), lambda k: F.coalesce(F.try_element_at("found", k.cast("long")), F.lit(0.0))).alias(name))

    everywhere = F.lit(counted(F.lit(1), "all").first()["all"] if not counts.isEmpty() else [0.0] * languages)

    def smoothed(own: str, above: Column) -> Column:
        total = F.aggregate(own, F.lit(0.0), lambda a, x: a + x)
        return F.zip_with(own, above, lambda n, p: (n + SMOOTHING * p) / (total + SMOOTHING))

    first = F.transform(everywhere, lambda n: (n + 1) / (F.aggregate(everywhere, F.lit(0.0), lambda a, x: a + x) + languages))
    domains = counted(parent, "domain").select(F.col("_key").alias("_domain"), smoothed("domain", first).alias("above"))
    hosts = counted(F.col("_host"), "own").withColumnRenamed("_key", "_host").withColumn("_domain", parent)
    return settled(hosts.join(domains, "_domain").select("_host", F.transform(smoothed("own", F.col("above")), lambda x: F.log(x)).alias("_prior")))
