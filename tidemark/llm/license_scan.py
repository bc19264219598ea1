"""Licences of files: named in a notice or recognised by their full text, then inherited from the nearest directory that has one."""

from __future__ import annotations

from collections.abc import Callable
from importlib.resources import files as package_files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.shared import settled

#: Passages that stand for a licence whose text is cut off after them, besides the full texts in the folder licenses.
TEMPLATES = [
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
]
#: Only texts with one of these words can state a licence.
HINT = r"(?i:licen[cs]|copyright|copyleft|permission (?:is hereby|to use)|spdx|public domain|creative ?commons|redistribut|gpl|\bcc[ -]by|\bcc0)"
#: The least share of a template's runs of three words, by weight, that a text must hold.
COVERED = 0.6

#: Names of licences in plain words (see `plain`). Short names that are also common words need a word beside them.
NAMES = "|".join([
    "(?:gnu )?(?:affero |lesser |library )?(?:general public licen[cs]e|[al]?gpl)",
    "gnu free documentation licen[cs]e|gfdl",
    r"apache(?: software)? licen[cs]e|apache(?= (?:version |v )?v?[12]\b)",
    r"(?:mozilla|eclipse) public licen[cs]e|[em]pl(?= (?:version |v )?v?[12]\b)",
    "cc0|cc zero|creative commons zero|creativecommons.org publicdomain zero",
    r"(?:creative commons|creativecommons.org licenses|cc)(?: (?:by|attribution|nc|non ?commercial|sa|share ?alike|nd|no ?deriv[a-z]*)\b)+",
    r"attribution(?: (?:non ?commercial|share ?alike|no ?deriv[a-z]*))*(?= [1-4]\.[05] international)",
    "(?:(?:new|modified|revised|simplified|[0-4] clause) )?bsd(?: [0-4] clause| style| type)?(?= licen[cs])|bsd [0-4] clause|[0-4] clause bsd|0bsd",
    "(?:mit|expat|isc|zlib)(?= licen[cs])|(?<=licen[cs]ed under |licen[cs]ed under the |licen[cs]es? )(?:mit|isc|bsd|zlib)",
    "unlicen[cs]e|boost software licen[cs]e|artistic licen[cs]e|open font licen[cs]e",
])
VERSION = r"[0-9](?:\.[0-9])?"
NAMED = (
    rf"(?:(?:version|v) ?({VERSION}) (?:or (?:any )?later (?:version )?)?of the )?\b({NAMES})\b(?: licen[cs]e)?(?: [al]?gpl| [em]pl)?"
    rf"(?: as published by the free software foundation)?(?: either)?(?: version| v)? ?v?({VERSION})?(?![0-9])"
)
#: A name counts after words that put something under a licence, in a heading, as an address, or before "licensed".
STATED = (
    r"(?:\b(?:under|terms of|governed by|covered by|subject to|licen[cs]e[ds]?)(?: [^ \n]+){0,8}? "
    r"|(?:^|\n)(?:the )?(?=[^\n]{0,80}(?:\n|$)|[^\n]{0,60} copyright)"
    r"|(?=creativecommons.org )|(?=[^ \n]+(?: [0-9.]+)? licen[cs]ed\b))"
)
#: How licence texts begin that often stand without a name.
OPENING = "permission is hereby granted|redistribution and use in source|permission to use copy modify|this is free and unencumbered|is provided as is without any express"
#: What may state a licence. The words before the name are compared with WORDINGS, which tell whether it does.
NOTICE = f"{OPENING}|({STATED}){NAMED}"

#: Marks the end of a clause in a plain text, behind its last word.
CLAUSE = "\u0002"
#: Words that lead to the name of a licence, as notices combine them.
LEADS = [
    "", "under", "licensed under", "released under", "distributed under", "available under", "under terms", "licensed under terms", "released under terms",
    "distributed under terms", "available under terms", "modify under terms", "subject terms", "governed", "governed terms", "covered", "license", "licensed",
]
#: Words that turn a notice into a denial or a comparison, unless an exception follows them.
DENIALS = ["not", "never", "cannot", "isn", "aren", "wasn", "neither", "nor", "unlike", "instead", "rather", "incompatible", "formerly", "no longer"]
#: Notices without their other words; "name" stands for the licence.
WORDINGS = [("stated", f"{x} name") for x in LEADS] + [("denied", f"{no} {x} name") for no in DENIALS for x in LEADS] + [
    ("stated", f"{no} except {x} name") for no in ("not", "never", "cannot") for x in LEADS]

#: Tags within a sentence; others end a paragraph.
INLINE = r"(?i)</?(?:a|abbr|b|bdi|cite|code|em|font|i|img|kbd|mark|q|s|small|span|strong|sub|sup|tt|u|var|wbr)\b[^<>]*>"
#: File names that hold the licence of their directory.
NOTICE_FILE = r"(?i)(^|/)(licen[cs]es?|copying|notice|unlicense)([.-][^/]*)?$"
#: Tables of up to this many rows are sent to every task.
BROADCAST_ROWS = 100_000


def _small(table: DataFrame) -> DataFrame:
    """The table, computed once, and marked for broadcast if it is small enough."""
    table = settled(table)
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table


def templates(spark: SparkSession) -> DataFrame:
    """Full licence texts and TEMPLATES. A caller may add others."""
    texts = [(x.name.removesuffix(".txt"), x.read_text("utf-8")) for x in package_files("tidemark.llm").joinpath("licenses").iterdir() if x.name.endswith(".txt")]
    return spark.createDataFrame(sorted(texts) + TEMPLATES, "license string, text string")


def plain(text: Column) -> Column:
    """The text's words in small letters with a space between them, and a line end between paragraphs.

    Lines of a paragraph are joined, also across comment marks and inline tags. Addresses of linked licences are kept.
    Clauses end with the mark CLAUSE.
    """
    steps = [
        (r"(?is)<(script|style)\b.*?</\1\s*>", "\n\n"),
        (r"""(?i)<a\b[^<>]*?\bhref\s*=\s*["']?([^"'\s<>]*(?:licen[cs]es|publicdomain)/[^"'\s<>]*)[^<>]*>""", " $1 "),
        (INLINE, ""),
        (r"(?i)<br\b[^<>]*>|&(?:nbsp|amp|#160);", " "),
        (r"(?i)<!--|-->|</?[a-z][a-z0-9]*(?:\s[^<>]*)?>", "\n\n"),
        (r"(?m)^[ \t]*(?:[/*#;%!\"'|>=-]+|(?:rem|dnl)\b)", ""),
        (r"\n[ \t\r]*\n\s*", "\u0001"),
        (r"(?<=\p{L}{2})[.!?;:,]+(?=\s+(?!(?i:as|either|version|v|or|and|non|share|no|attribution)\b)\p{L})", CLAUSE),
        (r"[^\p{L}\p{N}.\x01\x02]+|\.(?![\p{L}\p{N}])", " "),
        (r" *\x01[ \x01]*", "\n"),
        (" {2,}", " "),
    ]
    for pattern, put in steps:
        text = F.regexp_replace(text, F.lit(pattern), F.lit(put))
    return F.lower(F.trim(text))


def _words(plain_text: Column) -> Column:
    return F.split(F.translate(plain_text, CLAUSE, ""), "[ \n]")


def notices(words: Column) -> Column:
    """All places of a plain text that may state a licence: its name and version, and the clause that leads to the name.

    The name is empty where a licence text begins.
    """
    parts = F.split(F.regexp_replace(words, F.lit(NOTICE), F.lit("\u0003$1\u0004$2\u0004$3\u0004$4\u0004")), "\u0003")

    def notice(part: Column, before: Column) -> Column:
        found = F.split(part, "\u0004")
        lead = F.concat(F.element_at(F.split(before, "\u0004"), -1), found[0])
        version = F.when(found[3] != "", found[3]).otherwise(found[1])
        return F.struct(found[2].alias("name"), version.alias("version"), F.regexp_extract(lead, r"[^\n\x02]*$", 0).alias("lead"))

    return F.transform(F.slice(parts, 2, F.greatest(F.size(parts) - 1, F.lit(0))), lambda part, i: notice(part, F.get(parts, i)))


def tagged(text: Column) -> Column:
    """The licence of the text's first SPDX tag, or null."""
    tag = F.regexp_replace(F.regexp_extract(text, r"(?i)SPDX-License-Identifier:[ \t]*\(*([A-Za-z0-9.+-]*[A-Za-z0-9+])", 1), r"-only$|-or-later$|\+$", "")
    return F.when(tag != "", tag)


def identifier(name: Column, version: Column) -> tuple[Column, Column]:
    """The identifier of a licence named in plain words, or null, and whether its kind is left open, as in "BSD license".

    Versions that a notice leaves out are left out here too.
    """
    version = F.when(version.rlike("^[0-9]$"), F.concat(version, F.lit(".0"))).otherwise(version)

    def numbered(license: str | Column, default: str = "") -> Column:
        license = F.lit(license) if isinstance(license, str) else license
        return F.concat_ws("-", license, F.when(version != "", version).otherwise(F.lit(default or None)))

    def part(pattern: str, put: str) -> Column:
        return F.when(name.rlike(pattern), F.lit(put)).otherwise(F.lit(""))

    commons = F.concat(F.lit("CC-BY"), part(r"\bnc\b|commercial", "-NC"), part(r"\bnd\b|deriv", "-ND"), part(r"\bsa\b|alike", "-SA"))
    clauses = F.regexp_extract(name, "[0-4]", 0)
    kinds = [
        ("affero|agpl", numbered("AGPL", "3.0")), ("lesser|library|lgpl", numbered("LGPL")), ("general public|gpl", numbered("GPL")), ("documentation|gfdl", numbered("GFDL")),
        ("apache", numbered("Apache", "2.0")), ("mozilla|mpl", numbered("MPL", "2.0")), ("eclipse|epl", numbered("EPL", "2.0")), ("cc0|zero", F.lit("CC0-1.0")),
        ("^creative|^cc|^attribution", numbered(commons)), ("0bsd|0 clause", F.lit("0BSD")), ("simplified", F.lit("BSD-2-Clause")),
        ("bsd", F.concat(F.lit("BSD-"), F.when(clauses != "", clauses).otherwise("3"), F.lit("-Clause"))), ("mit|expat", F.lit("MIT")), ("isc", F.lit("ISC")), ("zlib", F.lit("Zlib")),
        ("unlicen", F.lit("Unlicense")), ("boost", F.lit("BSL-1.0")), ("artistic", numbered("Artistic")), ("open font", numbered("OFL", "1.1")),
    ]
    found = F.when(name == "", None)
    for pattern, license in kinds:
        found = found.when(name.rlike(pattern), license)
    return found, name.rlike("bsd") & ~name.rlike("[0-4]|simplified|new|modified|revised")


def _runs(words: Column) -> Column:
    """Distinct runs of three words, hashed. `words` must be a stored column, or it is computed again for each run."""
    starts = F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(1)))
    return F.array_distinct(F.transform(starts, lambda x, i: F.xxhash64(x, F.get(words, i + 1), F.get(words, i + 2))))


def scored(texts: DataFrame, known: DataFrame, covered: float = COVERED, runs: Callable[[Column], Column] = _runs) -> DataFrame:
    """Per key of `texts` (columns key, words): the template of the greatest TF-IDF cosine among those of which it holds enough.

    Terms are runs of three words, or what `runs` makes of the words. Runs that are in no template don't count, so a licence is found inside a longer text too.
    """
    count = known.count()
    known = settled(known.select(F.monotonically_increasing_id().alias("n"), "license", _words(plain(F.col("text"))).alias("words")))
    terms = known.select("n", "license", F.explode(runs(F.col("words"))).alias("term"))
    weights = terms.groupBy("term").agg((F.log(1 + count / F.count("*")) ** 2).alias("weight"))
    terms = terms.join(weights, "term")
    whole = terms.groupBy("n").agg(F.sum("weight").alias("whole"))
    vectors = _small(terms.join(whole, "n").groupBy("term", "weight").agg(F.collect_list(F.struct("n", "license", "whole")).alias("templates")))
    own = settled(texts.select("key", F.explode(runs(F.col("words"))).alias("term")).join(vectors, "term"))
    sizes = own.groupBy("key").agg(F.sum("weight").alias("size"))
    held = own.select("key", "weight", F.inline("templates")).groupBy("key", "n", "license", "whole").agg(F.sum("weight").alias("held")).where(F.col("held") >= covered * F.col("whole"))
    score = F.col("held") / F.sqrt(F.col("size") * F.col("whole"))
    best = held.join(sizes, "key").groupBy("key").agg(F.max(F.struct(score.alias("score"), "license")).alias("best"))
    return best.select("key", "best.license", "best.score")


def stated_first(texts: DataFrame) -> DataFrame:
    """Per key of `texts` (columns key, plain): the first notice that states a licence, as columns named, open and score.

    Whether a notice states or denies is up to the wording of the greatest TF-IDF cosine to the clause before the name.
    Keys whose first such notice is the beginning of a licence text have no name.
    """
    spark = texts.sparkSession
    known = sorted({x for _, wording in WORDINGS for x in wording.split()})
    found = texts.select("key", F.posexplode(notices(F.col("plain"))).alias("place", "notice"))
    lead = F.array_sort(F.array_intersect(F.split(F.concat("notice.lead", F.lit(" name")), " "), F.array(*map(F.lit, known))))
    found = settled(found.select("key", "place", "notice.name", "notice.version", F.array_join(lead, " ").alias("lead")))
    leads = found.select("lead").distinct().select(F.col("lead").alias("key"), F.split("lead", " ").alias("words"))
    nearest = scored(leads, spark.createDataFrame(WORDINGS, "license string, text string"), 0, F.array_distinct)
    nearest = _small(nearest.select(F.col("key").alias("lead"), F.col("license").alias("says"), F.round("score", 9).alias("score")))
    license, open_kind = identifier(F.col("name"), F.col("version"))
    stating = found.join(nearest, "lead").where("says = 'stated' or name = ''").select("key", "place", license.alias("named"), open_kind.alias("open"), "score")
    return stating.groupBy("key").agg(F.min_by(F.struct("named", "open", "score"), "place").alias("first")).select("key", "first.*")


def directories(path: Column) -> Column:
    """The directories that hold a path, the nearest first; the last is the root, an empty string."""
    steps = F.split(F.regexp_replace(path, "/+[^/]*$|^[^/]*$", ""), "/+")
    return F.transform(F.sequence(F.size(steps), F.lit(0), F.lit(-1)), lambda n: F.array_join(F.slice(steps, 1, n), "/"))


def file_licenses(files: DataFrame, known: DataFrame, path: Column, text: Column, directory_notice: Column | None = None) -> DataFrame:
    """The files with a column `license`: id, score, and source, which is stated, inherited or null.

    A file states the licence of its SPDX tag, with a score of 1, or else of its first notice, heading or link whose
    wording is closer to a statement than to a denial; see `stated_first`. If it names none, or only a family, its whole text
    is compared with the templates in `known`.
    Files with a licence file's name, or with `directory_notice`, speak for their directory as well. A file that
    states none inherits from the nearest directory above it that has one, the closest notice there, then the
    last by identifier. Null paths and texts state and inherit nothing. Rows equal in path and text get equal results.
    Only built-in functions run.
    """
    text = F.coalesce(text, F.lit(""))
    rows = files.withColumn("_file", F.struct(F.xxhash64(path, text).alias("key"), path.alias("path"), F.element_at(directories(path), 1).alias("directory")))
    speaks = F.coalesce(path.rlike(NOTICE_FILE), F.lit(False)) | (F.coalesce(directory_notice, F.lit(False)) if directory_notice is not None else F.lit(False))
    found = settled(rows.where(text.rlike(HINT)).select("_file.key", "_file.directory", speaks.alias("speaks"), text.alias("text"), plain(text).alias("plain")))
    tag = tagged(F.col("text"))
    first = stated_first(found.where(tag.isNull()).select("key", "plain").dropDuplicates(["key"]))
    found = found.select("key", "directory", "speaks", tag.alias("tag"), _words(F.col("plain")).alias("words")).join(first, "key", "left")
    found = settled(found.select("key", "directory", "speaks", "words", F.coalesce("tag", "named").alias("named"), (F.col("tag").isNull() & F.col("open")).alias("open"), F.when(F.col("tag").isNotNull(), 1.0).otherwise(F.col("score")).alias("stated")))
    unnamed = found.where("named is null or open").groupBy("key").agg(F.first("words").alias("words"))
    compared = _small(scored(unnamed, known))
    matched = found.drop("words").join(compared, "key", "left").select("key", "directory", "speaks", F.coalesce("license", "named").alias("license"), F.coalesce("score", "stated").alias("score")).where("license is not null")
    best = F.max(F.struct("score", "license")).alias("best")
    stated = _small(matched.groupBy("key").agg(best))
    own = matched.where("speaks and directory is not null").groupBy("directory").agg(best)
    above = rows.select("_file.directory").where("directory is not null").distinct()
    above = above.select("directory", F.posexplode(F.array_union(F.array("directory"), directories(F.concat("directory", F.lit("/x"))))).alias("steps", "from"))
    inherited = above.join(own.withColumnRenamed("directory", "from"), "from").groupBy("directory").agg(F.min_by("best", "steps").alias("above"))
    out = rows.withColumns({"_key": F.col("_file.key"), "_directory": F.col("_file.directory")})
    out = out.join(stated.select(F.col("key").alias("_key"), F.col("best").alias("_stated")), "_key", "left")
    out = out.join(_small(inherited.select(F.col("directory").alias("_directory"), F.col("above").alias("_above"))), "_directory", "left")
    taken = F.coalesce("_stated", "_above")
    source = F.when(F.col("_stated").isNotNull(), "stated").when(F.col("_above").isNotNull(), "inherited")
    return out.withColumn("license", F.struct(taken["license"].alias("id"), taken["score"].alias("score"), source.alias("source"))).drop("_file", "_key", "_directory", "_stated", "_above")
