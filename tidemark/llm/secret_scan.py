"""Secrets in texts: patterns that stand alone, and weak candidates that complementary parts confirm."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.shared import unused

#: Kinds in the order in which spans of equal start are listed. A match of group 2 under 6 characters is passed over.
ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = "AKIA[A-Z0-9]{16,}"
HEX = "[0-9a-f]{24,}"
#: Parts of a credential besides the secret: who logs in, and where.
IDENTIFIER = r"""(?i:\b(?:user(?:_?name)?|login|client_?id|account(?:_?id)?|access_?key(?:_?id)?))["']?\x20*[:=]\x20*["']?[A-Za-z0-9@._-]{3}"""
ENDPOINT = r"\b(?:https?|postgres(?:ql)?|mysql|mongodb|redis|amqps?|s3|ftp)://[A-Za-z0-9]"
#: A weak candidate for a secret: 20 characters or more without a space, with a digit, a capital and a small letter.
OPAQUE = "(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[a-z0-9+/_-]*[A-Z])(?=[A-Z0-9+/_-]*[a-z])[A-Za-z0-9+/_-]{20,}"
#: A scope ends at an empty line.
SCOPE_END = r"\n[ \t\r]*\n"

SPANS = "array<struct<start:int,end:int,kind:string>>"
#: Matches gathered in one list before it joins the others.
BLOCK = 256


def _walk(text: Column, pattern: str, spans_of: Callable[[Column, Column, Column, Column], Column], group: int = 0) -> Column:
    """Joins what `spans_of` makes of each match: the text before it, where that starts, the match, and its group's size."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    measured = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("before"), found.alias("match"), measured.alias("measured"))
    none = F.array().cast(SPANS)

    def add(state: Column, part: Column) -> Column:
        match = F.coalesce(part["match"], F.lit(""))
        new = spans_of(part["before"], state["at"], match, F.length(part["measured"]))
        end = state["at"] + F.length(part["before"]) + F.length(match)
        return F.struct(end.alias("at"), F.when(F.size(new) > 0, F.concat(state["spans"], new)).otherwise(state["spans"]).alias("spans"))

    def walk(every: Column) -> Column:
        """Goes through the parts in blocks, since adding to a list copies it."""

        def block(done: Column, k: Column) -> Column:
            first = F.struct(F.element_at(done, -1)["at"].alias("at"), none.alias("spans"))
            return F.concat(done, F.array(F.aggregate(F.slice(every, k * BLOCK + 1, BLOCK), first, add)))

        start = F.array(F.struct(F.lit(0).alias("at"), none.alias("spans")))
        blocks = F.sequence(F.lit(0), F.floor((F.size(every) - 1) / BLOCK).cast("int"))
        return F.aggregate(blocks, start, block, lambda done: F.flatten(done["spans"]))

    return F.transform(F.array(parts), walk)[0]  # the parts are computed once


def _span(start: Column, end: Column, kind: str) -> Column:
    return F.struct(start.cast("int").alias("start"), end.cast("int").alias("end"), F.lit(kind).alias("kind"))


def matches(text: Column, pattern: str, kind: str, group: int = 0, least: int = 1) -> Column:
    """The non-overlapping matches from the left whose group has `least` characters: start, end and kind."""

    def span(before: Column, at: Column, match: Column, measured: Column) -> Column:
        start = at + F.length(before)
        none = F.array().cast(SPANS)
        return F.when(measured >= least, F.array(_span(start, start + F.length(match), kind))).otherwise(none)

    return F.when(text.rlike(pattern), _walk(text, pattern, span, group)).otherwise(F.array().cast(SPANS))


def linked_secrets(text: Column) -> Column:
    """Weak candidates whose scope holds the other parts of a credential: an identifier or an endpoint."""

    def spans(scope: Column, at: Column, _match: Column, _measured: Column) -> Column:
        complete = scope.rlike(OPAQUE) & (scope.rlike(IDENTIFIER) | scope.rlike(ENDPOINT) | scope.rlike(ACCESS))
        found = F.transform(matches(scope, OPAQUE, "linked"), lambda x: _span(x["start"] + at, x["end"] + at, "linked"))
        return F.when(complete, found).otherwise(F.array().cast(SPANS))

    return F.when(text.rlike(OPAQUE), _walk(text, SCOPE_END, spans)).otherwise(F.array().cast(SPANS))


def secrets(documents: DataFrame, text_column: str = "text", into: str = "secrets") -> DataFrame:
    """The documents with a column `into`: structs of start, end and kind, by start and then kind.

    Places count code points from 0, ends are exclusive. Kinds are assign (a value given to a password, secret,
    token or key), access (an access key id), hex (24 digits or more) and linked: an opaque string
    that stands in one scope, up to an empty line, with an identifier or an endpoint, and in no other span. Null and
    empty texts have none. Rows are independent: nothing is shuffled, and only built-in functions run. A column named like
    `into` is replaced; all others stay.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    base, linked = unused(documents, "base_spans"), unused(documents, "linked_spans")
    out = documents.withColumn(
        base, F.concat(matches(text, ASSIGN, "assign", 2, 6), matches(text, ACCESS, "access"), matches(text, HEX, "hex"))
    ).withColumn(linked, linked_secrets(text))
    alone = F.filter(linked, lambda x: ~F.exists(base, lambda y: (x["start"] < y["end"]) & (y["start"] < x["end"])))
    order = F.array(*map(F.lit, ("assign", "access", "hex", "linked")))
    keyed = F.transform(F.concat(base, alone), lambda x: F.struct(x["start"], F.array_position(order, x["kind"]).alias("rank"), x["end"], x["kind"]))
    listed = F.transform(F.array_sort(keyed), lambda x: F.struct(x["start"], x["end"], x["kind"]))
    return out.withColumn(into, listed).drop(base, linked)


def span_text(spans: Column) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"].cast("string"), x["end"].cast("string"))), ",")


def without_secrets(documents: DataFrame, text_column: str = "text", mark: str = "[secret]") -> DataFrame:
    """The documents with every found span replaced by `mark`; other texts and all columns as given."""
    into = unused(documents, "secrets")
    found = secrets(documents, text_column, into)
    text, first = F.col(text_column), F.struct(F.lit(0).alias("at"), F.lit("").alias("done"))

    def add(state: Column, x: Column) -> Column:
        size = F.greatest(x["start"] - state["at"], F.lit(0))
        new = F.concat(state["done"], F.substring(text, state["at"] + 1, size), F.when(x["start"] >= state["at"], F.lit(mark)).otherwise(F.lit("")))
        return F.struct(F.greatest(x["end"], state["at"]).alias("at"), new.alias("done"))

    clean = F.aggregate(into, first, add, lambda s: F.concat(s["done"], F.substring(text, s["at"] + 1, F.length(text))))
    return found.withColumn(text_column, F.when(F.size(into) > 0, clean).otherwise(text)).drop(into)
