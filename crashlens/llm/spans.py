"""Spans of text found by patterns, as column expressions.

A span is a struct (start, rank, end, kind, value): code points from the text's start, end
exclusive, and the rank of its kind, so that spans sort by place, then by kind.

Spark finds a place in a text by reading it from the start, and copies an array to add to it.
Long texts and long lists are therefore handled in blocks, which keeps the time in proportion
to their length.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK = 128  # spans handled together
SPAN = "struct<start:int,rank:int,end:int,kind:string,value:string>"


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is worked out once, however often it is used."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def in_blocks(items: Column) -> Column:
    """An array cut into arrays of BLOCK elements."""
    return F.transform(F.sequence(F.lit(0), F.greatest(F.size(items) - 1, F.lit(0)), F.lit(BLOCK)), lambda i: F.slice(items, i + 1, F.lit(BLOCK)))


def find_spans(text: Column, kind: str, rank: int, pattern: str, *, group: int = 0,
               passes: Callable[[Column], Column] | None = None) -> Column:
    """The pattern's matches from left to right, without overlaps.

    ``value`` is the match's ``group``; matches whose value fails ``passes`` are dropped after
    matching, so they still take up their text.  Splitting the text at the pattern gives the
    gaps between matches, and their lengths give the positions.
    """
    none = F.array().cast(f"array<{SPAN}>")
    begin = F.struct(F.lit(0).alias("at"), none.alias("found"))
    parts = F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"))

    def span(start: Column, end: Column, value: Column) -> Column:
        return F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"), value.alias("value"))

    def place(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["match"]), F.lit(0))
        return F.struct(end.alias("at"), F.when(part["match"].isNull(), state["found"]).otherwise(
            F.concat(state["found"], F.array(span(start, end, part["value"])))).alias("found"))

    def join(state: Column, block: Column) -> Column:
        moved = F.transform(block["found"], lambda s: span(state["at"] + s["start"], state["at"] + s["end"], s["value"]))
        return F.struct((state["at"] + block["at"]).alias("at"), F.concat(state["found"], moved).alias("found"))

    blocks = bound(parts, lambda known: F.transform(in_blocks(known), lambda block: F.aggregate(block, begin, place)))
    found = F.aggregate(blocks, begin, join, lambda state: state["found"])
    if passes is not None:
        found = F.filter(found, lambda span: passes(span["value"]))
    return F.when(text.rlike(pattern), found).otherwise(none)


def without_matches(text: Column, pattern: str) -> Column:
    """The text with spaces in place of every character that the pattern matches."""
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"))
    blanked = F.transform(parts, lambda p: F.concat(p["gap"], F.repeat(F.lit(" "), F.coalesce(F.length(p["match"]), F.lit(0)))))
    return F.when(text.rlike(pattern), F.array_join(blanked, "")).otherwise(text)


def listed(spans: str) -> Column:
    """Sorted spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def number_of(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def masked(text: Column, spans: Column) -> Column:
    """The text with each sorted span, or run of overlapping spans, replaced by its kind in brackets."""
    def of_block(state: Column, block: Column) -> Column:
        """Add the text up to the block's last end; its spans are looked up in that stretch alone."""
        first = state["at"]

        def replace(own: Column, span: Column, stretch: Column) -> Column:
            gap = F.substring(stretch, own["at"] - first + 1, span["start"] - own["at"])
            return F.struct(
                F.greatest(own["at"], span["end"]).alias("at"),
                F.when(span["start"] >= own["at"], F.concat(own["out"], gap, F.lit("["), span["kind"], F.lit("]")))
                .otherwise(own["out"]).alias("out"))

        until = F.array_max(F.transform(block, lambda s: s["end"]))
        begin = F.struct(first.alias("at"), F.lit("").alias("out"))
        return bound(F.substring(text, first + 1, until - first), lambda stretch: bound(
            F.aggregate(block, begin, lambda own, span: replace(own, span, stretch)),
            lambda done: F.struct(done["at"].alias("at"), F.concat(state["out"], F.array(done["out"])).alias("out"))))

    begin = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out"))
    rest = lambda state: F.concat(F.array_join(state["out"], ""), F.substring(text, state["at"] + 1, F.length(text)))
    return F.when(F.size(spans) > 0, F.aggregate(in_blocks(spans), begin, of_block, rest)).otherwise(text)
