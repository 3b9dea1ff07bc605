"""Secret scans: known credential forms, and strings whose characters look random.

Three patterns find assigned passwords and keys, cloud access keys and long hexadecimal
strings.  Other long strings are candidates: the Shannon entropy of a sliding window,
updated by the counts of the character that enters and the one that leaves, is compared
with a threshold for the string's character class.  An allow-list of harmless forms
suppresses candidates, never pattern matches.  All work is column expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.llm.spans import SPAN, bound, find_spans, masked, without_matches

ASSIGNED = (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS_KEY = r"AKIA[A-Z0-9]{14,}+"
HEXADECIMAL = r"[0-9a-f]{16,}+"
KNOWN = rf"{ASSIGNED[:-2]}{{12,}}+)|{ACCESS_KEY}|{HEXADECIMAL}"
# A whole run of token characters that has both a letter and a digit.
CANDIDATE = (r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])(?=[0-9+/_-]*+[A-Za-z])[A-Za-z0-9+/_-]{20,}+")
WINDOW = 20
PIECE = 100  # characters whose windows are searched together
# Bits per character that the window must reach, by character class.
HEXADECIMAL_BITS = 3.1
MIXED_BITS = 3.8
# Forms that look random and are no secret: UUIDs, digests that name their algorithm,
# placeholders, and runs of the alphabet or of digits.
ALLOWED = (
    r"(?i)^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$|^(sha[0-9]+|md5)-|example|sample|placeholder|dummy|changeme"
    r"|x{6}|0{6}|abcdef|ghijkl|mnopqr|uvwxyz|012345|123456"
)


def _pieces(value: Column, width: int) -> Column:
    """The value in pieces that begin with the last characters of the one before, so that every
    window lies in a piece and no piece is long."""
    def widened(pieces: Column) -> Column:
        return F.transform(pieces, lambda piece, i: F.concat(
            F.when(i > 0, F.right(F.get(pieces, i - 1), F.lit(width - 1))).otherwise(""), piece))

    return bound(F.regexp_extract_all(value, F.lit(f"(?s).{{1,{PIECE}}}"), F.lit(0)), widened)


def window_entropy(value: Column, width: int = WINDOW) -> Column:
    """The largest Shannon entropy, in bits per character, of any ``width`` characters in a row;
    0 for a shorter value."""
    return F.coalesce(F.array_max(F.transform(_pieces(value, width), lambda piece: _piece_entropy(piece, width))), F.lit(0.0))


def _piece_entropy(value: Column, width: int) -> Column:
    """The largest entropy of a window in a short text.

    The sum of n log n over the window's character counts changes only by the character that
    enters and the one that leaves.
    """
    weigh = F.array(*(F.lit(n * math.log2(n) if n else 0.0) for n in range(width + 2)))
    count = lambda piece, letter: F.length(piece) - F.length(F.replace(piece, letter, F.lit("")))

    def slide(state: Column, i: Column) -> Column:  # i: the entering character, from 1
        before = F.substring(value, F.greatest(i - width, F.lit(1)), F.least(i - 1, F.lit(width)))
        entering, leaving = F.substring(value, i, F.lit(1)), F.substring(value, i - width, F.lit(1))
        n = count(before, entering)
        total = state["total"] + weigh[n + 1] - weigh[n]
        m = count(F.concat(before, entering), leaving)
        total = F.when(i > width, total + weigh[m - 1] - weigh[m]).otherwise(total)
        bits = F.when(i >= width, math.log2(width) - total / width).otherwise(0.0)
        return F.struct(total.alias("total"), F.greatest(state["most"], bits).alias("most"))

    begin = F.struct(F.lit(0.0).alias("total"), F.lit(0.0).alias("most"))
    return F.aggregate(F.sequence(F.lit(1), F.greatest(F.length(value), F.lit(1))), begin, slide, lambda s: s["most"])


def _looks_random(value: Column) -> Column:
    bits = F.when(value.rlike("^[0-9a-fA-F]+$"), HEXADECIMAL_BITS).otherwise(MIXED_BITS)
    # the search ends at the first piece that is random enough
    return ~value.rlike(ALLOWED) & F.exists(_pieces(value, WINDOW), lambda piece: _piece_entropy(piece, WINDOW) >= bits)


def find_secrets(documents: DataFrame) -> DataFrame:
    """Add to every document ``patterns``, the spans of known forms, and ``secrets``, all spans.

    Spans are sorted by start, then in the order assign, access, hex, entropy.  What a known form
    covers isn't searched again for its entropy, but the rest of the string is.  A NULL or empty
    text has none.  Repeated rows get equal spans; other columns pass through, unless they have
    these names.  Time grows in proportion to the text, however long it or a string in it is.
    """
    text = F.coalesce("text", F.lit(""))
    patterns = F.array_sort(F.concat(
        find_spans(text, "assign", 0, ASSIGNED, group=1, passes=lambda value: F.length(value) >= 12),
        find_spans(text, "access", 1, ACCESS_KEY), find_spans(text, "hex", 2, HEXADECIMAL)))
    random = bound(without_matches(text, KNOWN), lambda rest: find_spans(rest, "entropy", 3, CANDIDATE, passes=_looks_random))
    return documents.withColumn("patterns", patterns).withColumn(
        "secrets", F.array_sort(F.concat("patterns", random)).cast(f"array<{SPAN}>"))


def without_secrets(documents: DataFrame) -> DataFrame:
    """The documents with every secret replaced by its kind in brackets."""
    found = find_secrets(documents.select(F.struct("*").alias("_row"), "text"))
    return found.select(*(
        masked(F.col("text"), F.col("secrets")).alias("text") if c == "text" else F.col("_row")[c].alias(c)
        for c in documents.columns))
