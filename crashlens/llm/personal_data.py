"""Personal data: patterns propose spans, checksums confirm them, nearby words adjust the score.

E-mail addresses, IP addresses, card numbers that pass Luhn's check and phone numbers are
always reported.  Bank accounts (IBAN, modulo 97) and social security numbers are reported
when their score, from checksum and context words, is high enough.  All work is column
expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.llm.spans import SPAN, bound, find_spans, in_blocks

# Possessive quantifiers and a fixed start keep matching linear on long runs of one class.
EMAIL = (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[\x20-]?+[0-9]){13,}+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
# Characters of a bank account number (IBAN) in each country.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
    26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HU LB NI PL SV", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU",
}
IBAN = (r"(?<![A-Za-z0-9])(?=[A-Z]{2}[0-9]{2})(?:"
        + "|".join(rf"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{length - 4}}}" for length, countries in IBAN_LENGTHS.items())
        + r")(?![A-Za-z0-9])")
SOCIAL_SECURITY = r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"

CONTEXT = 40  # characters before and after a span in which context words count
REPORTED = 0.5


@dataclass(frozen=True)
class Kind:
    """A kind's score by its form (and checksum) alone, and the words nearby that raise it by 0.3."""

    score: float
    words: str


KINDS = {
    "email": Kind(0.9, "mail|contact|write to"),
    "ip": Kind(0.6, "ip|address|host|server|login"),
    "card": Kind(0.7, "card|visa|mastercard|amex|credit|debit|payment"),
    "phone": Kind(0.6, "phone|tel|call|mobile|cell|fax|contact"),
    "iban": Kind(0.7, "iban|bank|account|transfer|konto|compte|cuenta"),
    "ssn": Kind(0.3, "ssn|social security|taxpayer"),
}
BASE_KINDS = ("email", "ip", "card", "phone")


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn(digits: Column) -> Column:
    """Whether a string of digits passes Luhn's check: from the right, every second digit counts double."""
    def add(sum_: Column, i: Column) -> Column:
        digit = F.substring(digits, F.length(digits) - i, F.lit(1)).cast("int")
        return sum_ + F.when(i % 2 == 0, digit).when(digit > 4, 2 * digit - 9).otherwise(2 * digit)

    places = F.sequence(F.lit(0), F.greatest(F.length(digits) - 1, F.lit(0)))
    return F.aggregate(places, F.lit(0), add) % 10 == 0


def mod97(account: Column) -> Column:
    """Whether an account number leaves 1 modulo 97, its first four characters moved to the end."""
    plain = F.replace(account, F.lit(" "), F.lit(""))
    moved = F.concat(F.substring(plain, 5, 40), F.substring(plain, 1, 4))

    def add(rest: Column, i: Column) -> Column:
        value = F.instr(F.lit("0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"), F.substring(moved, i, F.lit(1))) - 1
        return F.when(value < 10, rest * 10 + value).otherwise(rest * 100 + value) % 97

    return F.aggregate(F.sequence(F.lit(1), F.greatest(F.length(moved), F.lit(1))), F.lit(0), add) == 1


def _is_ip(value: Column) -> Column:
    part = "0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
    return value.rlike(rf"^{part}(\.{part}){{3}}$")


def find_personal_data(documents: DataFrame) -> DataFrame:
    """Add to every document ``patterns``, its base spans, and ``personal``, all reported spans.

    ``personal`` has (start, rank, end, kind, value, score), sorted by start, then in the order
    of KINDS.  The base kinds are always reported, whatever their score.  A NULL or empty text
    has none.  Repeated rows get equal spans; other columns pass through, unless they have
    these names.
    """
    text = F.coalesce("text", F.lit(""))
    length = lambda value: F.length(_digits(value))
    base = F.array_sort(F.concat(
        find_spans(text, "email", 0, EMAIL), find_spans(text, "ip", 1, IP, passes=_is_ip),
        find_spans(text, "card", 2, CARD, passes=lambda v: length(v).between(14, 19) & luhn(_digits(v))),
        find_spans(text, "phone", 3, PHONE, passes=lambda v: length(v).between(10, 15))))
    more = F.concat(find_spans(text, "iban", 4, IBAN, passes=mod97), find_spans(text, "ssn", 5, SOCIAL_SECURITY))

    def scored(span: Column, stretch: Column, first: Column) -> Column:
        """The span with its score, by the words around it in a stretch of text that begins at ``first``."""
        start = F.greatest(span["start"] - CONTEXT, F.lit(0))
        near = F.lower(F.concat(F.substring(stretch, start - first + 1, span["start"] - start), F.lit(" "),
                                F.substring(stretch, span["end"] - first + 1, F.lit(CONTEXT))))
        score = F.lit(0.0)
        for kind, rule in KINDS.items():
            raised = F.when(near.rlike(rf"\b({rule.words})"), min(1.0, rule.score + 0.3)).otherwise(rule.score)
            score = F.when(span["kind"] == kind, raised).otherwise(score)
        return F.struct(*(span[c].alias(c) for c in ("start", "rank", "end", "kind", "value")), score.alias("score"))

    def scored_block(block: Column) -> Column:
        first = F.greatest(F.array_min(F.transform(block, lambda s: s["start"])) - CONTEXT, F.lit(0))
        until = F.array_max(F.transform(block, lambda s: s["end"])) + CONTEXT
        return bound(F.struct(first.alias("first"), F.substring(text, first + 1, until - first).alias("text")),
                     lambda stretch: F.transform(block, lambda span: scored(span, stretch["text"], stretch["first"])))

    every = bound(F.array_sort(F.concat("patterns", more)), lambda spans: F.flatten(F.transform(in_blocks(spans), scored_block)))
    reported = F.filter(every, lambda s: s["kind"].isin(*BASE_KINDS) | (s["score"] >= REPORTED))
    return documents.withColumn("patterns", base.cast(f"array<{SPAN}>")).withColumn("personal", reported)
