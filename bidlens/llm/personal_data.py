"""Find personal data in texts with regular expressions, checksums and context.

Expressions propose spans; checks confirm them: value ranges for IP addresses,
the Luhn sum for card numbers, length by country and mod 97 for IBANs, and digit counts for phone
numbers.  Every confirmed span has a score, raised by telling words in the
40 characters before it (``phone``, ``card``, ``iban`` ...).  National phone numbers without
a country code are kept only if such a word stands there.

All work is done by built-in SQL functions.  Offsets count code points from 0
and the end is exclusive.  Null text has no spans.  The expressions use
possessive repeats, so that they take linear time and no deep stack on very
long runs of letters or digits.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

_CONTEXT = 40
#: Countries by the number of characters of their IBANs.
_IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC",
    32: "LC", 33: "RU"}
_IBAN = "|".join(rf"(?:{c.replace(' ', '|')})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{n - 4}}}" for n, c in _IBAN_COUNTRIES.items())
#: What may stand before a match: the end of the match before, or a character that cannot belong to it.
_FRESH = r"(?:\G|(?<![{}]))"


@dataclass(frozen=True)
class Kind:
    """A kind of personal data: its expression, its check and the words that support it.

    ``needs`` is a plain expression that every text with a match satisfies; it
    is quick to test and most texts end there.
    """

    name: str
    needs: str
    pattern: str
    words: str
    base_score: float
    needs_words: bool = False


KINDS = [
    Kind("email", r"@", _FRESH.format("A-Za-z0-9._%+-") + r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "mail|contact", 0.9),
    Kind("ip", r"[0-9]\.[0-9]", _FRESH.format("0-9") + r"[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", "ip|address|host|server", 0.6),
    Kind("card", r"[0-9]{2}|[0-9][\x20-][0-9]", r"[0-9](?:[\x20-]?[0-9])++", "card|visa|credit|payment", 0.8),
    Kind("phone", r"\+[0-9]", r"\+[0-9][\x20().0-9-]+[0-9]", "phone|tel|call|fax|mobile", 0.7),
    Kind("iban", r"[A-Z]{2}[0-9]{2}", rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{_IBAN})(?![A-Za-z0-9])", "iban|account|bank|konto|compte|cuenta", 0.9),
    Kind("local_phone", r"[0-9]{3}[\x20.-][0-9]{3}", r"(?<![0-9+().-])(?<![0-9][\x20.-])\(?[0-9]{2,4}\)?[\x20.-][0-9]{3,4}[\x20.-][0-9]{3,4}(?![0-9.-]|\x20[0-9])", "phone|tel|call|fax|mobile", 0.3, True),
]
MIN_SCORE = 0.5


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _characters(value: Column) -> Column:
    return F.split(value, "")


def luhn_valid(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn sum."""
    def add(state: Column, c: Column) -> Column:
        digit = c.cast("int") * F.when(state["double"], 2).otherwise(1)
        return F.struct((state["sum"] + digit - F.when(digit > 9, 9).otherwise(0)).alias("sum"), (~state["double"]).alias("double"))

    start = F.struct(F.lit(0).alias("sum"), F.lit(False).alias("double"))
    return F.aggregate(_characters(F.reverse(digits)), start, add, lambda s: s["sum"] % 10 == 0)


def iban_valid(value: Column) -> Column:
    """Whether an IBAN, spaces allowed, leaves 1 modulo 97."""
    compact = F.replace(value, F.lit(" "), F.lit(""))
    moved = F.concat(F.substr(compact, F.lit(5)), F.substring(compact, 1, 4))

    def add(rest: Column, c: Column) -> Column:
        return F.when(c.rlike("[0-9]"), rest * 10 + c.cast("int")).otherwise(rest * 100 + F.ascii(c) - 55) % 97

    return F.aggregate(_characters(moved), F.lit(0), add, lambda r: r == 1)


def _confirmed(kind: str, value: Column) -> Column:
    digits = _digits(value)
    if kind == "ip":
        part = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
        return value.rlike(rf"^{part}(?:\.{part}){{3}}\z")
    if kind == "card":
        return F.when(F.length(digits).between(13, 19), luhn_valid(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    if kind == "iban":
        return iban_valid(value)
    return F.lit(True)


def _spans(text: Column, kind: Kind) -> Column:
    """All matches of one kind with their offsets and scores, checked, in order."""
    pattern = F.lit(kind.pattern)
    matches, between = F.regexp_extract_all(text, pattern, 0), F.split(text, kind.pattern, -1)

    def place(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["before"])
        end = start + F.length(pair["value"])
        before = F.right(F.concat(state["context"], F.right(pair["before"], F.lit(_CONTEXT))), F.lit(_CONTEXT))
        near = F.lower(before)
        span = F.struct(F.lit(kind.name).alias("kind"), start.alias("start"), end.alias("end"),
                        F.least(F.lit(1.0), F.lit(kind.base_score) + F.when(near.rlike(kind.words), 0.3).otherwise(0.0)).alias("score"))
        keep = _confirmed(kind.name, pair["value"])
        if kind.needs_words:
            keep = keep & (span["score"] >= MIN_SCORE)
        context = F.right(F.concat(before, F.right(pair["value"], F.lit(_CONTEXT))), F.lit(_CONTEXT))
        return F.struct(end.alias("at"), context.alias("context"), F.when(keep, F.array_append(state["found"], span)).otherwise(state["found"]).alias("found"))

    empty = F.from_json(F.lit("[]"), "array<struct<kind: string, start: int, end: int, score: double>>")
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("context"), empty.alias("found"))
    pairs = F.arrays_zip(F.slice(between, F.lit(1), F.size(matches)).alias("before"), matches.alias("value"))
    return F.when(text.rlike(kind.needs), F.aggregate(pairs, start, place, lambda s: s["found"])).otherwise(empty)


def find_personal_data(text: Column) -> dict[str, Column]:
    """One array of ``(kind, start, end, score)`` for each kind, by its name."""
    whole = F.coalesce(text, F.lit(""))
    return {kind.name: _spans(whole, kind) for kind in KINDS}
