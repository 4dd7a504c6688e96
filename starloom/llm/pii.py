"""Personal data in texts: patterns propose spans, checksums confirm them, and words nearby adjust the score.

Four kinds are reported wherever they stand: e-mail addresses, IPv4 addresses,
card numbers that pass the Luhn check, and international phone numbers. Three
weaker kinds need more evidence: bank accounts (IBAN) must have their country's
length and pass the mod-97 check, while shorter card numbers and national phone numbers are reported only
with a telling word close before them.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.spans import Span, count_kind, of_kinds, span_list, with_spans
from starloom.sources.tables import read_table

#: Kinds that are always reported, and those that need a checksum or a word nearby, in order of output.
BASE_KINDS = ("email", "ip", "card", "phone")
ADDED_KINDS = ("iban", "short_card", "local_phone")

# Possessive runs and the look behind keep the search linear in long runs of one kind of character.
_AT = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_DIGITS = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"(?<![A-Za-z0-9])([A-Z]{2})[0-9]{2}(?= ?[A-Z0-9])")

#: Characters of an account number in each country that has them.
IBAN_LENGTHS = {
    country: length
    for length, countries in {
        15: "NO", 16: "BE", 18: "DK FI FO FK GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
        22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "AO CV GW LY MZ PT ST",
        26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD", 28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG",
        29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
    }.items()
    for country in countries.split()
}
_REST = {n: re.compile(rf"(?: ?[A-Z0-9]){{{n - 4}}}(?![A-Za-z0-9])") for n in set(IBAN_LENGTHS.values())}

#: Characters before a span in which a telling word counts.
CONTEXT_CHARS = 40
_CONTEXT = {
    "email": re.compile(r"mail|contact|kontakt|correo|courriel", re.I),
    "ip": re.compile(r"\bip\b|address|server|host", re.I),
    "card": re.compile(r"card|visa|amex|karte|tarjeta|carte", re.I),
    "phone": re.compile(r"phone|\btel|call|mobile|fax|handy|m[oó]vil", re.I),
    "iban": re.compile(r"iban|account|konto|cuenta|compte", re.I),
}
#: Score of a span by its form alone, and what a telling word nearby adds. A span is reported from 0.5.
_FORM = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.6, "iban": 0.8, "short_card": 0.3, "local_phone": 0.3}
_NEARBY, _REPORTED = 0.3, 0.5

_DOUBLED = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)


def luhn(digits: str) -> bool:
    """Whether a number's last digit is its Luhn check digit."""
    d = [int(c) for c in reversed(digits)]
    return (sum(d[::2]) + sum(_DOUBLED[x] for x in d[1::2])) % 10 == 0


def mod97(account: str) -> bool:
    """Whether an account number leaves 1 modulo 97, with its first four characters moved to the end."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _emails(text: str):
    end = 0
    for m in _AT.finditer(text):
        start = at = m.start()
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        if start < at:
            end = m.end()
            yield start, end


def _accounts(text: str):
    end = 0
    for m in _IBAN.finditer(text):
        if m.start() >= end and m[1] in IBAN_LENGTHS:
            # What follows may look like more of the number, so its country says where it ends.
            rest = _REST[IBAN_LENGTHS[m[1]]].match(text, m.end())
            if rest and mod97((m[0] + rest[0]).replace(" ", "")):
                end = rest.end()
                yield m.start(), end


def find_personal(text: str) -> list[Span]:
    """All personal data in a text, by kind and then start."""
    found: list[Span] = []

    def add(kind: str, start: int, end: int, context: str | None = None) -> None:
        near = _CONTEXT[context or kind].search(text, max(0, start - CONTEXT_CHARS), start)
        score = min(1.0, _FORM[kind] + (_NEARBY if near else 0))
        if score >= _REPORTED:
            found.append(Span(kind, start, end, round(score, 2)))

    if "@" in text:
        for start, end in _emails(text):
            add("email", start, end)
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            add("ip", *m.span())
    shorter = []
    for m in _DIGITS.finditer(text):
        if 9 <= m.end() - m.start():
            n = len(digits := _digits(m[0]))
            if 16 <= n <= 19 and luhn(digits):
                add("card", *m.span())
            elif 9 <= n <= 15:
                shorter.append((m.span(), digits))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 8 <= len(_digits(m[0])) <= 15:
                add("phone", *m.span())
    for start, end in _accounts(text):
        add("iban", start, end)
    taken = [(s.start, s.end) for s in found]
    for (start, end), digits in shorter:
        if not any(a < end and start < b for a, b in taken):
            if len(digits) >= 13 and luhn(digits):
                add("short_card", start, end, "card")
            elif len(digits) <= 12:
                add("local_phone", start, end, "phone")
    return sorted(found, key=lambda s: ((*BASE_KINDS, *ADDED_KINDS).index(s.kind), s.start))


def _finder() -> Callable[[str], list[Span]]:
    return find_personal


def personal_data(docs: DataFrame, text_col: str = "text", spans_col: str = "personal") -> DataFrame:
    """``docs`` with the personal data of each text as spans of (kind, start, end, score).

    A null or empty text has none. Texts are searched whole, in time that grows
    with their length. All other columns pass through.
    """
    return with_spans(docs, text_col, spans_col, _finder)


def document_personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Counts and positions of personal data in every document."""
    found = personal_data(read_table(spark, tables, "documents", ["doc_id", "text"])).select("doc_id", "personal")
    return found.select(
        "doc_id",
        *[count_kind("personal", kind).alias(f"n_{kind}") for kind in BASE_KINDS],
        F.sha2(span_list(of_kinds("personal", BASE_KINDS)), 256).alias("base_sha256"),
        span_list("personal").alias("spans"),
    )
