"""Text clean-up expressions: white space, NA words, literal removal, value maps.

Every function returns a ``Column`` built from Spark's own string functions, so
the work stays inside whole-stage code generation and never calls Python per row.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character Python's ``str.isspace`` accepts (29 of them). Feeds were
# cleaned with ``str.strip`` upstream, so Spark's ``trim`` (spaces only) is not
# enough. Derived from Python itself rather than typed out by hand.
UNICODE_WHITESPACE = "".join(chr(c) for c in range(sys.maxunicode + 1) if chr(c).isspace())

# Cell values that pandas' CSV reader turns into a missing value. They match
# whole cells, case-sensitively; the empty string is one of them.
NA_WORDS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove Unicode white space from both ends (Python ``str.strip`` semantics)."""
    return F.btrim(_col(c), F.lit(UNICODE_WHITESPACE))


def null_na_words(c: Column | str, words: Iterable[str] = NA_WORDS) -> Column:
    """Null a cell that is exactly one of ``words``; other cells pass unchanged."""
    c = _col(c)
    return F.when(~c.isin(list(words)), c)


def conform_text(c: Column | str) -> Column:
    """NA words become null, then white space is stripped (a blank cell becomes '')."""
    return strip_ws(null_na_words(c))


def is_blank(c: Column | str) -> Column:
    """True for a non-empty cell made only of Unicode white space."""
    c = _col(c)
    return (F.length(c) > 0) & (F.length(strip_ws(c)) == 0)


def remove_literal(c: Column | str, text: str) -> Column:
    """Delete every case-sensitive occurrence of ``text``; nothing is trimmed."""
    return F.replace(_col(c), F.lit(text), F.lit(""))


def truncate_after(c: Column | str, marker: str) -> Column:
    """Keep the first occurrence of ``marker`` and drop everything after it."""
    return F.regexp_replace(_col(c), "(?s)(" + _regex_quote(marker) + ").*", "$1")


def _regex_quote(text: str) -> str:
    return "".join(ch if ch.isalnum() or ch == " " else "\\" + ch for ch in text)


def map_values(c: Column | str, mapping: Mapping[str, str]) -> Column:
    """Replace whole values found in ``mapping``; anything else, null included, passes."""
    c = _col(c)
    out = c
    for src, dst in mapping.items():
        out = F.when(c == F.lit(src), F.lit(dst)).otherwise(out)
    return out


def lower_unicode(c: Column | str) -> Column:
    """Full Unicode lower-casing (Spark's ``lower`` follows Java's rules)."""
    return F.lower(_col(c))


def split_location(c: Column | str, sep: str = ", ", marker: str = "United States", default: str = "anywhere") -> tuple[Column, Column]:
    """``(city, state)`` from a location: the first two ``sep``-separated parts.

    Extra parts are dropped; the city is cut after ``marker``; a missing part
    becomes ``default``. Case is left alone.
    """
    parts = F.split(_col(c), _regex_quote(sep))
    city = F.coalesce(truncate_after(F.get(parts, 0), marker), F.lit(default))
    state = F.coalesce(F.get(parts, 1), F.lit(default))
    return city, state
