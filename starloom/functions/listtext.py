"""List text: arrays rendered the way the staged tables store them, and parsed back.

The staged and fact tables keep list columns (``extensions``, ``skills``) as the
text of a Python list literal, e.g. ``['Full-time', "Bachelor's degree"]``.
``list_text`` renders an array column in exactly that form with Spark's array
and string functions; ``parse_list_text`` reads such text back into an array.
"""

from __future__ import annotations

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that are not printable in the JVM's Unicode tables. Python's are newer and know more characters, so a
# text without any of these needs no escapes, and of the others Python's own list decides.
_MAYBE_NON_PRINTABLE = "[\\p{C}\\p{Z}&&[^ ]]"


def _non_printable() -> str:
    """A Java regex class of the characters that Python's ``str.isprintable`` rejects."""
    ranges, start = [], None
    for c in range(sys.maxunicode + 2):
        odd = c <= sys.maxunicode and not chr(c).isprintable()
        if odd and start is None:
            start = c
        elif not odd and start is not None:
            ranges.append(f"\\x{{{start:x}}}-\\x{{{c - 1:x}}}")
            start = None
    return f"[{''.join(ranges)}]"


_NON_PRINTABLE = _non_printable()


def _escape_code_point(ch: Column) -> Column:
    """``\\xhh``, ``\\uhhhh`` or ``\\Uhhhhhhhh`` for one code point, as Python's repr writes it."""
    hex8 = F.lower(F.hex(F.encode(ch, "UTF-32")))
    return (
        F.when(F.substring(hex8, 1, 6) == "000000", F.concat(F.lit("\\x"), F.substring(hex8, 7, 2)))
        .when(F.substring(hex8, 1, 4) == "0000", F.concat(F.lit("\\u"), F.substring(hex8, 5, 4)))
        .otherwise(F.concat(F.lit("\\U"), hex8))
    )


def repr_text(x: Column) -> Column:
    """Python ``repr`` of one string as a Column expression.

    Single quotes unless the text holds ``'`` and no ``"``; backslash, the chosen
    quote, tab, line feed and carriage return get their short escapes, and any
    other non-printable character its hex escape.
    """
    use_double = F.contains(x, F.lit("'")) & ~F.contains(x, F.lit('"'))
    quote = F.when(use_double, F.lit('"')).otherwise(F.lit("'"))
    body = F.replace(x, F.lit("\\"), F.lit("\\\\"))
    body = F.when(use_double, body).otherwise(F.replace(body, F.lit("'"), F.lit("\\'")))
    body = F.replace(body, F.lit("\t"), F.lit("\\t"))
    body = F.replace(body, F.lit("\n"), F.lit("\\n"))
    body = F.replace(body, F.lit("\r"), F.lit("\\r"))
    per_char = F.array_join(
        F.transform(
            F.regexp_extract_all(body, F.lit("(?s)(.)"), 1),
            lambda ch: F.when(ch.rlike(_MAYBE_NON_PRINTABLE) & ch.rlike(_NON_PRINTABLE), _escape_code_point(ch)).otherwise(ch),
        ),
        "",
    )
    body = F.when(body.rlike(_MAYBE_NON_PRINTABLE), per_char).otherwise(body)
    return F.concat(quote, body, quote)


def list_text(arr: Column | str) -> Column:
    """Render ``array<string>`` as Python list text; empty gives ``[]``, null stays null.

    A null element renders as ``None``, as Python prints it.
    """
    arr = F.col(arr) if isinstance(arr, str) else arr
    items = F.transform(arr, lambda x: F.when(x.isNull(), F.lit("None")).otherwise(repr_text(x)))
    return F.when(arr.isNotNull(), F.concat(F.lit("["), F.array_join(items, ", "), F.lit("]")))


# One quoted item of a list literal, single or double quoted, with escapes. Possessive runs keep the matcher from
# descending once for each character of a long item.
_ITEM = "(?s:'[^'\\\\]*+(?:\\\\.[^'\\\\]*+)*+'|\"[^\"\\\\]*+(?:\\\\.[^\"\\\\]*+)*+\")"


def _is_list(text: Column) -> Column:
    """Whether a text is a list of quoted items and nothing else, a comma after the last allowed.

    The items are replaced by one letter each first, so long lists need no nested repetition.
    """
    only_signs = F.regexp_replace(text, _ITEM, "").rlike("^\\s*\\[[\\s,]*\\]\\s*\\z")
    outline = F.regexp_replace(F.regexp_replace(text, _ITEM, "q"), "\\s+", "")
    return only_signs & F.replace(outline, F.lit("q,"), F.lit("")).isin("[]", "[q]")


# One escape sequence or one plain character inside a quoted item.
_TOKEN = "\\\\x[0-9a-fA-F]{2}|\\\\u[0-9a-fA-F]{4}|\\\\U[0-9a-fA-F]{8}|\\\\.|."

_SHORT_ESCAPES = {"n": "\n", "t": "\t", "r": "\r", "0": "\x00", "a": "\x07", "b": "\x08", "f": "\x0c", "v": "\x0b"}


def _unescape(item: Column) -> Column:
    """Decode the escapes Python's repr writes inside one quoted item."""

    def decode(tok: Column) -> Column:
        kind = F.substring(tok, 2, 1)
        hex_digits = F.substring(tok, 3, 8)
        code_point = F.decode(F.unhex(F.lpad(hex_digits, 8, "0")), "UTF-32")
        short = F.lit(None).cast("string")
        for k, v in _SHORT_ESCAPES.items():
            short = F.when(kind == k, F.lit(v)).otherwise(short)
        return (
            F.when(F.length(tok) == 1, tok)
            .when(F.substring(tok, 1, 1) != "\\", tok)
            .when(kind.isin("x", "u", "U") & (F.length(tok) > 2), code_point)
            .otherwise(F.coalesce(short, kind))
        )

    return F.array_join(F.transform(F.regexp_extract_all(item, F.lit("(?s)(" + _TOKEN + ")"), 1), decode), "")


def parse_list_text(c: Column | str) -> Column:
    """Parse list text into ``array<string>``.

    Only a literal list of quoted strings parses; anything else (including null)
    gives an empty array, so callers can count items without special cases.
    """
    c = F.col(c) if isinstance(c, str) else c
    raw = F.regexp_extract_all(c, F.lit("(" + _ITEM + ")"), 1)
    items = F.transform(raw, lambda q: _unescape(F.substring(q, F.lit(2), F.length(q) - 2)))
    return F.when(c.isNotNull() & _is_list(c), items).otherwise(F.array().cast("array<string>"))
