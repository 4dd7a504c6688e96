"""Deterministic surrogate keys: RFC 4122 UUID version 5 as a Spark column.

The key of a dimension value is the name-based UUID (SHA-1) of the value's
UTF-8 bytes in a namespace, so every run and every engine that follows the RFC
mints the same id for the same text without a lookup or a sequence.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F

# The RFC 4122 namespace for URLs, which the star's keys have always used.
URL_NAMESPACE = uuid.NAMESPACE_URL

# The text a missing value is hashed as, so that the null member has one fixed id.
NULL_KEY_TEXT = "nan"


def uuid5(c: Column | str, namespace: uuid.UUID = URL_NAMESPACE, null_text: str | None = NULL_KEY_TEXT) -> Column:
    """UUIDv5 of the column's UTF-8 text, lower-case hex with hyphens.

    ``h = sha1(namespace bytes || utf8(value))``; the id is the first 16 bytes of
    ``h`` with the version nibble set to 5 and the variant bits set to ``10``.
    A null value is hashed as ``null_text`` (or stays null when that is None).
    """
    c = F.col(c) if isinstance(c, str) else c
    text = c if null_text is None else F.coalesce(c, F.lit(null_text))
    digest = F.sha1(F.concat(F.unhex(F.lit(namespace.hex)), F.encode(text, "UTF-8")))
    variant = F.translate(F.substring(digest, 17, 1), "0123456789abcdef", "89ab89ab89ab89ab")
    return F.concat(
        F.substring(digest, 1, 8),
        F.lit("-"),
        F.substring(digest, 9, 4),
        F.lit("-5"),
        F.substring(digest, 14, 3),
        F.lit("-"),
        variant,
        F.substring(digest, 18, 3),
        F.lit("-"),
        F.substring(digest, 21, 12),
    )
