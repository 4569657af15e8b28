"""Deterministic key columns for vault hubs, links and satellites."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: RFC 4122 name-space id for X.500 distinguished names, as hex digits.
X500_NAMESPACE_HEX = "6ba7b8149dad11d180b400c04fd430c8"

#: Written in place of a NULL part before hashing, so NULL and "" differ.
NULL_MARK = "\u0000"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def uuid3(col) -> Column:
    """Version-3 (name-based, MD5) UUID of the text in ``col`` in the X.500
    name space, lower-case and hyphenated, equal to Python's
    ``uuid.uuid3(uuid.NAMESPACE_X500, text)``.  NULL text gives NULL."""
    digest = F.md5(F.concat(F.unhex(F.lit(X500_NAMESPACE_HEX)), F.encode(_col(col).cast("string"), "UTF-8")))  # NULL for NULL
    # Version nibble 3 at hex digit 13; variant bits 10xx on hex digit 17.
    variant_digit = F.substring(F.lit("89ab89ab89ab89ab"), F.conv(F.substring(digest, 17, 1), 16, 10).cast("int") + 1, 1)
    hexed = F.concat(F.substring(digest, 1, 12), F.lit("3"), F.substring(digest, 14, 3), variant_digit, F.substring(digest, 18, 15))
    dash = F.lit("-")
    return F.concat(F.substring(hexed, 1, 8), dash, F.substring(hexed, 9, 4), dash, F.substring(hexed, 13, 4), dash,
                    F.substring(hexed, 17, 4), dash, F.substring(hexed, 21, 12))


def hash_key(*cols) -> Column:
    """64-bit key of one or more columns: the first 15 hex digits of the MD5
    of the parts joined by ``|``, with NULL written as a marker.  Equal inputs
    give equal keys; the 60-bit range makes collisions negligible."""
    parts = [F.coalesce(_col(c).cast("string"), F.lit(NULL_MARK)) for c in cols]
    return F.conv(F.substring(F.md5(F.concat_ws("|", *parts)), 1, 15), 16, 10).cast("long")
