"""Deterministic identifiers built from Spark's hash built-ins."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The nil namespace of RFC 4122: sixteen zero bytes, written as hex.
NIL_NAMESPACE_HEX = "0" * 32


def uuid5(key: Column, namespace_hex: str = NIL_NAMESPACE_HEX) -> Column:
    """RFC 4122 version-5 UUID of the key's UTF-8 text in the given namespace.

    SHA-1 over the namespace bytes followed by the key; keep 16 bytes, set the
    version nibble to 5 and the variant bits to 10, and write 8-4-4-4-12
    lower-case hex. A NULL key gives NULL (``concat`` propagates it).
    """
    digest = F.sha1(F.concat(F.unhex(F.lit(namespace_hex)), F.encode(key, "UTF-8")))
    # As the element of an array the digest has a name, so the key is hashed once and not for every part.
    return F.element_at(F.transform(F.array(digest), _version_5), 1)


def _version_5(digest: Column) -> Column:
    parts = [
        F.substring(digest, 1, 8),
        F.substring(digest, 9, 4),
        F.concat(F.lit("5"), F.substring(digest, 14, 3)),
        F.concat(F.translate(F.substring(digest, 17, 1), "0123456789abcdef", "89ab" * 4), F.substring(digest, 18, 3)),
        F.substring(digest, 21, 12),
    ]
    return F.concat(parts[0], *[c for part in parts[1:] for c in (F.lit("-"), part)])


def random_uuid() -> Column:
    """A fresh random version-4 UUID per row (lower-case text)."""
    return F.uuid()
