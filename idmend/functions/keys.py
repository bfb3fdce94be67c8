"""Surrogate keys for identity map rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_UUID_DASH_POSITIONS = (9, 14, 19, 24)


def surrogate_key(*cols: Column | str) -> Column:
    """Return a deterministic UUID-formatted hash of `cols`, or a random UUID if none are given.

    Each value is length-prefixed to keep the concatenation unambiguous and to distinguish null
    from an empty string.
    """
    if not cols:
        return F.uuid()
    string_cols = [
        (F.col(col) if isinstance(col, str) else col).cast("string") for col in cols
    ]
    prefixed_cols = [
        F.coalesce(F.concat(F.length(col), F.lit(":"), col), F.lit("-"))
        for col in string_cols
    ]
    key = F.md5(F.concat(*prefixed_cols))
    for position in _UUID_DASH_POSITIONS:
        key = F.overlay(key, F.lit("-"), position, 0)
    return key
