"""Parsing counters and dates that arrive as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A counter is one or more ASCII digits and nothing else; \z anchors at the very
# end, so a trailing line break does not slip through as it would with $.
_DIGITS = r"\A[0-9]+\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_count(c: str | Column) -> Column:
    """Text counter to BIGINT: digits only and within 64 bits, else null.

    Thousands separators, spaces, signs and words such as ``n/a`` give null,
    as does a value too large for a signed 64-bit integer. Never throws.
    """
    c = _col(c)
    return F.when(c.rlike(_DIGITS), c.try_cast("bigint"))


def leading_year(c: str | Column) -> Column:
    """The year in the first four characters of an ISO date, else null."""
    head = F.substring(_col(c), 1, 4)
    return F.when(head.rlike(r"\A[0-9]{4}\z"), head.cast("int"))
