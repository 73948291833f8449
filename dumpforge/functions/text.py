"""Typed readings of text values: timestamps, integers and tag lists.

Every dump value is text.  These expressions decide, without raising under
ANSI mode, whether a value is a dump timestamp or an integer, and read it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A dump timestamp: 2020-01-01T10:00:00.510
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\.[0-9]{3}\z"
DIGITS_PATTERN = r"^[0-9]+\z"
SIGNED_DIGITS_PATTERN = r"^-?[0-9]+\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def valid_timestamp(c) -> Column:
    """True when the text is ``YYYY-MM-DDTHH:MM:SS.fff`` naming a real instant."""
    c = _col(c)
    return (
        c.rlike(TIMESTAMP_PATTERN)
        & F.try_to_date(F.substring(c, 1, 10), "yyyy-MM-dd").isNotNull()
    ) & c.isNotNull()


def valid_or_null(c) -> Column:
    """The text when it is a valid dump timestamp, else NULL."""
    c = _col(c)
    return F.when(valid_timestamp(c), c)


def epoch_seconds(c) -> Column:
    """Seconds since 1970-01-01 (UTC, milliseconds kept) of a valid timestamp, else NULL."""
    c = _col(c)
    day = F.try_to_date(F.substring(c, 1, 10), "yyyy-MM-dd")
    secs = (
        F.unix_date(day).cast("double") * 86400.0
        + F.substring(c, 12, 2).cast("int") * 3600
        + F.substring(c, 15, 2).cast("int") * 60
        + F.substring(c, 18, 6).cast("double")
    )
    return F.when(valid_timestamp(c), secs)


def digits_value(c) -> Column:
    """The value as BIGINT when the text is digits only, else NULL."""
    c = _col(c)
    return F.when(c.rlike(DIGITS_PATTERN), c.try_cast("bigint"))


def signed_integer_value(c) -> Column:
    """The value as BIGINT when the text is an optional '-' and digits, else NULL."""
    c = _col(c)
    return F.when(c.rlike(SIGNED_DIGITS_PATTERN), c.try_cast("bigint"))


def tag_list(c) -> Column:
    """Tags of a ``<a><b>`` or ``|a|b|`` value: non-empty pieces between '<', '>' and '|'."""
    c = _col(c)
    return F.filter(F.split(c, "[<>|]"), lambda t: t != F.lit(""))
