"""Evidence flag parsing.

Exports carry each flag as text: '0', '1', '-' (not assessed) or null. '-'
counts as 0, other text must read as a decimal number once surrounding white
space is removed, and null stays null. Anything else is unreadable and the line
is set aside.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import strip_space

NOT_ASSESSED = "-"
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# The values exports normally carry; only other text goes through the regex.
_PLAIN = ("0", "1")


def flag_readable(c: Column | str) -> Column:
    """True when the flag text is null, '-' or a decimal number."""
    text = _col(c)
    return (F.when(text.isNull() | text.isin(NOT_ASSESSED, *_PLAIN), F.lit(True))
            .otherwise(F.coalesce(strip_space(text).rlike(_DECIMAL), F.lit(False))))


def flag_value(c: Column | str) -> Column:
    """The flag as a double; null for null or unreadable text."""
    text = _col(c)
    trimmed = strip_space(text)
    return (F.when(text == NOT_ASSESSED, F.lit(0.0))
            .when(text.isin(*_PLAIN), text.cast("double"))
            .when(trimmed.rlike(_DECIMAL), trimmed.try_cast("double"))
            .otherwise(F.lit(None).cast("double")))


def is_set(c: Column | str) -> Column:
    """1 when the typed flag equals 1, else 0 (null included)."""
    return F.coalesce((_col(c) == 1).cast("int"), F.lit(0))
