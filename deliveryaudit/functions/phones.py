"""Carrier prefixes of phone numbers.

The callee's carrier is read from characters 1-2 of the callee number and the
driver's from characters 3-4 of the driver contact (which carries a country
code). Text is not trimmed or reformatted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Prefixes of the carrier whose outages excuse attempts.
AFFECTED_CARRIER_PREFIXES = ("90", "93", "89", "70", "79", "77", "76", "78")


def callee_prefix(callee: Column | str = "callee") -> Column:
    c = F.col(callee) if isinstance(callee, str) else callee
    return F.substring(c, 1, 2)


def contact_prefix(contact: Column | str = "driver_contact") -> Column:
    c = F.col(contact) if isinstance(contact, str) else contact
    return F.substring(c, 3, 2)


def prefix_hit(callee: Column | str = "callee", contact: Column | str = "driver_contact",
               prefixes: Sequence[str] | Column = AFFECTED_CARRIER_PREFIXES) -> Column:
    """True when either prefix is in ``prefixes``; a null number never matches.

    ``prefixes`` may be a Python list or an array column (one list per row).
    """
    cp, dp = callee_prefix(callee), contact_prefix(contact)
    if isinstance(prefixes, Column):
        a = F.array_contains(prefixes, cp)
        b = F.array_contains(prefixes, dp)
    else:
        values = list(prefixes)
        a, b = cp.isin(values), dp.isin(values)
    return F.coalesce(a, F.lit(False)) | F.coalesce(b, F.lit(False))
