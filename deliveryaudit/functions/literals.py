"""Typed literals for zone-less timestamps and dates.

A Python datetime passed to ``F.lit`` becomes a zoned timestamp through the
process's local zone; building zone-less literals from ISO text keeps the wall
clock whatever the session or process zone is.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, Row
from pyspark.sql import functions as F


def ts_lit(v: dt.datetime | str) -> Column:
    text = v.isoformat(sep=" ") if isinstance(v, dt.datetime) else str(v)
    return F.lit(text).cast("timestamp_ntz")


def date_lit(v: dt.date | str) -> Column:
    return F.lit(v if isinstance(v, dt.date) else dt.date.fromisoformat(v))


def value_lit(v) -> Column:
    """Literal for a collected value: zone-less for datetimes, field by field for structs."""
    if isinstance(v, Row):
        return F.struct(*[value_lit(x).alias(k) for k, x in v.asDict().items()])
    if isinstance(v, dt.datetime):
        return ts_lit(v)
    return F.lit(v)
