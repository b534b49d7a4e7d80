"""Period labels for file names, risk tiers and safe ratios."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONTH_LABEL_FORMAT = "yyyy_MM"

# Failure-rate tiers: above 80% is tier 0, 30% to 80% inclusive tier 1, the
# rest (unknown rate included) tier 2.
HIGH_RISK_ABOVE = 80.0
MEDIUM_RISK_FROM = 30.0


def month_label(d: Column | str) -> Column:
    c = F.col(d) if isinstance(d, str) else d
    return F.date_format(c, MONTH_LABEL_FORMAT)


def range_label(lo: Column | str, hi: Column | str) -> Column:
    """'yyyy_MM yyyy_MM' from the true bounds of a range."""
    return F.concat_ws(" ", month_label(lo), month_label(hi))


def risk_tier(pct: Column | str) -> Column:
    c = F.col(pct) if isinstance(pct, str) else pct
    return (F.when(c > HIGH_RISK_ABOVE, F.lit(0))
            .when((c >= MEDIUM_RISK_FROM) & (c <= HIGH_RISK_ABOVE), F.lit(1))
            .otherwise(F.lit(2)).cast("int"))


def share(numerator: Column | str, divisor: Column | str) -> Column:
    """numerator / divisor as a double, 0 when the divisor is null or 0."""
    n = F.col(numerator) if isinstance(numerator, str) else numerator
    d = F.col(divisor) if isinstance(divisor, str) else divisor
    return (F.when(d.isNull() | (d == 0), F.lit(0.0))
            .otherwise(n.cast("double") / d.cast("double")))
