"""Driver contract type from the driver name.

A rule list is an ordered sequence of (type, substrings); the first rule with
a substring contained in the name wins, anything else is ``others``. The two
presets disagree on purpose: the report upper-cases the name first, the
sampling job tests the name as written.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

DriverRules = Sequence[tuple[str, Sequence[str]]]

# Report rules, tested against the upper-cased name.
REPORT_DRIVER_RULES: DriverRules = (
    ("fulltime", ("NEXT",)),
    ("3PLs", ("AGAR", "518-FRLA", "XDOCT", "XDOCK", "936-TSS", "GRAB")),
    ("freelancer", ("FRLA",)),
)

# Sampling-job rules, tested case-sensitively against the name as written.
SAMPLING_DRIVER_RULES: DriverRules = (
    ("fulltime", ("NEXT",)),
    ("freelancer", ("FRLA",)),
    ("3PLs", ("FTS", "AGAR", "XDOCT", "TSS", "GRAB", "RAGA", "AHA")),
)

OTHERS = "others"
FULLTIME = "fulltime"
THREE_PL = "3PLs"
FREELANCER = "freelancer"


def driver_type(name: Column | str, rules: DriverRules = REPORT_DRIVER_RULES,
                upper_case: bool = True, default: str = OTHERS) -> Column:
    """Classify a driver name with an ordered substring rule list.

    A null name matches no rule and gets ``default``.
    """
    text = F.col(name) if isinstance(name, str) else name
    if upper_case:
        text = F.upper(text)
    expr = None
    for label, needles in rules:
        test = None
        for needle in needles:
            hit = F.coalesce(text.contains(needle), F.lit(False))
            test = hit if test is None else (test | hit)
        expr = F.when(test, F.lit(label)) if expr is None else expr.when(test, F.lit(label))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def report_driver_type(name: Column | str) -> Column:
    return driver_type(name, REPORT_DRIVER_RULES, upper_case=True)


def sampling_driver_type(name: Column | str) -> Column:
    return driver_type(name, SAMPLING_DRIVER_RULES, upper_case=False)
