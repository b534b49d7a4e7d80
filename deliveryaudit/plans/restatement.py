"""Verdict restatement: rows whose verdicts change once late side records count.

Both adjudications (side records filed up to a cut-off, and all of them) are
computed in one pass: the small per-key flag tables of both versions are
merged first, so the attempt rows are joined to each key table once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.exemptions import (SideTables, excused_routes, excused_tracking_ids, side_row_counts,
                                    waypoint_flags, with_outage_flags)
from ..schema import FAKE_FAIL, ROW_KEY
from ..session import BROADCAST_MAX_ROWS

_WP = ("Final_Unqualified_POD_sample", "corrected_dispute")


def _ship(df: DataFrame, bound: int) -> DataFrame:
    return F.broadcast(df) if bound <= BROADCAST_MAX_ROWS else df


def _both(before: DataFrame, after: DataFrame, key: str, cols) -> DataFrame:
    tagged = (before.select(key, *[F.col(c).alias(f"{c}_b") for c in cols],
                            *[F.lit(0).alias(f"{c}_a") for c in cols])
              .unionByName(after.select(key, *[F.lit(0).alias(f"{c}_b") for c in cols],
                                        *[F.col(c).alias(f"{c}_a") for c in cols])))
    return tagged.groupBy(key).agg(*[F.max(f"{c}_{v}").alias(f"{c}_{v}")
                                     for c in cols for v in ("b", "a")])


def verdict_restatement(cleaned: DataFrame, side: SideTables, cutoff: dt.datetime) -> DataFrame:
    early = side.filed_until(cutoff)
    counts = side_row_counts(side)
    rows = with_outage_flags(cleaned, side.outage_windows)
    wp = _both(waypoint_flags(early, counts), waypoint_flags(side, counts), "waypoint_id", _WP)
    tids = _both(excused_tracking_ids(rows, early, counts).withColumn("inc", F.lit(1)),
                 excused_tracking_ids(rows, side, counts).withColumn("inc", F.lit(1)), "tracking_id", ["inc"])
    routes = _both(excused_routes(rows, early, counts).withColumn("inc", F.lit(1)),
                   excused_routes(rows, side, counts).withColumn("inc", F.lit(1)), "route_id", ["inc"])
    forms = counts["incident_form_v1"] + counts["incident_form_v2"]
    rows = (rows.join(_ship(wp, counts["pod_reviews"] + counts["disputes"]), "waypoint_id", "left")
            .join(_ship(tids, forms), "tracking_id", "left")
            .join(_ship(routes.withColumnsRenamed({"inc_b": "rinc_b", "inc_a": "rinc_a"}),
                        counts["route_pieces"]), "route_id", "left"))
    ff = F.coalesce(F.col("fully_driver_result") == FAKE_FAIL, F.lit(False))
    out = {}
    for v, name in (("b", "before"), ("a", "after")):
        def one(c):
            return F.coalesce(F.col(c), F.lit(0)) == 1
        ex = ((F.col("affected_by_mass_bug") == 1) | one(f"inc_{v}") | one(f"rinc_{v}")
              | one(f"corrected_dispute_{v}"))
        out[f"final_result_{name}"] = (ff & ~ex).cast("int")
        out[f"final_POD_result_{name}"] = (one(f"Final_Unqualified_POD_sample_{v}") & ~ex).cast("int")
    verdicts = rows.select(*ROW_KEY, *[e.alias(n) for n, e in out.items()])
    changed = ((F.col("final_result_before") != F.col("final_result_after"))
               | (F.col("final_POD_result_before") != F.col("final_POD_result_after")))
    return verdicts.where(changed).select(
        *ROW_KEY, "final_result_before", "final_result_after",
        "final_POD_result_before", "final_POD_result_after")
