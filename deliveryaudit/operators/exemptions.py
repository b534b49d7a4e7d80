"""Review, dispute, outage and incident flags, and the final verdicts.

Every flag is a "mark join": the attempt rows keep their count and gain a 0/1
column. Side records are reduced to one row per key first (map-side partial
aggregation), and key sets whose size is bounded by a small side table are
broadcast, so the attempt rows are shuffled at most once (by parcel) and
only when the review/dispute key set is too large to ship.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.literals import ts_lit
from ..functions.phones import prefix_hit
from ..functions.text import strip_space
from ..schema import ADJUDICATED_COLUMNS, FAKE_FAIL
from ..session import BROADCAST_MAX_ROWS, broadcast_if_small

# Manifest kinds of the two sheet families.
REVIEW_SHEET = "pod_review"
DISPUTE_SHEET = "dispute"

# Review verdict that fails a delivery photo.
UNQUALIFIED = "Unqualified"

# Dispute statuses that count as an accepted correction.
ACCEPTED_DISPUTE_STATUSES = ("Corrected", "Product xin loại trừ", "no")

# Incident form decision and scopes.
ACCEPT = "accept"
SINGLE_REPORT = "Single report"
ROUTE_REPORT = "Route report"

# Outage windows are a small configuration table; up to this many are turned
# into one literal predicate, beyond it they are joined by day.
MAX_LITERAL_WINDOWS = 256


@dataclass(frozen=True)
class SideTables:
    """Side sheets that excuse or review attempts."""

    pod_reviews: DataFrame
    disputes: DataFrame
    incident_form_v1: DataFrame
    incident_form_v2: DataFrame
    sheet_manifest: DataFrame
    outage_windows: DataFrame

    @classmethod
    def from_tables(cls, tables) -> "SideTables":
        return cls(tables.pod_reviews, tables.disputes, tables.incident_form_v1,
                   tables.incident_form_v2, tables.sheet_manifest, tables.outage_windows)

    def filed_until(self, cutoff: dt.datetime) -> "SideTables":
        """Only reviews, disputes and form responses filed at or before ``cutoff``."""
        c = ts_lit(cutoff)
        return replace(
            self,
            pod_reviews=self.pod_reviews.where(F.col("reviewed_at") <= c),
            disputes=self.disputes.where(F.col("submitted_at") <= c),
            incident_form_v1=self.incident_form_v1.where(F.col("submitted_at") <= c),
            incident_form_v2=self.incident_form_v2.where(F.col("submitted_at") <= c),
        )


def side_row_counts(side: SideTables) -> dict[str, int]:
    """Row counts of the side tables, from one job; they bound every key set built from them."""
    parts = [side.pod_reviews.select(F.lit("pod_reviews").alias("t")),
             side.disputes.select(F.lit("disputes").alias("t")),
             side.incident_form_v1.select(F.lit("incident_form_v1").alias("t")),
             side.incident_form_v2.select(F.lit("incident_form_v2").alias("t")),
             side.incident_form_v2.select(
                 F.lit("route_pieces").alias("t"),
                 F.explode(F.coalesce(F.split("route_ids", ";"), F.array())).alias("_p")).select("t"),
             side.sheet_manifest.select(F.lit("sheet_manifest").alias("t"))]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    counts = {r["t"]: r["n"] for r in union.groupBy("t").agg(F.count(F.lit(1)).alias("n")).collect()}
    names = ("pod_reviews", "disputes", "incident_form_v1", "incident_form_v2", "route_pieces",
             "sheet_manifest")
    return {n: counts.get(n, 0) for n in names}


def _ship(df: DataFrame, bound: int) -> DataFrame:
    """Broadcast ``df`` when ``bound`` (a proven upper bound of its rows) is small."""
    return F.broadcast(df) if bound <= BROADCAST_MAX_ROWS else df


# --------------------------------------------------------------------------
# Sheets listed in the manifest
# --------------------------------------------------------------------------

def listed_sheets(manifest: DataFrame, kind: str) -> DataFrame:
    """Distinct non-null urls listed with exactly this kind."""
    return (manifest.where((F.col("kind") == kind) & F.col("url").isNotNull())
            .select(F.col("url").alias("sheet_url")).distinct())


def from_listed_sheets(records: DataFrame, manifest: DataFrame, kind: str,
                       manifest_rows: int | None = None) -> DataFrame:
    """Records whose sheet_url equals a listed url of ``kind``."""
    sheets = listed_sheets(manifest, kind)
    sheets = (broadcast_if_small(sheets, size_source=manifest) if manifest_rows is None
              else _ship(sheets, manifest_rows))
    return records.join(sheets, "sheet_url", "left_semi")


def scan_manifest(reviews: DataFrame, manifest: DataFrame) -> DataFrame:
    """Review lines of listed review sheets, empty lines dropped."""
    lines = from_listed_sheets(reviews, manifest, REVIEW_SHEET)
    return (lines.select("review_id", "sheet_url", "waypoint_id", "verdict")
            .where(F.col("waypoint_id").isNotNull() | F.col("verdict").isNotNull()))


def dedup_keep_first(records: DataFrame, key: str, order: str) -> DataFrame:
    """First record (lowest ``order``) per ``key``; a null key is one group."""
    w = Window.partitionBy(key).orderBy(F.col(order).asc())
    return (records.withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") == 1).drop("_rn"))


# --------------------------------------------------------------------------
# Waypoint flags: photo reviews and disputes
# --------------------------------------------------------------------------

def _review_marks(reviews: DataFrame, manifest: DataFrame, manifest_rows: int | None) -> DataFrame:
    counted = from_listed_sheets(reviews, manifest, REVIEW_SHEET, manifest_rows)
    return counted.where(F.col("waypoint_id").isNotNull()).select(
        "waypoint_id",
        F.lit(1).alias("_reviewed"),
        F.coalesce((F.col("verdict") == UNQUALIFIED).cast("int"), F.lit(0)).alias("_unqualified"),
        F.lit(None).cast("long").alias("_dispute_id"),
        F.lit(None).cast("int").alias("_accepted"),
    )


def _dispute_marks(disputes: DataFrame, manifest: DataFrame, manifest_rows: int | None) -> DataFrame:
    counted = from_listed_sheets(disputes, manifest, DISPUTE_SHEET, manifest_rows)
    return counted.where(F.col("waypoint_id").isNotNull()).select(
        "waypoint_id",
        F.lit(0).alias("_reviewed"),
        F.lit(0).alias("_unqualified"),
        F.col("dispute_id").alias("_dispute_id"),
        F.coalesce(F.col("status").isin(*ACCEPTED_DISPUTE_STATUSES).cast("int"),
                   F.lit(0)).alias("_accepted"),
    )


def waypoint_flags(side: SideTables, counts: dict[str, int] | None = None) -> DataFrame:
    """One row per reviewed or disputed waypoint with its four flags.

    Reviews and disputes are unioned and reduced in one aggregation; the
    accepted status is that of the dispute with the lowest dispute_id
    (``min_by`` keeps a fixed-width buffer, so it aggregates map-side).
    """
    m = counts["sheet_manifest"] if counts else None
    marks = _review_marks(side.pod_reviews, side.sheet_manifest, m).unionByName(
        _dispute_marks(side.disputes, side.sheet_manifest, m))
    return marks.groupBy("waypoint_id").agg(
        F.max("_reviewed").alias("POD_sample_flag"),
        F.max("_unqualified").alias("Final_Unqualified_POD_sample"),
        F.max(F.col("_dispute_id").isNotNull().cast("int")).alias("disputing"),
        F.coalesce(F.min_by("_accepted", "_dispute_id"), F.lit(0)).alias("corrected_dispute"),
    )


def review_flags(side: SideTables) -> DataFrame:
    return waypoint_flags(side).where(F.col("POD_sample_flag") == 1).select(
        "waypoint_id", "POD_sample_flag", "Final_Unqualified_POD_sample")


def dispute_flags(side: SideTables) -> DataFrame:
    return waypoint_flags(side).where(F.col("disputing") == 1).select(
        "waypoint_id", "disputing", "corrected_dispute")


# --------------------------------------------------------------------------
# Outages
# --------------------------------------------------------------------------

def _in_window(ts: Column, start, end) -> Column:
    return (ts >= ts_lit(start)) & (ts <= ts_lit(end))


def _literal_outage_flag(windows, ts: Column, callee: Column, contact: Column,
                         system: bool) -> Column:
    hit = F.lit(False)
    for w in windows:
        if system and w["prefixes"] is None:
            hit = hit | F.coalesce(_in_window(ts, w["start_ts"], w["end_ts"]), F.lit(False))
        elif not system and w["prefixes"] is not None:
            inside = F.coalesce(_in_window(ts, w["start_ts"], w["end_ts"]), F.lit(False))
            hit = hit | (inside & prefix_hit(callee, contact, list(w["prefixes"])))
    return hit.cast("int")


def _windows_by_day(outages: DataFrame) -> DataFrame:
    """Outage windows grouped per calendar day they touch: (day, windows array)."""
    days = outages.select(
        F.explode(F.sequence(F.to_date("start_ts"), F.to_date("end_ts"))).alias("_day"),
        F.struct("start_ts", "end_ts", "prefixes").alias("w"))
    return days.groupBy("_day").agg(F.collect_list("w").alias("_windows"))


def with_outage_flags(rows: DataFrame, outages: DataFrame) -> DataFrame:
    """Add _system_outage, _carrier_outage and affected_by_mass_bug (0/1).

    System windows (null prefixes) affect every attempt inside them; carrier
    windows only attempts whose callee or driver number has one of the
    window's prefixes. Bounds are inclusive at full precision.
    """
    ts, callee, contact = F.col("attempt_datetime"), F.col("callee"), F.col("driver_contact")
    windows = outages.select("start_ts", "end_ts", "prefixes").limit(MAX_LITERAL_WINDOWS + 1).collect()
    if len(windows) <= MAX_LITERAL_WINDOWS:
        flagged = rows.withColumns({
            "_system_outage": _literal_outage_flag(windows, ts, callee, contact, True),
            "_carrier_outage": _literal_outage_flag(windows, ts, callee, contact, False),
        })
    else:
        by_day = broadcast_if_small(_windows_by_day(outages))
        joined = rows.join(by_day, F.to_date(ts) == by_day["_day"], "left")

        def inside(w):
            return (ts >= w["start_ts"]) & (ts <= w["end_ts"])

        system = F.exists(F.coalesce("_windows", F.array()),
                          lambda w: inside(w) & w["prefixes"].isNull())
        carrier = F.exists(F.coalesce("_windows", F.array()),
                           lambda w: inside(w) & w["prefixes"].isNotNull()
                           & prefix_hit(callee, contact, w["prefixes"]))
        flagged = joined.withColumns({
            "_system_outage": F.coalesce(system, F.lit(False)).cast("int"),
            "_carrier_outage": F.coalesce(carrier, F.lit(False)).cast("int"),
        }).drop("_day", "_windows")
    return flagged.withColumn(
        "affected_by_mass_bug", F.greatest("_system_outage", "_carrier_outage"))


# --------------------------------------------------------------------------
# Incident reports
# --------------------------------------------------------------------------

def accepted_first_responses(form_v1: DataFrame) -> DataFrame:
    """Tracking ids whose first response (lowest response_id) is exactly 'accept'."""
    firsts = form_v1.where(F.col("tracking_id").isNotNull()).groupBy("tracking_id").agg(
        F.min_by(F.coalesce((F.col("decision") == ACCEPT).cast("int"), F.lit(0)),
                 F.col("response_id")).alias("_accepted"))
    return firsts.where(F.col("_accepted") == 1).select("tracking_id")


def accepted_parcel_reports(form_v2: DataFrame) -> DataFrame:
    """Tracking ids of any accepted single-parcel report."""
    return (form_v2.where((F.col("decision") == ACCEPT) & (F.col("scope") == SINGLE_REPORT)
                          & F.col("tracking_id").isNotNull())
            .select("tracking_id").distinct())


def explode_routes(form_v2: DataFrame) -> DataFrame:
    """Distinct route ids named by accepted route reports.

    route_ids is split on ';', pieces are trimmed and only whole decimal
    integers are kept.
    """
    reports = form_v2.where((F.col("decision") == ACCEPT) & (F.col("scope") == ROUTE_REPORT)
                            & F.col("route_ids").isNotNull())
    pieces = (reports.select(F.explode(F.split("route_ids", ";")).alias("_raw"))
              .select(strip_space("_raw").alias("_piece")))
    return (pieces.where(F.col("_piece").rlike(r"^[+-]?[0-9]+$"))
            .select(F.col("_piece").try_cast("long").alias("route_id"))
            .where(F.col("route_id").isNotNull()).distinct())


def has_row_outside(rows: DataFrame, key: str, keys: DataFrame | None = None) -> DataFrame:
    """Per key: true when at least one of its rows lies outside every outage.

    ``rows`` must carry affected_by_mass_bug. With ``keys`` given, only those
    keys are evaluated (a broadcast semi-join first, so the reduction touches
    only rows of reported parcels or routes).
    """
    if keys is not None:
        rows = rows.join(keys, key, "left_semi")
    return rows.groupBy(key).agg(
        F.max((F.col("affected_by_mass_bug") == 0).cast("int")).cast("boolean")
        .alias("has_row_outside"))


def excused_keys(rows: DataFrame, key: str, reported: DataFrame, size_source: DataFrame | int) -> DataFrame:
    """Reported keys that have a row outside every outage (the outage guard).

    ``size_source`` bounds the reported keys: a table they come from, or a
    known row count of it.
    """
    reported = (_ship(reported, size_source) if isinstance(size_source, int)
                else broadcast_if_small(reported, size_source=size_source))
    guarded = has_row_outside(rows, key, reported)
    return guarded.where("has_row_outside").select(key)


def excused_tracking_ids(rows: DataFrame, side: SideTables, counts: dict[str, int] | None = None
                         ) -> DataFrame:
    counts = counts or side_row_counts(side)
    reported = accepted_first_responses(side.incident_form_v1).unionByName(
        accepted_parcel_reports(side.incident_form_v2)).distinct()
    return excused_keys(rows, "tracking_id", reported,
                        counts["incident_form_v1"] + counts["incident_form_v2"])


def excused_routes(rows: DataFrame, side: SideTables, counts: dict[str, int] | None = None) -> DataFrame:
    counts = counts or side_row_counts(side)
    return excused_keys(rows, "route_id", explode_routes(side.incident_form_v2), counts["route_pieces"])


# --------------------------------------------------------------------------
# Attaching flags and deciding verdicts
# --------------------------------------------------------------------------

def _mark(rows: DataFrame, keys: DataFrame, key: str, flag: str, bound: int) -> DataFrame:
    marks = keys.select(key, F.lit(1).alias(flag))
    joined = rows.join(_ship(marks, bound), key, "left")
    return joined.withColumn(flag, F.coalesce(F.col(flag), F.lit(0)))


def _flagged_by_parcel(rows: DataFrame, flags: DataFrame) -> DataFrame:
    """``rows`` with the flags of their waypoints, when those are too many to ship.

    Cleaned rows already lie by parcel, from the join with its first attempt
    date. Flags are looked up by parcel too, so the wide rows stay where they
    are and only pairs of parcel and waypoint move.
    """
    pairs = rows.select(F.col("tracking_id").alias("_parcel"), "waypoint_id").distinct()
    found = pairs.join(flags, "waypoint_id").withColumnRenamed("waypoint_id", "_waypoint")
    # Not written as an equality, which would have Spark move the rows by waypoint.
    same_waypoint = rows["waypoint_id"].bitwiseXOR(found["_waypoint"]) == 0
    return rows.join(found, rows["tracking_id"].eqNullSafe(found["_parcel"]) & same_waypoint, "left").drop("_parcel", "_waypoint")


def apply_exemptions(cleaned: DataFrame, side: SideTables) -> DataFrame:
    """Cleaned rows + the two review flags and the four exemption flags.

    affected_by_discreting_bug is set when the parcel has an excused v1 or
    single-parcel report, or its route an excused route report; the outage
    guard is evaluated over ``cleaned`` only.
    """
    counts = side_row_counts(side)
    rows = with_outage_flags(cleaned, side.outage_windows)
    tids = excused_tracking_ids(rows, side, counts)
    routes = excused_routes(rows, side, counts)
    rows = _mark(rows, tids, "tracking_id", "_tid_incident",
                 counts["incident_form_v1"] + counts["incident_form_v2"])
    rows = _mark(rows, routes, "route_id", "_route_incident", counts["route_pieces"])
    flags = waypoint_flags(side, counts)
    if counts["pod_reviews"] + counts["disputes"] <= BROADCAST_MAX_ROWS:
        rows = rows.join(F.broadcast(flags), "waypoint_id", "left")
    else:
        rows = _flagged_by_parcel(rows, flags)
    return rows.withColumns({
        "POD_sample_flag": F.coalesce("POD_sample_flag", F.lit(0)),
        "Final_Unqualified_POD_sample": F.coalesce("Final_Unqualified_POD_sample", F.lit(0)),
        "disputing": F.coalesce("disputing", F.lit(0)),
        "corrected_dispute": F.coalesce("corrected_dispute", F.lit(0)),
        "affected_by_discreting_bug": F.greatest("_tid_incident", "_route_incident"),
    }).drop("_tid_incident", "_route_incident")


def exempt(prefix: str = "") -> Column:
    return ((F.col(prefix + "affected_by_mass_bug") == 1)
            | (F.col(prefix + "affected_by_discreting_bug") == 1)
            | (F.col(prefix + "corrected_dispute") == 1))


def final_verdict(rows: DataFrame) -> DataFrame:
    """Add exempt, final_result and final_POD_result (0/1, never null)."""
    ex = exempt()
    ff = F.coalesce(F.col("fully_driver_result") == FAKE_FAIL, F.lit(False))
    return rows.withColumns({
        "exempt": ex.cast("int"),
        "final_result": (ff & ~ex).cast("int"),
        "final_POD_result": ((F.col("Final_Unqualified_POD_sample") == 1) & ~ex).cast("int"),
    })


def adjudicate(cleaned: DataFrame, side: SideTables) -> DataFrame:
    """Cleaned rows -> adjudicated rows (same rows, eight 0/1 columns added)."""
    return final_verdict(apply_exemptions(cleaned, side)).select(*ADJUDICATED_COLUMNS)
