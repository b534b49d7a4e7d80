"""Data-quality reports: landed export files, hub references, orphan side records, run profile."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.drivers import FREELANCER, FULLTIME, OTHERS, THREE_PL
from ..schema import FAKE_FAIL, LINE_KEY
from ..functions.text import strip_space
from ..session import broadcast_if_small
from .exemptions import REVIEW_SHEET, SINGLE_REPORT, UNQUALIFIED, from_listed_sheets


def export_quality_report(rows: DataFrame) -> DataFrame:
    """One row per export file: line counts, repeated keys, late and legacy lines, superseded.

    Lines are first reduced per (file, line key) so the distinct-key count is a
    plain sum; both aggregations combine map-side, whatever a file's size.
    """
    per_key = rows.groupBy("export_id", *LINE_KEY).agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum((F.col("attempt_date") < F.col("export_date")).cast("int")).alias("_late"),
        F.sum((F.col("schema_version") == 1).cast("int")).alias("_legacy"),
        F.max("feed").alias("feed"), F.max("export_date").alias("export_date"),
        F.max("exported_at").alias("exported_at"))
    files = per_key.groupBy("export_id").agg(
        F.max("feed").alias("feed"), F.max("export_date").alias("export_date"),
        F.max("exported_at").alias("exported_at"),
        F.sum("_n").alias("lines"), F.count(F.lit(1)).alias("distinct_keys"),
        F.coalesce(F.sum("_late"), F.lit(0)).alias("late_lines"),
        F.coalesce(F.sum("_legacy"), F.lit(0)).alias("legacy_lines"))
    w = Window.partitionBy("feed", "export_date").orderBy(
        F.col("exported_at").desc(), F.col("export_id").desc())
    return files.select(
        "export_id", "feed", "export_date", "exported_at", "lines", "distinct_keys",
        (F.col("lines") - F.col("distinct_keys")).alias("repeated_lines"),
        F.col("late_lines").cast("long"), F.col("legacy_lines").cast("long"),
        (F.row_number().over(w) > 1).alias("superseded"))


def hub_reference_check(store: DataFrame, hubs: DataFrame) -> DataFrame:
    """Hubs used by stored rows that are missing from the hub list or marked deleted.

    The problem hubs are found first from the distinct hub ids (a map-side
    distinct); only their rows are then counted, so healthy hubs never reach
    the per-waypoint shuffle.
    """
    dim = broadcast_if_small(hubs.select(F.col("hub_id").alias("_hid"), F.col("is_deleted")))
    used = store.select("hub_id").distinct()
    status = (F.when(F.col("_hid").isNull(), F.lit("missing"))
              .when(F.col("is_deleted"), F.lit("deleted")))
    problems = (used.join(dim, used["hub_id"] == dim["_hid"], "left")
                .withColumn("status", status).where(F.col("status").isNotNull())
                .select("hub_id", "status"))
    problems = broadcast_if_small(problems)
    rows = store.join(problems, "hub_id", "inner")
    per_wp = rows.groupBy("hub_id", "status", "waypoint_id").agg(F.count(F.lit(1)).alias("_n"))
    per_hub = per_wp.groupBy("hub_id", "status").agg(F.sum("_n").alias("rows"),
                                                     F.count("waypoint_id").alias("waypoints"))
    return per_hub.select("hub_id", "status", F.col("rows").cast("long"), F.col("waypoints").cast("long"))


def _orphans(records: DataFrame, source: str, id_col: str, key: str, known: DataFrame) -> DataFrame:
    recs = records.select(F.col(id_col).alias("record_id"), F.col(key).alias("_k"))
    nulls = recs.where(F.col("_k").isNull()).select("record_id", F.lit("null key").alias("problem"))
    unknown = (recs.where(F.col("_k").isNotNull())
               .join(known.withColumnRenamed(key, "_k"), "_k", "left_anti")
               .select("record_id", F.lit("unknown key").alias("problem")))
    return nulls.unionByName(unknown).select(F.lit(source).alias("source"), "record_id", "problem")


def orphan_side_records(store: DataFrame, reviews: DataFrame, disputes: DataFrame,
                        form_v1: DataFrame, form_v2: DataFrame) -> DataFrame:
    """Reviews, disputes and parcel incident reports that point at no stored row."""
    waypoints = store.select("waypoint_id").distinct()
    parcels = store.select("tracking_id").distinct()
    singles = form_v2.where(F.col("scope") == SINGLE_REPORT)
    return (_orphans(reviews, "pod_reviews", "review_id", "waypoint_id", waypoints)
            .unionByName(_orphans(disputes, "disputes", "dispute_id", "waypoint_id", waypoints))
            .unionByName(_orphans(form_v1, "incident_form_v1", "response_id", "tracking_id", parcels))
            .unionByName(_orphans(singles, "incident_form_v2", "response_id", "tracking_id", parcels)))


def run_profile(adjudicated: DataFrame, upserted_volume: DataFrame) -> DataFrame:
    """One-row profile of a report run.

    Attempt rows and volume rows are tagged and unioned so a single
    aggregation yields every figure without a join.
    """
    a = adjudicated.select(
        F.lit(True).alias("_a"), "attempt_date", "driver_name", "hub_name", "driver_type",
        "fully_driver_result", "final_result", F.lit(None).cast("date").alias("_vd"))
    v = upserted_volume.select(
        F.lit(False).alias("_a"), F.lit(None).cast("date").alias("attempt_date"),
        F.lit(None).cast("string").alias("driver_name"), F.lit(None).cast("string").alias("hub_name"),
        F.lit(None).cast("string").alias("driver_type"),
        F.lit(None).cast("string").alias("fully_driver_result"),
        F.lit(None).cast("int").alias("final_result"), F.col("dest_hub_date").alias("_vd"))
    rows = a.unionByName(v)

    def count_if(cond):
        return F.coalesce(F.sum(F.when(F.col("_a") & cond, 1).otherwise(0)), F.lit(0)).cast("long")

    return rows.agg(
        count_if(F.lit(True)).alias("rows"),
        F.count_distinct("attempt_date").alias("attempt_dates"),
        F.count_distinct("driver_name").alias("driver_names"),
        F.count_distinct("hub_name").alias("hub_names"),
        count_if(F.col("driver_type") == FULLTIME).alias("fulltime_rows"),
        count_if(F.col("driver_type") == FREELANCER).alias("freelancer_rows"),
        count_if(F.col("driver_type") == THREE_PL).alias("three_pl_rows"),
        count_if(F.col("driver_type") == OTHERS).alias("others_rows"),
        count_if(F.col("fully_driver_result") == FAKE_FAIL).alias("fake_fail_rows"),
        count_if(F.col("final_result") == 1).alias("final_result_rows"),
        F.max("_vd").alias("latest_volume_date"),
    )


def reviewer_agreement(reviews: DataFrame, manifest: DataFrame) -> DataFrame:
    """Waypoints with two or more photo reviews from listed sheets, and whether the verdicts agree.

    Verdicts are compared without case and surrounding white space; blank ones
    don't count. A repeated line of one review counts once.
    """
    verdict = F.lower(strip_space("verdict"))
    counted = (from_listed_sheets(reviews, manifest, REVIEW_SHEET)
               .where(F.col("waypoint_id").isNotNull()).withColumn("verdict", verdict)
               .where(F.col("verdict") != ""))
    per_waypoint = counted.groupBy("waypoint_id").agg(
        F.count_distinct("review_id").alias("reviews"), F.count_distinct("sheet_url").alias("sheets"),
        F.count_distinct(F.when(F.col("verdict") == UNQUALIFIED.lower(), F.col("review_id"))).alias("unqualified_reviews"),
        (F.min("verdict") == F.max("verdict")).alias("agree"))
    return per_waypoint.where(F.col("reviews") >= 2)
