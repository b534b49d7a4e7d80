"""Cleaning and landing jobs."""

from __future__ import annotations

from ..functions.drivers import report_driver_type
from ..operators import cleaning, model
from ..session import output_dir, work_dir
from ..sources import store
from .common import (
    CLEAN_COLUMNS_SQL,
    MONTH_FROM,
    MONTH_TO,
    REPORT_FROM,
    REPORT_TO,
    SPLIT_FROM,
    SPLIT_TO,
    STORE_COLUMNS_SQL,
    adjudicated_plan,
    adjudicated_stage_sql,
    cleaned_stage_sql,
    store_rows,
    store_stage_sql,
    tables_of,
)


def dedup_keep_last(spark, tables_dir):
    """Raw export lines with repeated lines of each file reduced to the last one per key."""
    return cleaning.dedup_keep_last(tables_of(spark, tables_dir).attempt_rows)


def migrate_legacy_schema(spark, tables_dir):
    """The two evidence flags of every raw line after bringing legacy-layout lines to the current layout."""
    rows = cleaning.migrate_legacy_schema(tables_of(spark, tables_dir).attempt_rows)
    return rows.select("export_id", "row_no", "schema_version", "f_no_standard_call", "f_no_photo")


def drop_obsolete_columns(spark, tables_dir):
    """Raw export lines without the saved index, the retired 8 PM rule and the stale first attempt date."""
    return cleaning.drop_obsolete_columns(tables_of(spark, tables_dir).attempt_rows)


def drop_empty(spark, tables_dir):
    """Photo-review lines, without lines that name neither a waypoint nor a verdict."""
    return cleaning.drop_empty(tables_of(spark, tables_dir).pod_reviews)


def coerce_types(spark, tables_dir, quarantine_dir=None):
    """Raw lines with typed evidence flags; lines with unreadable flag text go to the table at ``quarantine_dir``."""
    typed, quarantine = cleaning.coerce_types(tables_of(spark, tables_dir).attempt_rows)
    quarantine.write.mode("overwrite").parquet(quarantine_dir or output_dir(spark, "flag_quarantine"))
    return typed


def fill_defaults(spark, tables_dir):
    """Call counts and driver verdicts of raw lines with their defaults filled in."""
    rows = cleaning.fill_defaults(tables_of(spark, tables_dir).attempt_rows)
    return rows.select("export_id", "row_no", "count_call_log", "result", "fully_driver_result")


def override_3pl_verdict(spark, tables_dir):
    """Driver verdicts after filling defaults and forcing third-party carrier drivers to need_to_check."""
    rows = cleaning.fill_defaults(tables_of(spark, tables_dir).attempt_rows)
    rows = cleaning.override_3pl_verdict(rows.withColumn("driver_type", report_driver_type("driver_name")))
    return rows.select("export_id", "row_no", "driver_name", "driver_type", "result", "fully_driver_result")


def filter_date_range(spark, tables_dir):
    """Landed rows attempted in the example month."""
    return cleaning.filter_date_range(store_rows(tables_of(spark, tables_dir)), MONTH_FROM, MONTH_TO)


def ingest_daily_exports(spark, tables_dir):
    """Land every export file into a new store and read it back."""
    path = work_dir(spark, "attempt_store")
    store.land_into_store(spark, tables_of(spark, tables_dir).attempt_rows, path)
    return store.read_store(spark, path)


def scan_date_range(spark, tables_dir):
    """Land the exports of the example month, then read the store partitions of files covering it."""
    path = work_dir(spark, "attempt_store")
    exports = cleaning.filter_date_range(tables_of(spark, tables_dir).attempt_rows, MONTH_FROM, MONTH_TO, "export_date")
    store.land_into_store(spark, exports, path)
    return store.scan_date_range(spark, path, MONTH_FROM, MONTH_TO)


def clean_attempts(spark, tables_dir, quarantine_dir=None):
    """Cleaned rows of the report range; unreadable lines go to the table at ``quarantine_dir``."""
    t = tables_of(spark, tables_dir)
    cleaned, quarantine = cleaning.clean_attempts(store_rows(t), REPORT_FROM, REPORT_TO)
    quarantine.write.mode("overwrite").parquet(quarantine_dir or output_dir(spark, "clean_quarantine"))
    return cleaned


def flag_quarantine(spark, tables_dir):
    """Landed lines whose flag text cannot be read: one row per unreadable cell, for operators to fix."""
    return cleaning.coerce_types(store_rows(tables_of(spark, tables_dir)))[1]


def first_attempt_date(spark, tables_dir):
    """Each parcel's first attempt date within the example split month."""
    rows = cleaning.filter_date_range(store_rows(tables_of(spark, tables_dir)), SPLIT_FROM, SPLIT_TO)
    return cleaning.first_attempt_dates(rows)


def review_candidates(spark, tables_dir):
    """Undecided attempts of drivers not known to be full-time, as the review model scores them."""
    return model.review_candidates(adjudicated_plan(tables_of(spark, tables_dir)))


def training_rows(spark, tables_dir):
    """Decided attempts with the confirmed fake-fail label, as the review model learns from them."""
    return model.training_rows(adjudicated_plan(tables_of(spark, tables_dir)))


# ------------------------------------------------------------ reference SQL

_FLAG_NAMES = ("f_after_10pm", "f_min_calls", "f_call_gap", "f_call_before_fail", "f_ring_time",
               "f_no_success_call", "f_no_standard_call", "f_no_photo")
_NUM = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"

DEDUP_KEEP_LAST_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY export_id, order_id, waypoint_id, waypoint_photo_id
                               ORDER BY row_no DESC) AS rn
  FROM attempt_rows) WHERE rn = 1"""

MIGRATE_LEGACY_SCHEMA_SQL = """
SELECT export_id, row_no, schema_version,
  CASE WHEN schema_version = 1 THEN (CASE WHEN count_call_log = 0 THEN '1' ELSE '0' END)
       ELSE f_no_standard_call END AS f_no_standard_call,
  CASE WHEN schema_version = 1 THEN (CASE WHEN pod_photo = 'no photo' THEN '1' ELSE '0' END)
       ELSE f_no_photo END AS f_no_photo
FROM attempt_rows"""

DROP_OBSOLETE_COLUMNS_SQL = """
SELECT * EXCLUDE (saved_index, f_before_8pm, first_attempt_date) FROM attempt_rows"""

DROP_EMPTY_SQL = """
SELECT review_id, sheet_url, waypoint_id, verdict FROM pod_reviews
WHERE waypoint_id IS NOT NULL OR verdict IS NOT NULL"""

COERCE_TYPES_SQL = "SELECT * REPLACE (" + ", ".join(
    f"CASE WHEN {c} = '-' THEN 0.0 WHEN regexp_matches(trim({c}), '{_NUM}') "
    f"THEN CAST(trim({c}) AS DOUBLE) END AS {c}" for c in _FLAG_NAMES) + ") FROM attempt_rows WHERE " + \
    " AND ".join(f"({c} IS NULL OR {c} = '-' OR regexp_matches(trim({c}), '{_NUM}'))" for c in _FLAG_NAMES)

FILL_DEFAULTS_SQL = """
SELECT export_id, row_no, coalesce(count_call_log, 0) AS count_call_log, result,
       coalesce(fully_driver_result, result) AS fully_driver_result
FROM attempt_rows"""

_REPORT_DRIVER_TYPE_SQL = """CASE WHEN contains(upper(driver_name), 'NEXT') THEN 'fulltime'
   WHEN contains(upper(driver_name), 'AGAR') OR contains(upper(driver_name), '518-FRLA')
     OR contains(upper(driver_name), 'XDOCT') OR contains(upper(driver_name), 'XDOCK')
     OR contains(upper(driver_name), '936-TSS') OR contains(upper(driver_name), 'GRAB') THEN '3PLs'
   WHEN contains(upper(driver_name), 'FRLA') THEN 'freelancer' ELSE 'others' END"""

OVERRIDE_3PL_VERDICT_SQL = f"""
SELECT export_id, row_no, driver_name, driver_type, result,
       CASE WHEN driver_type = '3PLs' THEN 'need_to_check'
            ELSE coalesce(fully_driver_result, result) END AS fully_driver_result
FROM (SELECT *, {_REPORT_DRIVER_TYPE_SQL} AS driver_type FROM attempt_rows)"""

FILTER_DATE_RANGE_SQL = f"""WITH {store_stage_sql()}
SELECT * FROM store WHERE attempt_date BETWEEN DATE '{MONTH_FROM}' AND DATE '{MONTH_TO}'"""

INGEST_DAILY_EXPORTS_SQL = f"""WITH {store_stage_sql()}
SELECT {STORE_COLUMNS_SQL} FROM store"""

SCAN_DATE_RANGE_SQL = f"""WITH {store_stage_sql()}
SELECT * FROM store WHERE export_date BETWEEN DATE '{MONTH_FROM}' AND DATE '{MONTH_TO}'"""

CLEAN_ATTEMPTS_SQL = f"""WITH {cleaned_stage_sql(REPORT_FROM, REPORT_TO)}
SELECT {CLEAN_COLUMNS_SQL} FROM cleaned"""

FIRST_ATTEMPT_DATE_SQL = f"""WITH {store_stage_sql()}
SELECT tracking_id, min(attempt_date) AS first_attempt_date FROM store
WHERE attempt_date BETWEEN DATE '{SPLIT_FROM}' AND DATE '{SPLIT_TO}' GROUP BY tracking_id"""

REVIEW_CANDIDATES_SQL = f"""WITH {adjudicated_stage_sql()}
SELECT order_id, waypoint_id, waypoint_photo_id, export_id, reason, hub_id, region, driver_id,
       f_after_10pm, f_min_calls, f_call_gap, f_call_before_fail, f_ring_time, f_no_success_call,
       f_no_standard_call, f_no_photo, final_result
FROM adjudicated WHERE driver_type IS DISTINCT FROM 'fulltime' AND result = 'need_to_check'"""

TRAINING_ROWS_SQL = f"""WITH {adjudicated_stage_sql()}
SELECT order_id, waypoint_id, waypoint_photo_id, export_id, attempt_datetime, reason, hub_id, region,
       f_after_10pm, f_min_calls, f_call_gap, f_call_before_fail, f_ring_time, f_no_success_call,
       f_no_standard_call, f_no_photo, final_result
FROM adjudicated WHERE result IS DISTINCT FROM 'need_to_check'"""

FLAG_QUARANTINE_SQL = f"WITH {store_stage_sql()}\n" + "\nUNION ALL\n".join(
    f"SELECT export_id, row_no, '{c}' AS column, {c} AS value FROM store "
    f"WHERE NOT ({c} IS NULL OR {c} = '-' OR regexp_matches(trim({c}), '{_NUM}'))" for c in _FLAG_NAMES)
