"""Shared inputs of the catalog jobs: example run parameters and the lazily built stages."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ..operators import cleaning, exemptions
from ..operators.exemptions import SideTables
from ..schema import ADJUDICATED_COLUMNS
from ..session import materialize
from ..sources.tables import AuditTables

# The range of a standard report run.
REPORT_FROM, REPORT_TO = "2022-09-20", "2023-01-15"
# A one-month window used by the range readers and by the daily write-back.
MONTH_FROM, MONTH_TO = "2022-10-01", "2022-10-31"
SPLIT_FROM, SPLIT_TO = "2022-11-01", "2022-11-30"
# Training and sampling ranges of the review model.
TRAINING_FROM, TRAINING_TO = "2022-10-20", "2022-12-17"
SAMPLING_FROM, SAMPLING_TO = "2022-12-11", "2022-12-27"
# Side records filed after this instant are "late" for restatement.
RESTATEMENT_CUTOFF = dt.datetime(2022, 12, 31, 0, 0, 0)
SAMPLE_SEED = 20221227


def tables_of(spark: SparkSession, tables_dir: str) -> AuditTables:
    return AuditTables(spark, tables_dir)


def built(t: AuditTables, kind: str, build):
    """A stage that several parts of one job need, built on first use and forgotten with the job's tables."""
    kept = t.__dict__.setdefault("_built", {})
    if kind not in kept:
        kept[kind] = build()
    return kept[kind]


def landed_rows(t: AuditTables) -> DataFrame:
    """The attempt store's rows, not written: few lines are moved to land them, so each plan can do it for the columns it needs."""
    return built(t, "landed_rows", lambda: cleaning.land_exports(t.attempt_rows))


def store_rows(t: AuditTables) -> DataFrame:
    """The landed attempt store, written once so every later plan scans a table."""
    return built(t, "attempt_store", lambda: materialize(cleaning.land_exports(t.attempt_rows), "attempt_store"))


def cleaned_rows(t: AuditTables) -> DataFrame:
    """All cleaned rows, written once."""
    return built(t, "cleaned_rows", lambda: materialize(cleaning.clean_attempts(store_rows(t))[0], "cleaned_rows"))


def adjudicated_plan(t: AuditTables, lo=None, hi=None) -> DataFrame:
    """Adjudicated rows attempted in the range, or all, for a job that reads them once.

    Nothing is written in between, so only the columns and rows that the job needs
    are read and moved.
    """
    # The rows lie by parcel after cleaning, as the flags need them.
    rows = cleaning.clean_attempts(landed_rows(t), lo, hi)[0]
    return exemptions.adjudicate(rows, SideTables.from_tables(t))


def adjudicated_rows(t: AuditTables, lo=None, hi=None, columns=ADJUDICATED_COLUMNS) -> DataFrame:
    """These ``columns`` of adjudicated rows, written once for a job that reads them several times."""
    return built(t, f"adjudicated_rows {lo} {hi} {columns}",
                 lambda: materialize(adjudicated_plan(t, lo, hi).select(*columns), "adjudicated_rows"))


def rows_with_outage_flags(t: AuditTables) -> DataFrame:
    return exemptions.with_outage_flags(store_rows(t), t.outage_windows)


def stored_waypoints(t: AuditTables) -> DataFrame:
    return store_rows(t).select("waypoint_id").distinct()


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect, tables registered as views under their own
# names). Each job below that has an exactly stated result carries a *_SQL
# constant built from these stages; tests compare the job with it.
# ---------------------------------------------------------------------------

_STORE_COLUMNS_SQL = """export_id, feed, export_date, exported_at, row_no, schema_version, order_id,
    waypoint_id, waypoint_photo_id, transaction_id, route_id, driver_id, shipper_id, hub_id, tracking_id,
    attempt_datetime, attempt_date, hub_name, region, driver_name, driver_contact, shipper_name,
    sales_channel, callee, link_to_search_callee, reason, reason_no, pod_photo, fail_pod_reason,
    count_call_log, count_valid_call_log, f_after_10pm, f_min_calls, f_call_gap, f_call_before_fail,
    f_ring_time, f_no_success_call, f_no_standard_call, f_no_photo, result, fully_driver_result"""

_FLAGS = ("f_after_10pm", "f_min_calls", "f_call_gap", "f_call_before_fail", "f_ring_time",
          "f_no_success_call", "f_no_standard_call", "f_no_photo")
_DECIMAL_RE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def _flag_sql(c: str) -> str:
    return (f"CASE WHEN {c} = '-' THEN 0.0 WHEN regexp_matches(trim({c}), '{_DECIMAL_RE}') "
            f"THEN CAST(trim({c}) AS DOUBLE) END")


def _readable_sql(c: str) -> str:
    return f"({c} IS NULL OR {c} = '-' OR regexp_matches(trim({c}), '{_DECIMAL_RE}'))"


def store_stage_sql() -> str:
    """CTEs up to ``store``: newest export per feed-day, last line per key, legacy flags derived."""
    cols = _STORE_COLUMNS_SQL.replace(
        "f_no_standard_call, f_no_photo,",
        "CASE WHEN schema_version = 1 THEN (CASE WHEN count_call_log = 0 THEN '1' ELSE '0' END) "
        "ELSE f_no_standard_call END AS f_no_standard_call, "
        "CASE WHEN schema_version = 1 THEN (CASE WHEN pod_photo = 'no photo' THEN '1' ELSE '0' END) "
        "ELSE f_no_photo END AS f_no_photo,")
    return f"""
files AS (SELECT DISTINCT export_id, feed, export_date, exported_at FROM attempt_rows),
winners AS (
  SELECT export_id FROM (
    SELECT export_id, row_number() OVER (PARTITION BY feed, export_date
                                         ORDER BY exported_at DESC, export_id DESC) AS rn
    FROM files) WHERE rn = 1),
last_lines AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY export_id, order_id, waypoint_id, waypoint_photo_id
                                 ORDER BY row_no DESC) AS rn
    FROM attempt_rows WHERE export_id IN (SELECT export_id FROM winners)) WHERE rn = 1),
store AS (SELECT {cols} FROM last_lines)"""


def cleaned_stage_sql(lo: str | None = None, hi: str | None = None) -> str:
    """CTEs up to ``cleaned``: typed flags, defaults, driver type, channel, first attempt date."""
    readable = " AND ".join(_readable_sql(c) for c in _FLAGS)
    in_range = f"attempt_date BETWEEN DATE '{lo}' AND DATE '{hi}' AND " if lo and hi else ""
    typed = ", ".join(f"{_flag_sql(c)} AS {c}" for c in _FLAGS)
    return store_stage_sql() + f""",
in_range AS (SELECT * FROM store WHERE {in_range}{readable}),
typed AS (
  SELECT * REPLACE ({typed},
                    coalesce(count_call_log, 0) AS count_call_log,
                    coalesce(fully_driver_result, result) AS fully_driver_result,
                    CASE WHEN contains(tracking_id, 'SPE') THEN 'Shopee'
                         WHEN contains(tracking_id, 'NLVN') THEN 'Lazada'
                         WHEN contains(tracking_id, 'KNJVN') THEN 'Tiktok'
                         WHEN contains(sales_channel, 'RSPVNSPEVN') THEN 'Shopee'
                         ELSE sales_channel END AS sales_channel),
         CASE WHEN contains(upper(driver_name), 'NEXT') THEN 'fulltime'
              WHEN contains(upper(driver_name), 'AGAR') OR contains(upper(driver_name), '518-FRLA')
                OR contains(upper(driver_name), 'XDOCT') OR contains(upper(driver_name), 'XDOCK')
                OR contains(upper(driver_name), '936-TSS') OR contains(upper(driver_name), 'GRAB')
                THEN '3PLs'
              WHEN contains(upper(driver_name), 'FRLA') THEN 'freelancer'
              ELSE 'others' END AS driver_type
  FROM in_range),
cleaned AS (
  SELECT * REPLACE (CASE WHEN driver_type = '3PLs' THEN 'need_to_check'
                         ELSE fully_driver_result END AS fully_driver_result),
         min(attempt_date) OVER (PARTITION BY tracking_id) AS first_attempt_date
  FROM typed)"""


def outage_stage_sql(source: str, name: str) -> str:
    """CTE ``name``: rows of ``source`` with sys_out, car_out and affected_by_mass_bug."""
    return f""",
{name}_raw AS (
  SELECT s.*,
    CASE WHEN EXISTS (SELECT 1 FROM outage_windows o WHERE o.prefixes IS NULL
                      AND s.attempt_datetime BETWEEN o.start_ts AND o.end_ts) THEN 1 ELSE 0 END AS sys_out,
    CASE WHEN EXISTS (SELECT 1 FROM outage_windows o WHERE o.prefixes IS NOT NULL
                      AND s.attempt_datetime BETWEEN o.start_ts AND o.end_ts
                      AND (coalesce(list_contains(o.prefixes, substring(s.callee, 1, 2)), false)
                           OR coalesce(list_contains(o.prefixes, substring(s.driver_contact, 3, 2)), false)))
         THEN 1 ELSE 0 END AS car_out
  FROM {source} s),
{name} AS (SELECT *, greatest(sys_out, car_out) AS affected_by_mass_bug FROM {name}_raw)"""


def side_stage_sql(cutoff: str | None = None, suffix: str = "") -> str:
    """CTEs rv, dp, v1_ok, v2_ok, routes_ok (with ``suffix``) from side records filed up to ``cutoff``."""
    rv = "pod_reviews" if cutoff is None else f"(SELECT * FROM pod_reviews WHERE reviewed_at <= TIMESTAMP '{cutoff}')"
    dp = "disputes" if cutoff is None else f"(SELECT * FROM disputes WHERE submitted_at <= TIMESTAMP '{cutoff}')"
    f1 = ("incident_form_v1" if cutoff is None
          else f"(SELECT * FROM incident_form_v1 WHERE submitted_at <= TIMESTAMP '{cutoff}')")
    f2 = ("incident_form_v2" if cutoff is None
          else f"(SELECT * FROM incident_form_v2 WHERE submitted_at <= TIMESTAMP '{cutoff}')")
    s = suffix
    return f""",
rv{s} AS (
  SELECT waypoint_id, 1 AS pod_sample, max(CASE WHEN verdict = 'Unqualified' THEN 1 ELSE 0 END) AS unq
  FROM {rv} WHERE waypoint_id IS NOT NULL AND sheet_url IN
    (SELECT url FROM sheet_manifest WHERE kind = 'pod_review' AND url IS NOT NULL)
  GROUP BY waypoint_id),
dp{s} AS (
  SELECT waypoint_id, 1 AS disputing,
         arg_min(CASE WHEN status IN ('Corrected', 'Product xin loại trừ', 'no') THEN 1 ELSE 0 END,
                 dispute_id) AS corrected
  FROM {dp} WHERE waypoint_id IS NOT NULL AND sheet_url IN
    (SELECT url FROM sheet_manifest WHERE kind = 'dispute' AND url IS NOT NULL)
  GROUP BY waypoint_id),
v1_first{s} AS (
  SELECT tracking_id FROM (
    SELECT tracking_id, decision,
           row_number() OVER (PARTITION BY tracking_id ORDER BY response_id) AS rn
    FROM {f1} WHERE tracking_id IS NOT NULL) WHERE rn = 1 AND decision = 'accept'),
v2_single{s} AS (
  SELECT DISTINCT tracking_id FROM {f2}
  WHERE decision = 'accept' AND scope = 'Single report' AND tracking_id IS NOT NULL),
route_list{s} AS (
  SELECT DISTINCT CAST(p AS BIGINT) AS route_id FROM (
    SELECT trim(unnest(string_split(route_ids, ';'))) AS p FROM {f2}
    WHERE decision = 'accept' AND scope = 'Route report' AND route_ids IS NOT NULL)
  WHERE regexp_matches(p, '^[+-]?[0-9]+$'))"""


def adjudicated_stage_sql(lo: str | None = None, hi: str | None = None) -> str:
    """CTEs up to ``adjudicated`` for stored rows attempted in [lo, hi], or all."""
    return cleaned_stage_sql(lo, hi) + outage_stage_sql("cleaned", "massed") + side_stage_sql() + f""",
tid_ok AS (SELECT tracking_id FROM massed GROUP BY tracking_id HAVING min(affected_by_mass_bug) = 0),
route_ok AS (SELECT route_id FROM massed WHERE route_id IS NOT NULL GROUP BY route_id
             HAVING min(affected_by_mass_bug) = 0),
flagged AS (
  SELECT m.* EXCLUDE (sys_out, car_out, affected_by_mass_bug),
    coalesce(rv.pod_sample, 0) AS POD_sample_flag,
    coalesce(rv.unq, 0) AS Final_Unqualified_POD_sample,
    coalesce(dp.disputing, 0) AS disputing,
    coalesce(dp.corrected, 0) AS corrected_dispute,
    m.affected_by_mass_bug,
    CASE WHEN (m.tracking_id IN (SELECT tracking_id FROM v1_first UNION SELECT tracking_id FROM v2_single)
               AND m.tracking_id IN (SELECT tracking_id FROM tid_ok))
           OR (m.route_id IN (SELECT route_id FROM route_list)
               AND m.route_id IN (SELECT route_id FROM route_ok))
         THEN 1 ELSE 0 END AS affected_by_discreting_bug
  FROM massed m LEFT JOIN rv ON rv.waypoint_id = m.waypoint_id
                LEFT JOIN dp ON dp.waypoint_id = m.waypoint_id),
adjudicated AS (
  SELECT *,
    CASE WHEN fully_driver_result = 'fake_fail' AND corrected_dispute = 0 AND affected_by_mass_bug = 0
              AND affected_by_discreting_bug = 0 THEN 1 ELSE 0 END AS final_result,
    CASE WHEN Final_Unqualified_POD_sample = 1 AND corrected_dispute = 0 AND affected_by_mass_bug = 0
              AND affected_by_discreting_bug = 0 THEN 1 ELSE 0 END AS final_POD_result
  FROM flagged)"""


CLEAN_COLUMNS_SQL = _STORE_COLUMNS_SQL + ", driver_type, first_attempt_date"
ADJUDICATED_COLUMNS_SQL = (CLEAN_COLUMNS_SQL + ", POD_sample_flag, Final_Unqualified_POD_sample, "
                           "disputing, corrected_dispute, affected_by_mass_bug, "
                           "affected_by_discreting_bug, final_result, final_POD_result")
STORE_COLUMNS_SQL = _STORE_COLUMNS_SQL


def upserted_volume_sql() -> str:
    return """,
volume AS (
  SELECT dest_hub_date, dest_hub_id, dest_hub_name, volume_of_ontime_kpi FROM (
    SELECT *, row_number() OVER (PARTITION BY dest_hub_date, dest_hub_id
                                 ORDER BY loaded_at DESC, line_no DESC) AS rn
    FROM hub_volume) WHERE rn = 1)"""
