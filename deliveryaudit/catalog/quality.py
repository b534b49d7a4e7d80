"""Data-quality jobs."""

from __future__ import annotations

from ..operators import quality
from .common import (
    store_rows,
    store_stage_sql,
    tables_of,
)


def export_quality_report(spark, tables_dir):
    """Per export file: lines, repeated keys, late and legacy lines, superseded or not."""
    return quality.export_quality_report(tables_of(spark, tables_dir).attempt_rows)


def hub_reference_check(spark, tables_dir):
    """Hubs used by landed rows that are missing from the hub list or deleted."""
    t = tables_of(spark, tables_dir)
    return quality.hub_reference_check(store_rows(t), t.hubs)


def orphan_side_records(spark, tables_dir):
    """Reviews, disputes and parcel incident reports that point at no landed row."""
    t = tables_of(spark, tables_dir)
    return quality.orphan_side_records(store_rows(t), t.pod_reviews, t.disputes, t.incident_form_v1,
                                       t.incident_form_v2)


def reviewer_agreement(spark, tables_dir):
    """Waypoints reviewed more than once and whether their photo-review verdicts agree."""
    t = tables_of(spark, tables_dir)
    return quality.reviewer_agreement(t.pod_reviews, t.sheet_manifest)


# ------------------------------------------------------------ reference SQL

REVIEWER_AGREEMENT_SQL = r"""
WITH counted AS (
  SELECT waypoint_id, review_id, sheet_url, lower(regexp_replace(verdict, '^\s+|\s+$', '', 'g')) AS v
  FROM pod_reviews
  WHERE waypoint_id IS NOT NULL AND sheet_url IN (SELECT url FROM sheet_manifest WHERE kind = 'pod_review'))
SELECT waypoint_id, count(DISTINCT review_id) AS reviews, count(DISTINCT sheet_url) AS sheets,
       count(DISTINCT CASE WHEN v = 'unqualified' THEN review_id END) AS unqualified_reviews,
       count(DISTINCT v) = 1 AS agree
FROM counted WHERE v <> '' GROUP BY waypoint_id HAVING count(DISTINCT review_id) >= 2"""

EXPORT_QUALITY_REPORT_SQL = """
WITH files AS (
  SELECT export_id, any_value(feed) AS feed, any_value(export_date) AS export_date,
         any_value(exported_at) AS exported_at, count(*) AS lines,
         count(DISTINCT (order_id, waypoint_id, coalesce(waypoint_photo_id, -9223372036854775808),
                         waypoint_photo_id IS NULL)) AS distinct_keys,
         count(*) FILTER (WHERE attempt_date < export_date) AS late_lines,
         count(*) FILTER (WHERE schema_version = 1) AS legacy_lines
  FROM attempt_rows GROUP BY export_id)
SELECT export_id, feed, export_date, exported_at, lines, distinct_keys, lines - distinct_keys AS repeated_lines,
       late_lines, legacy_lines,
       EXISTS (SELECT 1 FROM files g WHERE g.feed = f.feed AND g.export_date = f.export_date
               AND (g.exported_at > f.exported_at
                    OR (g.exported_at = f.exported_at AND g.export_id > f.export_id))) AS superseded
FROM files f"""

HUB_REFERENCE_CHECK_SQL = f"""WITH {store_stage_sql()}
SELECT s.hub_id, CASE WHEN h.hub_id IS NULL THEN 'missing' ELSE 'deleted' END AS status,
       count(*) AS rows, count(DISTINCT s.waypoint_id) AS waypoints
FROM store s LEFT JOIN hubs h ON h.hub_id = s.hub_id
WHERE h.hub_id IS NULL OR h.is_deleted
GROUP BY s.hub_id, h.hub_id"""

ORPHAN_SIDE_RECORDS_SQL = f"""WITH {store_stage_sql()}
SELECT 'pod_reviews' AS source, review_id AS record_id,
       CASE WHEN waypoint_id IS NULL THEN 'null key' ELSE 'unknown key' END AS problem
FROM pod_reviews WHERE waypoint_id IS NULL OR waypoint_id NOT IN (SELECT waypoint_id FROM store)
UNION ALL
SELECT 'disputes', dispute_id, CASE WHEN waypoint_id IS NULL THEN 'null key' ELSE 'unknown key' END
FROM disputes WHERE waypoint_id IS NULL OR waypoint_id NOT IN (SELECT waypoint_id FROM store)
UNION ALL
SELECT 'incident_form_v1', response_id, CASE WHEN tracking_id IS NULL THEN 'null key' ELSE 'unknown key' END
FROM incident_form_v1 WHERE tracking_id IS NULL OR tracking_id NOT IN (SELECT tracking_id FROM store)
UNION ALL
SELECT 'incident_form_v2', response_id, CASE WHEN tracking_id IS NULL THEN 'null key' ELSE 'unknown key' END
FROM incident_form_v2 WHERE scope = 'Single report'
  AND (tracking_id IS NULL OR tracking_id NOT IN (SELECT tracking_id FROM store))"""
