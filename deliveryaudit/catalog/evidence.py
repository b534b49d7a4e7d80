"""Evidence jobs: flags from the call log, and how well the exported ones hold up."""

from __future__ import annotations

from ..operators import evidence
from .common import store_rows, store_stage_sql, tables_of


def derive_evidence_flags(spark, tables_dir):
    """The eight evidence flags of every stored row, derived from its calls and photo."""
    t = tables_of(spark, tables_dir)
    return evidence.derive_evidence_flags(store_rows(t), t.call_log)


def evidence_flag_audit(spark, tables_dir):
    """Per hub and flag, how often the exported flag agrees with the call log."""
    t = tables_of(spark, tables_dir)
    return evidence.evidence_flag_audit(store_rows(t), t.call_log)


# ------------------------------------------------------------ reference SQL

_FLAGS = ("f_after_10pm", "f_min_calls", "f_call_gap", "f_call_before_fail", "f_ring_time",
          "f_no_success_call", "f_no_standard_call", "f_no_photo")

_DERIVED = f"""WITH {store_stage_sql()},
calls AS (SELECT DISTINCT ON (call_id) * FROM call_log WHERE direction = 'out'),
derived AS (
  SELECT s.export_id, s.order_id, s.waypoint_id, s.waypoint_photo_id, s.hub_id,
    CASE WHEN CAST(s.attempt_datetime AS TIME) > TIME '22:00:00' THEN 1 ELSE 0 END AS f_after_10pm,
    CASE WHEN (SELECT count(*) FROM calls c WHERE c.waypoint_id = s.waypoint_id) < 3 THEN 1 ELSE 0 END AS f_min_calls,
    CASE WHEN EXISTS (SELECT 1 FROM calls a JOIN calls b ON a.waypoint_id = b.waypoint_id AND a.call_id < b.call_id
                      WHERE a.waypoint_id = s.waypoint_id AND abs(epoch(a.called_at) - epoch(b.called_at)) < 60) THEN 1 ELSE 0 END AS f_call_gap,
    CASE WHEN EXISTS (SELECT 1 FROM calls c WHERE c.waypoint_id = s.waypoint_id AND c.called_at > s.attempt_datetime) THEN 1 ELSE 0 END AS f_call_before_fail,
    CASE WHEN NOT EXISTS (SELECT 1 FROM calls c WHERE c.waypoint_id = s.waypoint_id AND c.outcome = 'answered')
          AND (SELECT count(*) FROM calls c WHERE c.waypoint_id = s.waypoint_id AND c.ring_seconds > 10) < 3 THEN 1 ELSE 0 END AS f_ring_time,
    CASE WHEN NOT EXISTS (SELECT 1 FROM calls c WHERE c.waypoint_id = s.waypoint_id AND c.outcome = 'answered') THEN 1 ELSE 0 END AS f_no_success_call,
    CASE WHEN NOT EXISTS (SELECT 1 FROM calls c WHERE c.waypoint_id = s.waypoint_id) THEN 1 ELSE 0 END AS f_no_standard_call,
    CASE WHEN s.pod_photo = 'no photo' THEN 1 ELSE 0 END AS f_no_photo,
    {', '.join(f"CASE WHEN TRY_CAST(trim(s.{c}) AS DOUBLE) IN (0, 1) THEN TRY_CAST(trim(s.{c}) AS DOUBLE) END AS x{c}" for c in _FLAGS)}
  FROM store s)"""

DERIVE_EVIDENCE_FLAGS_SQL = f"{_DERIVED} SELECT export_id, order_id, waypoint_id, waypoint_photo_id, {', '.join(_FLAGS)} FROM derived"

EVIDENCE_FLAG_AUDIT_SQL = f"""{_DERIVED},
pairs AS ({' UNION ALL '.join(f"SELECT hub_id, '{c}' AS flag, x{c} AS exported, {c} AS derived FROM derived" for c in _FLAGS)})
SELECT hub_id, flag, count(exported) AS assessed, count(*) - count(exported) AS not_assessed,
  count(*) FILTER (exported = 1 AND derived = 1) AS confirmed, count(*) FILTER (exported = 1 AND derived = 0) AS unfounded,
  count(*) FILTER (exported = 0 AND derived = 1) AS missed, avg(CASE WHEN exported IS NOT NULL THEN CAST(exported = derived AS INT) END) AS agreement
FROM pairs GROUP BY hub_id, flag"""
