"""Scorecard jobs."""

from __future__ import annotations

from ..operators import scorecards, volume
from ..plans import report
from .common import (
    adjudicated_plan,
    adjudicated_rows,
    adjudicated_stage_sql,
    cleaned_rows,
    cleaned_stage_sql,
    tables_of,
    upserted_volume_sql,
)


def driver_scorecard(spark, tables_dir):
    """Per driver and day: breaches, fake fails, disputes, exemptions and reviews."""
    return scorecards.driver_scorecard(adjudicated_plan(tables_of(spark, tables_dir)))


def hub_scorecard(spark, tables_dir):
    """Per hub and parcel first-attempt day: the scorecard measures."""
    return scorecards.hub_scorecard(adjudicated_plan(tables_of(spark, tables_dir)))


def channel_scorecard(spark, tables_dir):
    """Per hub, first-attempt day and sales channel: the scorecard measures."""
    return scorecards.channel_scorecard(adjudicated_plan(tables_of(spark, tables_dir)))


def reason_scorecard(spark, tables_dir):
    """Per day, region, hub, driver type, verdict and raw reason: the reason measures."""
    return scorecards.reason_scorecard(adjudicated_plan(tables_of(spark, tables_dir)))


def driver_dispute_outcomes(spark, tables_dir):
    """Per driver and attempt month: disputed waypoints, accepted corrections and their share."""
    return scorecards.driver_dispute_outcomes(adjudicated_plan(tables_of(spark, tables_dir)))


def channel_ff_counts(spark, tables_dir):
    """Parcels with a claimed fake fail per first-attempt day, region and channel."""
    return scorecards.channel_ff_counts(cleaned_rows(tables_of(spark, tables_dir)))


def hub_scorecard_approx(spark, tables_dir):
    """Approximate hub-day dashboard from mergeable distinct-count sketches."""
    return scorecards.hub_scorecard_approx(adjudicated_plan(tables_of(spark, tables_dir)))


def driver_ff_index(spark, tables_dir):
    """Driver scorecard with the hub's reached volume, hub attributes and fake-fail shares."""
    t = tables_of(spark, tables_dir)
    return report.driver_ff_index(adjudicated_plan(t), t.hub_volume, t.hubs)


def hub_ff_index(spark, tables_dir):
    """Hub scorecard with reached volume, hub attributes and fake-fail shares."""
    t = tables_of(spark, tables_dir)
    return report.hub_ff_index(adjudicated_plan(t), t.hub_volume, t.hubs)


def hub_ff_trend(spark, tables_dir):
    """Per hub and week: confirmed fake-fail share of the reached volume and its change."""
    t = tables_of(spark, tables_dir)
    return volume.hub_ff_trend(adjudicated_plan(t), volume.upsert_hub_volume(t.hub_volume))


def reattempts_after_fake_fail(spark, tables_dir):
    """Per hub and month: parcels attempted again after a confirmed fake fail, and how long they waited."""
    columns = ("hub_id", "attempt_date", "waypoint_id", "tracking_id", "attempt_datetime", "final_result")
    return scorecards.reattempts_after_fake_fail(adjudicated_rows(tables_of(spark, tables_dir), columns=columns))


# ------------------------------------------------------------ reference SQL

_FLAG_NAMES = ("f_after_10pm", "f_min_calls", "f_call_gap", "f_call_before_fail", "f_ring_time",
               "f_no_success_call", "f_no_standard_call", "f_no_photo")
_FF = "fully_driver_result = 'fake_fail'"


def _distinct(pred: str, col: str) -> str:
    return f"count(DISTINCT CASE WHEN {pred} THEN {col} END)"


def scorecard_select_sql(group: tuple[str, ...]) -> str:
    """Direct form of the scorecard: one exact distinct count per measure."""
    w = [(c, f"{c} = 1") for c in _FLAG_NAMES] + [
        ("total_attempt", "true"), ("total_fake_fail_attempt", _FF), ("disputing_attempt", "disputing = 1"),
        ("correted_by_disputing_attempt", f"corrected_dispute = 1 AND {_FF}"),
        ("total_attempt_affected_by_mass_bug", f"affected_by_mass_bug = 1 AND {_FF}"),
        ("total_attempt_affected_by_discreting_bug", f"affected_by_discreting_bug = 1 AND {_FF}"),
        ("total_POD_sample_attempt_flag", "POD_sample_flag = 1"),
        ("total_POD_sample_attempt_flag_fake_fail", "Final_Unqualified_POD_sample = 1"),
        ("real_FF_attempt", "final_result = 1")]
    o = [("total_orders", "true"), ("total_fake_fail_orders", _FF), ("disputing_orders", "disputing = 1"),
         ("correted_by_disputing_orders", f"corrected_dispute = 1 AND {_FF}"),
         ("total_orders_affected_by_mass_bug", f"affected_by_mass_bug = 1 AND {_FF}"),
         ("total_orders_affected_by_discreting_bug", f"affected_by_discreting_bug = 1 AND {_FF}"),
         ("total_POD_sample_orders_flag", "POD_sample_flag = 1"),
         ("total_POD_sample_orders_flag_fake_fail", "final_POD_result = 1"),
         ("real_FF_orders", "final_result = 1")]
    cols = ", ".join(group)
    measures = ",\n  ".join([f"{_distinct(p, 'waypoint_id')} AS {n}" for n, p in w]
                            + [f"{_distinct(p, 'order_id')} AS {n}" for n, p in o])
    not_null = " AND ".join(f"{g} IS NOT NULL" for g in group)
    return f"""
SELECT {cols},
  {measures},
  coalesce(list_sort(list(DISTINCT waypoint_id) FILTER (WHERE {_FF})), []::BIGINT[]) AS attempt_fake_fail_list,
  coalesce(list_sort(list(DISTINCT tracking_id) FILTER (WHERE final_result = 1)), []::VARCHAR[])
    AS Final_Fake_fail_tracking_id_list
FROM adjudicated WHERE {not_null}
GROUP BY {cols}"""


_ADJ = adjudicated_stage_sql()
_DRIVER = ("driver_id", "driver_name", "driver_type", "attempt_date", "hub_id", "hub_name", "region")
_HUB = ("first_attempt_date", "hub_id", "hub_name", "region")
_CHANNEL = ("first_attempt_date", "hub_id", "hub_name", "sales_channel")

DRIVER_SCORECARD_SQL = f"WITH {_ADJ}\n" + scorecard_select_sql(_DRIVER)
HUB_SCORECARD_SQL = f"WITH {_ADJ}\n" + scorecard_select_sql(_HUB)
CHANNEL_SCORECARD_SQL = f"WITH {_ADJ}\n" + scorecard_select_sql(_CHANNEL)

_REASON_MEASURES = [("total_attempt", "true"), ("dispute_case", "disputing = 1"),
                    ("dispute_case_corrected", "corrected_dispute = 1"),
                    ("mass_bug_case", "affected_by_mass_bug = 1"),
                    ("discreting_bug_case", "affected_by_discreting_bug = 1"),
                    ("POD_sample", "POD_sample_flag = 1"), ("POD_FF_sample", "Final_Unqualified_POD_sample = 1"),
                    *[(c, f"{c} = 1") for c in _FLAG_NAMES], ("final_result", "final_result = 1")]
REASON_SCORECARD_SQL = f"""WITH {_ADJ}
SELECT attempt_date, region, hub_name, driver_type, fully_driver_result, reason,
  """ + ",\n  ".join(f"{_distinct(p, 'waypoint_id')} AS {n}" for n, p in _REASON_MEASURES) + """
FROM adjudicated
WHERE attempt_date IS NOT NULL AND region IS NOT NULL AND hub_name IS NOT NULL AND driver_type IS NOT NULL
  AND fully_driver_result IS NOT NULL AND reason IS NOT NULL
GROUP BY attempt_date, region, hub_name, driver_type, fully_driver_result, reason"""

CHANNEL_FF_COUNTS_SQL = f"""WITH {cleaned_stage_sql()}
SELECT first_attempt_date, region, sales_channel, count(DISTINCT tracking_id) AS tracking_id
FROM cleaned
WHERE sales_channel IS NOT NULL AND {_FF} AND region IS NOT NULL AND first_attempt_date IS NOT NULL
GROUP BY first_attempt_date, region, sales_channel"""


def ff_index_sql(group: tuple[str, ...], date_col: str) -> str:
    return f"""WITH {_ADJ}{upserted_volume_sql()},
card AS ({scorecard_select_sql(group)}),
joined AS (
  SELECT card.*, v.volume_of_ontime_kpi AS total_orders_reach_lm_hub, h.hub_type, h.opened_on, h.latitude,
         h.longitude, h.daily_capacity, h.manager_contact
  FROM card LEFT JOIN volume v ON v.dest_hub_date = card.{date_col} AND v.dest_hub_id = card.hub_id
            LEFT JOIN hubs h ON h.hub_id = card.hub_id)
SELECT *,
  CASE WHEN coalesce(max(total_orders_reach_lm_hub) OVER (PARTITION BY hub_id, {date_col}), 0) = 0 THEN 0.0
       ELSE total_fake_fail_orders / max(total_orders_reach_lm_hub) OVER (PARTITION BY hub_id, {date_col})
  END AS original_FF_index,
  CASE WHEN coalesce(total_orders_reach_lm_hub, 0) = 0 THEN 0.0
       ELSE real_FF_orders / total_orders_reach_lm_hub END AS actual_fakefail_index
FROM joined"""


DRIVER_FF_INDEX_SQL = ff_index_sql(_DRIVER, "attempt_date")
HUB_FF_INDEX_SQL = ff_index_sql(_HUB, "first_attempt_date")

DRIVER_DISPUTE_OUTCOMES_SQL = f"""WITH {_ADJ},
per_wp AS (
  SELECT driver_id, driver_name, strftime(attempt_date, '%Y-%m') AS attempt_month, waypoint_id,
         max(CASE WHEN disputing = 1 THEN 1 ELSE 0 END) AS d,
         max(CASE WHEN corrected_dispute = 1 THEN 1 ELSE 0 END) AS c,
         max(CASE WHEN {_FF} THEN 1 ELSE 0 END) AS f
  FROM adjudicated WHERE driver_id IS NOT NULL AND driver_name IS NOT NULL AND attempt_date IS NOT NULL
  GROUP BY ALL)
SELECT driver_id, driver_name, attempt_month, count(*) AS attempted_waypoints,
       CAST(sum(f) AS BIGINT) AS fake_fail_waypoints, CAST(sum(d) AS BIGINT) AS disputed_waypoints,
       CAST(sum(c) AS BIGINT) AS corrected_waypoints,
       CASE WHEN sum(d) = 0 THEN NULL ELSE sum(c) / sum(d) END AS correction_share
FROM per_wp GROUP BY driver_id, driver_name, attempt_month"""


HUB_FF_TREND_SQL = f"""WITH {_ADJ}{upserted_volume_sql()},
ff AS (
  SELECT hub_id, CAST(date_trunc('week', first_attempt_date) AS DATE) AS week,
         count(DISTINCT CASE WHEN final_result = 1 THEN order_id END) AS n
  FROM adjudicated GROUP BY ALL),
reached AS (
  SELECT dest_hub_id AS hub_id, CAST(date_trunc('week', dest_hub_date) AS DATE) AS week,
         CAST(sum(volume_of_ontime_kpi) AS BIGINT) AS v
  FROM volume GROUP BY ALL),
weeks AS (
  SELECT hub_id, week, coalesce(n, 0) AS real_FF_orders, v AS total_orders_reach_lm_hub,
         CASE WHEN coalesce(v, 0) = 0 THEN 0.0 ELSE coalesce(n, 0) / v END AS actual_fakefail_index
  FROM ff FULL JOIN reached USING (hub_id, week)),
changes AS (
  SELECT w.*, CASE WHEN w.total_orders_reach_lm_hub > 0 AND b.total_orders_reach_lm_hub > 0
                   THEN w.actual_fakefail_index - b.actual_fakefail_index END AS index_change
  FROM weeks w LEFT JOIN weeks b ON b.hub_id = w.hub_id AND b.week = w.week - 7)
SELECT *, coalesce(index_change > 0, false) AS rising FROM changes"""

REATTEMPTS_AFTER_FAKE_FAIL_SQL = f"""WITH {_ADJ},
waits AS (
  SELECT f.hub_id, CAST(date_trunc('month', f.attempt_date) AS DATE) AS month, f.waypoint_id,
         min(epoch(l.attempt_datetime) - epoch(f.attempt_datetime)) / 3600 AS wait
  FROM adjudicated f LEFT JOIN adjudicated l
    ON l.tracking_id = f.tracking_id AND l.waypoint_id <> f.waypoint_id AND l.attempt_datetime > f.attempt_datetime
  WHERE f.final_result = 1 GROUP BY ALL)
SELECT hub_id, month, count(*) AS real_FF_attempt, count(wait) AS reattempted, avg(wait) AS avg_wait_hours
FROM waits GROUP BY hub_id, month"""
