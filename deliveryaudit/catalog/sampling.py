"""Driver risk and review-sample jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ..operators import model, sampling
from ..plans import report, review
from ..session import work_dir
from .common import (
    SAMPLE_SEED,
    SAMPLING_FROM,
    SAMPLING_TO,
    adjudicated_plan,
    adjudicated_rows,
    adjudicated_stage_sql,
    tables_of,
)
from .model import trained_model


def driver_fail_rate(spark, tables_dir):
    """Per non-fulltime driver: failed and successful waypoints, failure share, risk tier."""
    return sampling.driver_fail_rate(tables_of(spark, tables_dir).route_stats)


def review_yield(spark, tables_dir):
    """Per driver risk tier: share of attempts reviewed and of reviews that found an unqualified photo."""
    t = tables_of(spark, tables_dir)
    return sampling.review_yield(adjudicated_plan(t), sampling.driver_fail_rate(t.route_stats))


def risky_candidates(spark, tables_dir) -> DataFrame:
    t = tables_of(spark, tables_dir)
    cands = model.review_candidates(adjudicated_rows(t, SAMPLING_FROM, SAMPLING_TO))
    cols = ["export_id", "order_id", "waypoint_id", "waypoint_photo_id", "reason", "hub_id", "region",
            "driver_id", *model.FLAG_COLUMNS, "final_result"]
    return sampling.join_driver_risk(cands.select(*cols), sampling.driver_fail_rate(t.route_stats))


def join_driver_risk(spark, tables_dir):
    """Review candidates of the sampling range with their driver's failure share and tier."""
    return risky_candidates(spark, tables_dir)


def stratified_sample(spark, tables_dir):
    """Seeded draw of 50%, 15% and 5% of the candidates of risk tiers 0, 1 and 2."""
    return sampling.stratified_sample(risky_candidates(spark, tables_dir), SAMPLE_SEED)


def cap_per_driver(spark, tables_dir):
    """Candidates capped at 50 seeded rows per driver when there are 11,000 or more."""
    risky = report.materialize(spark, risky_candidates(spark, tables_dir), work_dir(spark, "candidates"))
    return sampling.cap_per_driver(risky, SAMPLE_SEED)


def review_sample(spark, tables_dir):
    """Draw the manual review sample of the sampling range and write it as CSV."""
    t = tables_of(spark, tables_dir)
    trained = trained_model(spark, tables_dir)
    adj = adjudicated_plan(t, SAMPLING_FROM, SAMPLING_TO)
    return review.draw_review_sample(spark, adj, t.route_stats, trained.model_dir, SAMPLE_SEED,
                                     work_dir(spark, "review_sample"))


# ------------------------------------------------------------ reference SQL

_RATES_SQL = """
route_typed AS (
  SELECT *, CASE WHEN contains(driver_name, 'NEXT') THEN 'fulltime'
                 WHEN contains(driver_name, 'FRLA') THEN 'freelancer'
                 WHEN contains(driver_name, 'FTS') OR contains(driver_name, 'AGAR')
                   OR contains(driver_name, 'XDOCT') OR contains(driver_name, 'TSS')
                   OR contains(driver_name, 'GRAB') OR contains(driver_name, 'RAGA')
                   OR contains(driver_name, 'AHA') THEN '3PLs' ELSE 'others' END AS t
  FROM route_stats),
sums AS (
  SELECT driver_id, CAST(coalesce(sum(fail_waypoints_on_route), 0) AS BIGINT) AS sum_fail_waypoints,
         CAST(coalesce(sum(success_waypoints_on_route), 0) AS BIGINT) AS sum_success_waypoints
  FROM route_typed WHERE t <> 'fulltime' AND driver_id IS NOT NULL GROUP BY driver_id),
rates AS (
  SELECT *, sum_fail_waypoints + sum_success_waypoints AS total,
         CASE WHEN sum_fail_waypoints + sum_success_waypoints = 0 THEN NULL
              ELSE sum_fail_waypoints * 100.0 / (sum_fail_waypoints + sum_success_waypoints) END AS percent_fail
  FROM sums),
tiers AS (
  SELECT *, CAST(CASE WHEN percent_fail > 80 THEN 0 WHEN percent_fail >= 30 AND percent_fail <= 80 THEN 1
                      ELSE 2 END AS INTEGER) AS risk_tier
  FROM rates)"""

DRIVER_FAIL_RATE_SQL = "WITH " + _RATES_SQL + "\nSELECT * FROM tiers"

REVIEW_YIELD_SQL = f"""WITH {adjudicated_stage_sql()}, {_RATES_SQL},
counts AS (
  SELECT risk_tier, count(DISTINCT waypoint_id) AS total_attempt,
         count(DISTINCT CASE WHEN POD_sample_flag = 1 THEN waypoint_id END) AS reviewed,
         count(DISTINCT CASE WHEN Final_Unqualified_POD_sample = 1 THEN waypoint_id END) AS unqualified
  FROM adjudicated a LEFT JOIN tiers r ON r.driver_id = a.driver_id GROUP BY risk_tier)
SELECT *, reviewed / total_attempt AS reviewed_share,
       CASE WHEN reviewed > 0 THEN unqualified / reviewed END AS unqualified_share
FROM counts"""

JOIN_DRIVER_RISK_SQL = f"""WITH {adjudicated_stage_sql(SAMPLING_FROM, SAMPLING_TO)}, {_RATES_SQL}
SELECT a.export_id, a.order_id, a.waypoint_id, a.waypoint_photo_id, a.reason, a.hub_id, a.region, a.driver_id,
       a.f_after_10pm, a.f_min_calls, a.f_call_gap, a.f_call_before_fail, a.f_ring_time, a.f_no_success_call,
       a.f_no_standard_call, a.f_no_photo, a.final_result, r.percent_fail, r.risk_tier
FROM adjudicated a JOIN tiers r ON r.driver_id = a.driver_id
WHERE a.driver_type IS DISTINCT FROM 'fulltime' AND a.result = 'need_to_check'"""


def sample_coverage(spark, tables_dir):
    """Per risk tier of the review sample: candidates, drawn rows, rows kept after the driver cap."""
    t = tables_of(spark, tables_dir)
    trained = trained_model(spark, tables_dir)
    stages = review.draw_stages(spark, adjudicated_plan(t, SAMPLING_FROM, SAMPLING_TO), t.route_stats,
                                trained.model_dir, SAMPLE_SEED, work_dir(spark, "sample_coverage"))
    return review.sample_coverage(*stages)
