"""Hub volume jobs."""

from __future__ import annotations

from ..operators import quality, scorecards, volume
from ..plans import report
from ..session import work_dir
from .common import (
    adjudicated_rows,
    adjudicated_stage_sql,
    cleaned_rows,
    cleaned_stage_sql,
    tables_of,
    upserted_volume_sql,
)


def upsert_hub_volume(spark, tables_dir):
    """Merge volume loads and save the merged history as a new version."""
    merged = volume.upsert_hub_volume(tables_of(spark, tables_dir).hub_volume)
    path = work_dir(spark, "volume_history")
    merged.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def slice_volume_to_period(spark, tables_dir):
    """Merged volume within the parcels' first-attempt period."""
    t = tables_of(spark, tables_dir)
    return volume.slice_volume_to_period(volume.upsert_hub_volume(t.hub_volume), cleaned_rows(t))


def volume_gap(spark, tables_dir):
    """Reached volume of the period against the volume the hub scorecard matched."""
    t = tables_of(spark, tables_dir)
    adj = adjudicated_rows(t)
    sliced = volume.slice_volume_to_period(volume.upsert_hub_volume(t.hub_volume), adj)
    return volume.volume_gap(sliced, report.hub_ff_index(adj, t.hub_volume, t.hubs))


def volume_unmatched_hub_days(spark, tables_dir):
    """Hub-days with reached volume that no hub scorecard row matched."""
    t = tables_of(spark, tables_dir)
    adj = adjudicated_rows(t)
    sliced = volume.slice_volume_to_period(volume.upsert_hub_volume(t.hub_volume), adj)
    return volume.volume_unmatched_hub_days(sliced, scorecards.hub_scorecard(adj))


def run_profile(spark, tables_dir):
    """One-row profile of a report run."""
    t = tables_of(spark, tables_dir)
    return quality.run_profile(adjudicated_rows(t), volume.upsert_hub_volume(t.hub_volume))


# ------------------------------------------------------------ reference SQL

UPSERT_HUB_VOLUME_SQL = "WITH unused AS (SELECT 1)" + upserted_volume_sql() + "\nSELECT * FROM volume"

_SLICE = f""",
bounds AS (SELECT min(first_attempt_date) AS lo, max(first_attempt_date) AS hi FROM cleaned),
sliced AS (SELECT v.* FROM volume v, bounds b WHERE v.dest_hub_date BETWEEN b.lo AND b.hi)"""

SLICE_VOLUME_TO_PERIOD_SQL = (f"WITH {cleaned_stage_sql()}{upserted_volume_sql()}{_SLICE}"
                              "\nSELECT * FROM sliced")

_HUB_KEYS = """,
hub_days AS (SELECT DISTINCT first_attempt_date, hub_id FROM adjudicated
             WHERE first_attempt_date IS NOT NULL AND hub_id IS NOT NULL AND hub_name IS NOT NULL
               AND region IS NOT NULL)"""

VOLUME_GAP_SQL = (f"WITH {adjudicated_stage_sql()}"
                  + upserted_volume_sql() + _SLICE + _HUB_KEYS + """,
matched AS (
  SELECT sum(v.volume_of_ontime_kpi) AS m FROM hub_days h
  JOIN (SELECT hub_id, first_attempt_date, count(*) AS n FROM adjudicated
        WHERE first_attempt_date IS NOT NULL AND hub_id IS NOT NULL AND hub_name IS NOT NULL
          AND region IS NOT NULL
        GROUP BY hub_id, first_attempt_date, hub_name, region) c
    ON c.hub_id = h.hub_id AND c.first_attempt_date = h.first_attempt_date
  JOIN volume v ON v.dest_hub_id = h.hub_id AND v.dest_hub_date = h.first_attempt_date)
SELECT CAST(coalesce((SELECT sum(volume_of_ontime_kpi) FROM sliced), 0) AS BIGINT) AS period_volume,
       CAST(coalesce((SELECT m FROM matched), 0) AS BIGINT) AS matched_volume,
       CAST(coalesce((SELECT sum(volume_of_ontime_kpi) FROM sliced), 0) - coalesce((SELECT m FROM matched), 0)
            AS BIGINT) AS gap""")

VOLUME_UNMATCHED_HUB_DAYS_SQL = (f"WITH {adjudicated_stage_sql()}"
                                 + upserted_volume_sql() + _SLICE + _HUB_KEYS + """
SELECT s.* FROM sliced s
WHERE NOT EXISTS (SELECT 1 FROM hub_days h
                  WHERE h.first_attempt_date = s.dest_hub_date AND h.hub_id = s.dest_hub_id)""")

RUN_PROFILE_SQL = f"""WITH {adjudicated_stage_sql()}{upserted_volume_sql()}
SELECT count(*) AS rows, count(DISTINCT attempt_date) AS attempt_dates,
       count(DISTINCT driver_name) AS driver_names, count(DISTINCT hub_name) AS hub_names,
       count(*) FILTER (WHERE driver_type = 'fulltime') AS fulltime_rows,
       count(*) FILTER (WHERE driver_type = 'freelancer') AS freelancer_rows,
       count(*) FILTER (WHERE driver_type = '3PLs') AS three_pl_rows,
       count(*) FILTER (WHERE driver_type = 'others') AS others_rows,
       count(*) FILTER (WHERE fully_driver_result = 'fake_fail') AS fake_fail_rows,
       count(*) FILTER (WHERE final_result = 1) AS final_result_rows,
       (SELECT max(dest_hub_date) FROM volume) AS latest_volume_date
FROM adjudicated"""
