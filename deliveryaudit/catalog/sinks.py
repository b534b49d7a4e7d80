"""Report, write-back and export jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ..operators import scorecards, volume
from ..operators.exemptions import SideTables
from ..plans import report
from ..schema import ADJUDICATED_COLUMNS
from ..session import materialize, output_dir, work_dir
from ..sources import exports, store
from .common import (
    ADJUDICATED_COLUMNS_SQL,
    REPORT_FROM,
    REPORT_TO,
    SPLIT_FROM,
    SPLIT_TO,
    adjudicated_plan,
    adjudicated_rows,
    adjudicated_stage_sql,
    cleaned_rows,
    cleaned_stage_sql,
    landed_rows,
    tables_of,
    upserted_volume_sql,
)


def run_report(spark, tables_dir, out_dir: str | None = None) -> report.AuditReport:
    t = tables_of(spark, tables_dir)
    return report.run_audit_report(spark, landed_rows(t), SideTables.from_tables(t), t.hubs, t.hub_volume,
                                   out_dir or output_dir(spark, "audit_report"), REPORT_FROM, REPORT_TO,
                                   SPLIT_FROM, SPLIT_TO)


def audit_report(spark, tables_dir, out_dir: str | None = None):
    """Run the whole report into ``out_dir``, in place of an earlier run, and return its adjudicated rows."""
    return run_report(spark, tables_dir, out_dir).adjudicated.select(*ADJUDICATED_COLUMNS)


def write_daily_partitions(spark, tables_dir):
    """Write adjudicated rows of the split interval to a new daily table and read it back."""
    adj = adjudicated_plan(tables_of(spark, tables_dir))
    target = work_dir(spark, "attempts_by_day")
    store.write_daily_partitions(adj, target, SPLIT_FROM, SPLIT_TO)
    return store.read_daily_partitions(spark, target, adj.schema, ADJUDICATED_COLUMNS)


def exported_scorecards(spark, tables_dir, dashboard: bool, out_dir: str | None) -> DataFrame:
    t = tables_of(spark, tables_dir)
    out = out_dir or output_dir(spark, "scorecard_exports")
    adj = adjudicated_rows(t, columns=scorecards.SCORECARD_COLUMNS)
    cards = {
        "driver": (report.driver_ff_index(adj, t.hub_volume, t.hubs), "attempt_date"),
        "hub": (report.hub_ff_index(adj, t.hub_volume, t.hubs), "first_attempt_date"),
        "reason": (scorecards.reason_scorecard(adj), "attempt_date"),
    }
    # Each scorecard is read for its label and again for its export. Lists that aren't exported aren't built.
    cards = {name: (materialize(exports.without_lists(card) if dashboard else card, f"{name}-card"), day) for name, (card, day) in cards.items()}
    return exports.listing(spark, exports.export_scorecards(spark, cards, out, dashboard=dashboard))


def export_scorecard(spark, tables_dir, out_dir: str | None = None):
    """Publish the driver, hub and reason scorecards as CSV in ``out_dir``, in place of earlier ones with the same label; one listing row per output."""
    return exported_scorecards(spark, tables_dir, False, out_dir)


def export_dashboard(spark, tables_dir, out_dir: str | None = None):
    """Publish dashboard copies of the scorecards without the list columns."""
    return exported_scorecards(spark, tables_dir, True, out_dir)


def export_volume(spark, tables_dir, out_dir: str | None = None):
    """Publish the merged volume history and the period slice with range labels in ``out_dir``."""
    t = tables_of(spark, tables_dir)
    out = out_dir or output_dir(spark, "volume_exports")
    history = materialize(volume.upsert_hub_volume(t.hub_volume), "volume-history")
    period = volume.slice_volume_to_period(history, cleaned_rows(t))
    return exports.listing(spark, exports.export_volume(spark, history, period, out))


# ------------------------------------------------------------ reference SQL

AUDIT_REPORT_SQL = f"""WITH {adjudicated_stage_sql(REPORT_FROM, REPORT_TO)}
SELECT {ADJUDICATED_COLUMNS_SQL} FROM adjudicated"""

WRITE_DAILY_PARTITIONS_SQL = f"""WITH {adjudicated_stage_sql()}
SELECT {ADJUDICATED_COLUMNS_SQL} FROM adjudicated
WHERE attempt_date BETWEEN DATE '{SPLIT_FROM}' AND DATE '{SPLIT_TO}'"""


def _listing_sql(prefix: str) -> str:
    cards = """,
driver_groups AS (SELECT DISTINCT driver_id, driver_name, driver_type, attempt_date, hub_id, hub_name, region
                  FROM adjudicated WHERE driver_id IS NOT NULL AND driver_name IS NOT NULL
                    AND driver_type IS NOT NULL AND attempt_date IS NOT NULL AND hub_id IS NOT NULL
                    AND hub_name IS NOT NULL AND region IS NOT NULL),
hub_groups AS (SELECT DISTINCT first_attempt_date, hub_id, hub_name, region FROM adjudicated
               WHERE first_attempt_date IS NOT NULL AND hub_id IS NOT NULL AND hub_name IS NOT NULL
                 AND region IS NOT NULL),
reason_groups AS (SELECT DISTINCT attempt_date, region, hub_name, driver_type, fully_driver_result, reason
                  FROM adjudicated WHERE attempt_date IS NOT NULL AND region IS NOT NULL
                    AND hub_name IS NOT NULL AND driver_type IS NOT NULL
                    AND fully_driver_result IS NOT NULL AND reason IS NOT NULL)"""
    return f"""WITH {adjudicated_stage_sql()}{cards}
SELECT '{prefix}driver' AS output, strftime(max(attempt_date), '%Y_%m') AS period_label, count(*) AS rows
FROM driver_groups
UNION ALL
SELECT '{prefix}hub', strftime(max(first_attempt_date), '%Y_%m'), count(*) FROM hub_groups
UNION ALL
SELECT '{prefix}reason', strftime(max(attempt_date), '%Y_%m'), count(*) FROM reason_groups"""


EXPORT_SCORECARD_SQL = _listing_sql("final_")
EXPORT_DASHBOARD_SQL = _listing_sql("DB_final_")

EXPORT_VOLUME_SQL = f"""WITH {cleaned_stage_sql()}{upserted_volume_sql()},
bounds AS (SELECT min(first_attempt_date) AS lo, max(first_attempt_date) AS hi FROM cleaned),
sliced AS (SELECT v.* FROM volume v, bounds b WHERE v.dest_hub_date BETWEEN b.lo AND b.hi)
SELECT 'volume_history' AS output,
       strftime(min(dest_hub_date), '%Y_%m') || ' ' || strftime(max(dest_hub_date), '%Y_%m') AS period_label,
       count(*) AS rows FROM volume
UNION ALL
SELECT 'volume_period', strftime(min(dest_hub_date), '%Y_%m') || ' ' || strftime(max(dest_hub_date), '%Y_%m'),
       count(*) FROM sliced"""
