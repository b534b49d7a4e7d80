"""The audit report job.

Adjudicate a date range, write the verdicts back per day, and publish the
driver, hub, reason and channel outputs plus hub volume. The adjudicated rows
are written once to the job's folder and every output reads that table, so
each output is one short plan and a lost executor never recomputes the joins
upstream of it.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ..operators.cleaning import clean_attempts
from ..operators.exemptions import SideTables, adjudicate
from ..operators.scorecards import (channel_ff_counts, driver_scorecard, hub_scorecard,
                                    reason_scorecard)
from ..operators.volume import enrich_scorecard, slice_volume_to_period, upsert_hub_volume
from ..sources.exports import Written, export_scorecards, export_volume, listing
from ..sources.store import write_daily_partitions


def materialize(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at a fresh path and read it back (cuts lineage)."""
    df.write.mode("overwrite").option("compression", "zstd").parquet(path)
    return spark.read.parquet(path)


def adjudicated_range(store: DataFrame, side: SideTables, from_date, to_date
                      ) -> tuple[DataFrame, DataFrame]:
    """(adjudicated rows, flag quarantine) for stored rows in the range."""
    cleaned, quarantine = clean_attempts(store, from_date, to_date)
    return adjudicate(cleaned, side), quarantine


def driver_ff_index(adjudicated: DataFrame, volume: DataFrame, hubs: DataFrame) -> DataFrame:
    return enrich_scorecard(driver_scorecard(adjudicated), upsert_hub_volume(volume), hubs,
                            "attempt_date", volume_source=volume)


def hub_ff_index(adjudicated: DataFrame, volume: DataFrame, hubs: DataFrame) -> DataFrame:
    return enrich_scorecard(hub_scorecard(adjudicated), upsert_hub_volume(volume), hubs,
                            "first_attempt_date", volume_source=volume)


@dataclass
class AuditReport:
    adjudicated: DataFrame
    quarantine: DataFrame
    driver_index: DataFrame
    hub_index: DataFrame
    reason: DataFrame
    channel_ff: DataFrame
    volume_history: DataFrame
    volume_period: DataFrame
    exports: DataFrame
    out_dir: str


# Independent outputs of a report are submitted as concurrent Spark jobs.
CONCURRENT_OUTPUTS = 4


def _concurrently(tasks: dict):
    with ThreadPoolExecutor(max_workers=CONCURRENT_OUTPUTS) as pool:
        futures = {name: pool.submit(task) for name, task in tasks.items()}
        return {name: f.result() for name, f in futures.items()}


def run_audit_report(spark: SparkSession, store: DataFrame, side: SideTables, hubs: DataFrame,
                     volume: DataFrame, out_dir: str, from_date, to_date, split_from, split_to
                     ) -> AuditReport:
    """Run the report into ``out_dir`` (a folder of this run, never an input).

    The adjudicated rows are written first; the daily write-back, the
    scorecards and the volume history only read that table, so they run as
    concurrent jobs, and so do the exports that read their results.
    """
    out = out_dir.rstrip("/")
    adj, quarantine = adjudicated_range(store, side, from_date, to_date)
    adj = materialize(spark, adj, f"{out}/adjudicated")
    history = materialize(spark, upsert_hub_volume(volume), f"{out}/volume_history_table")
    done = _concurrently({
        "quarantine": lambda: materialize(spark, quarantine, f"{out}/quarantine"),
        "by_day": lambda: write_daily_partitions(adj, f"{out}/attempts_by_day", split_from, split_to),
        "driver": lambda: materialize(
            spark, enrich_scorecard(driver_scorecard(adj), history, hubs, "attempt_date"), f"{out}/driver_index"),
        "hub": lambda: materialize(
            spark, enrich_scorecard(hub_scorecard(adj), history, hubs, "first_attempt_date"), f"{out}/hub_index"),
        "reason": lambda: materialize(spark, reason_scorecard(adj), f"{out}/reason"),
        "channel": lambda: materialize(spark, channel_ff_counts(adj), f"{out}/channel_ff"),
    })
    period = slice_volume_to_period(history, adj)
    cards = {"driver": (done["driver"], "attempt_date"), "hub": (done["hub"], "first_attempt_date"),
             "reason": (done["reason"], "attempt_date")}
    exported = _concurrently({
        "final": lambda: export_scorecards(spark, cards, f"{out}/exports"),
        "dashboard": lambda: export_scorecards(spark, cards, f"{out}/exports", dashboard=True),
        "channel": lambda: export_scorecards(
            spark, {"sales_channel": (done["channel"], "first_attempt_date")}, f"{out}/exports"),
        "volume": lambda: export_volume(spark, history, period, f"{out}/exports"),
    })
    written: list[Written] = [w for part in exported.values() for w in part]
    return AuditReport(adj, done["quarantine"], done["driver"], done["hub"], done["reason"],
                       done["channel"], history, period, listing(spark, written), out)
