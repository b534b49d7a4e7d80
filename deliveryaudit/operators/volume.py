"""Reached hub volume: upsert, report-period slice, scorecard enrichment and reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.labels import share
from ..session import broadcast_if_small

VOLUME_COLUMNS = ("dest_hub_date", "dest_hub_id", "dest_hub_name", "volume_of_ontime_kpi")

# Hub attributes carried onto the scorecards (name, deletion flag, province
# and region are not carried: the scorecards have their own).
HUB_ATTRIBUTES = ("hub_type", "opened_on", "latitude", "longitude", "daily_capacity", "manager_contact")

VOLUME = "total_orders_reach_lm_hub"


def upsert_hub_volume(volume: DataFrame) -> DataFrame:
    """Latest line per (dest_hub_date, dest_hub_id) in (loaded_at, line_no) order."""
    w = Window.partitionBy("dest_hub_date", "dest_hub_id").orderBy(
        F.col("loaded_at").desc(), F.col("line_no").desc())
    return (volume.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
            .select(*VOLUME_COLUMNS))


def period_bounds(cleaned: DataFrame) -> DataFrame:
    """One row: least and greatest first_attempt_date of the cleaned rows."""
    return cleaned.agg(F.min("first_attempt_date").alias("_lo"),
                       F.max("first_attempt_date").alias("_hi"))


def slice_volume_to_period(upserted: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Upserted volume within the parcels' first-attempt period.

    A semi-join against the one-row bounds aggregate (broadcast, one row), so
    the plan stays lazy; no cleaned rows gives null bounds and no output.
    """
    bounds = F.broadcast(period_bounds(cleaned))
    cond = (upserted["dest_hub_date"] >= bounds["_lo"]) & (upserted["dest_hub_date"] <= bounds["_hi"])
    return upserted.join(bounds, cond, "left_semi")


def enrich_scorecard(card: DataFrame, upserted: DataFrame, hubs: DataFrame,
                     date_col: str, volume_source: DataFrame | None = None) -> DataFrame:
    """Add reached volume, hub attributes and the two fake-fail indices.

    Volume is looked up by (date_col, hub_id), so every scorecard row of a
    hub-day carries the same volume and the hub-day maximum used by
    original_FF_index is the row's own volume; no window is needed.
    """
    vol = upserted.select(
        F.col("dest_hub_date").alias("_vd"), F.col("dest_hub_id").alias("_vh"),
        F.col("volume_of_ontime_kpi").alias(VOLUME))
    vol = broadcast_if_small(vol, size_source=volume_source if volume_source is not None else upserted)
    out = card.join(vol, (card[date_col] == vol["_vd"]) & (card["hub_id"] == vol["_vh"]), "left")
    out = out.drop("_vd", "_vh")
    attrs = broadcast_if_small(hubs.select(F.col("hub_id").alias("_hid"), *HUB_ATTRIBUTES))
    out = out.join(attrs, out["hub_id"] == attrs["_hid"], "left").drop("_hid")
    return out.withColumns({
        "original_FF_index": share("total_fake_fail_orders", VOLUME),
        "actual_fakefail_index": share("real_FF_orders", VOLUME),
    })


def volume_gap(sliced: DataFrame, hub_index: DataFrame) -> DataFrame:
    """One row: period volume, volume matched by hub scorecard rows, and the gap.

    Both sums come from one aggregation over a tagged union (no join).
    """
    tagged = sliced.select(F.col("volume_of_ontime_kpi").alias("_p"), F.lit(None).cast("long").alias("_m")) \
        .unionByName(hub_index.select(F.lit(None).cast("long").alias("_p"), F.col(VOLUME).alias("_m")))
    sums = tagged.agg(F.coalesce(F.sum("_p"), F.lit(0)).cast("long").alias("period_volume"),
                      F.coalesce(F.sum("_m"), F.lit(0)).cast("long").alias("matched_volume"))
    return sums.withColumn("gap", F.col("period_volume") - F.col("matched_volume"))


def volume_unmatched_hub_days(sliced: DataFrame, hub_card: DataFrame) -> DataFrame:
    """Sliced volume rows whose hub-day no hub scorecard row matched."""
    keys = hub_card.select(F.col("first_attempt_date").alias("_d"), F.col("hub_id").alias("_h")).distinct()
    cond = (sliced["dest_hub_date"] == keys["_d"]) & (sliced["dest_hub_id"] == keys["_h"])
    return sliced.join(keys, cond, "left_anti").select(*VOLUME_COLUMNS)


def hub_ff_trend(adjudicated: DataFrame, upserted: DataFrame) -> DataFrame:
    """Per hub and week (its Monday): confirmed fake-fail share of reached volume and its change.

    The change needs volume in both this week and the calendar week before, so a
    gap in the data is no rise.
    """
    orders = adjudicated.groupBy("hub_id", F.trunc("first_attempt_date", "week").alias("week")).agg(
        F.count_distinct(F.when(F.col("final_result") == 1, F.col("order_id"))).alias("real_FF_orders"))
    reached = upserted.groupBy(F.col("dest_hub_id").alias("hub_id"), F.trunc("dest_hub_date", "week").alias("week")).agg(
        F.sum("volume_of_ontime_kpi").alias(VOLUME))
    weeks = (orders.join(reached, ["hub_id", "week"], "full").fillna(0, ["real_FF_orders"])
             .withColumn("actual_fakefail_index", share("real_FF_orders", VOLUME)))
    before = Window.partitionBy("hub_id").orderBy("week")
    follows = ((F.lag("week").over(before) == F.date_sub("week", 7))
               & (F.lag(VOLUME).over(before) > 0) & (F.col(VOLUME) > 0))
    change = F.col("actual_fakefail_index") - F.lag("actual_fakefail_index").over(before)
    return (weeks.withColumn("index_change", F.when(follows, change))
            .withColumn("rising", F.coalesce(F.col("index_change") > 0, F.lit(False))))
