"""Driver, hub, channel and reason scorecards over adjudicated rows.

Every measure is an exact count of distinct waypoints or orders meeting a
predicate. Written directly as 26 ``count(DISTINCT ...)`` the optimizer would
copy every row once per distinct expression. Instead each row is reduced to its ids and
the predicates it meets, and moved once to the task of its group. There it becomes
one waypoint item, one order item and (for confirmed fake fails) one parcel item; a first
aggregation reduces items to one per (group, kind, id) with the predicates that any of its
rows meets, a second counts them. Every group covers one day of one hub at most, so no
task gets a whole hub or driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.flags import is_set
from ..schema import EXEMPTION_COLUMNS, FAKE_FAIL, FLAG_COLUMNS, REVIEW_COLUMNS, VERDICT_COLUMNS

DRIVER_GROUP = ("driver_id", "driver_name", "driver_type", "attempt_date", "hub_id", "hub_name", "region")
HUB_GROUP = ("first_attempt_date", "hub_id", "hub_name", "region")
CHANNEL_GROUP = ("first_attempt_date", "hub_id", "hub_name", "sales_channel")
REASON_GROUP = ("attempt_date", "region", "hub_name", "driver_type", "fully_driver_result", "reason")
CHANNEL_FF_GROUP = ("first_attempt_date", "region", "sales_channel")

# What the scorecards read of adjudicated rows.
SCORECARD_COLUMNS = tuple(dict.fromkeys((
    *DRIVER_GROUP, *HUB_GROUP, *CHANNEL_GROUP, *REASON_GROUP, "waypoint_id", "order_id", "tracking_id",
    *FLAG_COLUMNS, *REVIEW_COLUMNS, *EXEMPTION_COLUMNS, *VERDICT_COLUMNS)))

# Output names keep the report's historical spellings.
ATTEMPT_LIST = "attempt_fake_fail_list"
TRACKING_LIST = "Final_Fake_fail_tracking_id_list"


def _fake_fail() -> Column:
    return F.coalesce(F.col("fully_driver_result") == FAKE_FAIL, F.lit(False))


def _one(c: str) -> Column:
    return F.coalesce(F.col(c) == 1, F.lit(False))


def attempt_measures() -> list[tuple[str, Column]]:
    """(name, predicate) of the per-waypoint measures, in output order."""
    ff = _fake_fail()
    return [
        *[(c, is_set(c) == 1) for c in FLAG_COLUMNS],
        ("total_attempt", F.lit(True)),
        ("total_fake_fail_attempt", ff),
        ("disputing_attempt", _one("disputing")),
        ("correted_by_disputing_attempt", _one("corrected_dispute") & ff),
        ("total_attempt_affected_by_mass_bug", _one("affected_by_mass_bug") & ff),
        ("total_attempt_affected_by_discreting_bug", _one("affected_by_discreting_bug") & ff),
        ("total_POD_sample_attempt_flag", _one("POD_sample_flag")),
        ("total_POD_sample_attempt_flag_fake_fail", _one("Final_Unqualified_POD_sample")),
        ("real_FF_attempt", _one("final_result")),
    ]


def order_measures() -> list[tuple[str, Column]]:
    """(name, predicate) of the per-order measures, in output order."""
    ff = _fake_fail()
    return [
        ("total_orders", F.lit(True)),
        ("total_fake_fail_orders", ff),
        ("disputing_orders", _one("disputing")),
        ("correted_by_disputing_orders", _one("corrected_dispute") & ff),
        ("total_orders_affected_by_mass_bug", _one("affected_by_mass_bug") & ff),
        ("total_orders_affected_by_discreting_bug", _one("affected_by_discreting_bug") & ff),
        ("total_POD_sample_orders_flag", _one("POD_sample_flag")),
        ("total_POD_sample_orders_flag_fake_fail", _one("final_POD_result")),
        ("real_FF_orders", _one("final_result")),
    ]


def reason_measures() -> list[tuple[str, Column]]:
    return [
        ("total_attempt", F.lit(True)),
        ("dispute_case", _one("disputing")),
        ("dispute_case_corrected", _one("corrected_dispute")),
        ("mass_bug_case", _one("affected_by_mass_bug")),
        ("discreting_bug_case", _one("affected_by_discreting_bug")),
        ("POD_sample", _one("POD_sample_flag")),
        ("POD_FF_sample", _one("Final_Unqualified_POD_sample")),
        *[(c, is_set(c) == 1) for c in FLAG_COLUMNS],
        ("final_result", _one("final_result")),
    ]


def _complete_groups(rows: DataFrame, group: Sequence[str]) -> DataFrame:
    cond = F.lit(True)
    for g in group:
        cond = cond & F.col(g).isNotNull()
    return rows.where(cond)


WAYPOINT, ORDER, PARCEL = 0, 1, 2


def _met(measures: list[tuple[str, Column]]) -> Column:
    """The predicates that hold, as one number with a bit for each: much shorter to shuffle than a column for each."""
    bits = F.lit(0)
    for i, (_, p) in enumerate(measures):
        bits = bits.bitwiseOR(F.when(p, F.lit(1 << i)).otherwise(F.lit(0)))
    return bits


def _is_met(i: int) -> Column:
    return F.col("met").bitwiseAND(F.lit(1 << i)) != 0


def scorecard(rows: DataFrame, group: Sequence[str]) -> DataFrame:
    """Full scorecard (17 waypoint and 9 order counts plus two lists) per group."""
    group = list(group)
    w_meas, o_meas = attempt_measures(), order_measures()
    ff_slot = [n for n, _ in w_meas].index("total_fake_fail_attempt")
    short = _complete_groups(rows, group).select(
        *group, "waypoint_id", "order_id", F.when(_one("final_result"), F.col("tracking_id")).alias("parcel"),
        _met(w_meas).alias("waypoint_met"), _met(o_meas).alias("order_met")).repartition(*group)
    items = F.array(
        F.struct(F.lit(WAYPOINT).alias("k"), F.col("waypoint_id").alias("id"),
                 F.lit(None).cast("string").alias("tid"), F.col("waypoint_met").alias("met")),
        F.struct(F.lit(ORDER).alias("k"), F.col("order_id").alias("id"),
                 F.lit(None).cast("string").alias("tid"), F.col("order_met").alias("met")),
        F.struct(F.lit(PARCEL).alias("k"), F.lit(None).cast("long").alias("id"),
                 F.col("parcel").alias("tid"), F.lit(0).alias("met")),
    )
    items = F.filter(items, lambda x: (x["k"] != PARCEL) | x["tid"].isNotNull())
    per_item = short.select(*group, F.inline(items)).groupBy(*group, "k", "id", "tid").agg(F.bit_or("met").alias("met"))
    k = F.col("k")
    return per_item.groupBy(*group).agg(
        *[F.count_if((k == WAYPOINT) & _is_met(i)).alias(name) for i, (name, _) in enumerate(w_meas)],
        *[F.count_if((k == ORDER) & _is_met(i)).alias(name) for i, (name, _) in enumerate(o_meas)],
        F.sort_array(F.collect_list(F.when((k == WAYPOINT) & _is_met(ff_slot), F.col("id")))).alias(ATTEMPT_LIST),
        F.sort_array(F.collect_list(F.when(k == PARCEL, F.col("tid")))).alias(TRACKING_LIST),
    )


def driver_scorecard(rows: DataFrame) -> DataFrame:
    return scorecard(rows, DRIVER_GROUP)


def hub_scorecard(rows: DataFrame) -> DataFrame:
    return scorecard(rows, HUB_GROUP)


def channel_scorecard(rows: DataFrame) -> DataFrame:
    return scorecard(rows, CHANNEL_GROUP)


def reason_scorecard(rows: DataFrame) -> DataFrame:
    """Per-waypoint counts by day, region, hub, driver type, verdict and raw reason."""
    group = list(REASON_GROUP)
    meas = reason_measures()
    short = _complete_groups(rows, group).select(*group, "waypoint_id", _met(meas).alias("met")).repartition(*group)
    per_wp = short.groupBy(*group, "waypoint_id").agg(F.bit_or("met").alias("met"))
    return per_wp.groupBy(*group).agg(*[F.count_if(_is_met(i)).alias(name) for i, (name, _) in enumerate(meas)])


def channel_ff_counts(cleaned: DataFrame) -> DataFrame:
    """Distinct parcels with a claimed (pre-exemption) fake fail per day, region and channel."""
    # Plain comparisons (null fails them) so both reach the Parquet scan as pushed filters.
    rows = cleaned.where(F.col("sales_channel").isNotNull() & (F.col("fully_driver_result") == FAKE_FAIL))
    return (_complete_groups(rows, CHANNEL_FF_GROUP).groupBy(*CHANNEL_FF_GROUP)
            .agg(F.count_distinct("tracking_id").alias("tracking_id")))


# log2 of the sketch's bucket count: 2^14 buckets give about 0.8% relative
# error, so a 5% bound holds at six standard deviations. The sketches start in
# a sparse list mode, so small hub-days cost little memory and count exactly.
SKETCH_LG_K = 14


def _approx_distinct(c: Column, lg_k: int) -> Column:
    return F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_k)).cast("double")


def hub_scorecard_approx(rows: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Hub-day counts from mergeable HyperLogLog sketches: one shuffle, no per-waypoint stage."""
    rows = _complete_groups(rows, HUB_GROUP)
    ff, real = _fake_fail(), _one("final_result")
    return rows.groupBy(*HUB_GROUP).agg(
        _approx_distinct(F.col("waypoint_id"), lg_k).alias("total_attempt"),
        _approx_distinct(F.col("order_id"), lg_k).alias("total_orders"),
        _approx_distinct(F.when(ff, F.col("order_id")), lg_k).alias("total_fake_fail_orders"),
        _approx_distinct(F.when(real, F.col("order_id")), lg_k).alias("real_FF_orders"),
    )


DISPUTE_GROUP = ("driver_id", "driver_name", "attempt_month")


def driver_dispute_outcomes(rows: DataFrame) -> DataFrame:
    """Per driver and attempt month: disputed waypoints, accepted corrections, claimed fake fails.

    A waypoint counts once however many photo rows or disputes it has; the
    correction share shows drivers whose disputes are routinely rejected.
    Counts are per-waypoint maxima summed per group (map-side combined).
    """
    rows = rows.withColumn("attempt_month", F.date_format("attempt_date", "yyyy-MM"))
    rows = _complete_groups(rows, DISPUTE_GROUP)
    per_wp = rows.groupBy(*DISPUTE_GROUP, "waypoint_id").agg(
        F.max(_one("disputing").cast("int")).alias("_d"),
        F.max(_one("corrected_dispute").cast("int")).alias("_c"),
        F.max(_fake_fail().cast("int")).alias("_f"))
    per_driver = per_wp.groupBy(*DISPUTE_GROUP).agg(
        F.count(F.lit(1)).alias("attempted_waypoints"),
        F.sum("_f").alias("fake_fail_waypoints"),
        F.sum("_d").alias("disputed_waypoints"),
        F.sum("_c").alias("corrected_waypoints"))
    return per_driver.withColumn(
        "correction_share",
        F.when(F.col("disputed_waypoints") == 0, F.lit(None).cast("double"))
        .otherwise(F.col("corrected_waypoints") / F.col("disputed_waypoints")))


def next_attempts(rows: DataFrame) -> DataFrame:
    """For each parcel and attempt time, where to find the next attempt of another waypoint.

    ``next_at`` is the parcel's next attempt time. If only one waypoint was
    attempted then (``next_only``), ``next_other_at`` is the first time after it with
    another waypoint. Rows stream through sorted windows, so pairs are never formed.
    """
    times = rows.groupBy("tracking_id", "attempt_datetime").agg(
        F.min("waypoint_id").alias("low"), F.max("waypoint_id").alias("high"))
    latest_first = Window.partitionBy("tracking_id").orderBy(F.col("attempt_datetime").desc())
    earliest_first = Window.partitionBy("tracking_id").orderBy("attempt_datetime")
    changed = ((F.col("low") != F.lag("low").over(earliest_first)) | (F.col("high") != F.lag("high").over(earliest_first)))
    times = times.withColumn("changed_at", F.when(changed, F.col("attempt_datetime")))
    # Walking back in time, the last change seen is the nearest later one.
    later_change = F.last("changed_at", ignorenulls=True).over(latest_first.rowsBetween(Window.unboundedPreceding, -1))
    times = times.withColumn("later_change", later_change)
    return times.select(
        "tracking_id", "attempt_datetime", F.lag("attempt_datetime").over(latest_first).alias("next_at"),
        F.lag(F.when(F.col("low") == F.col("high"), F.col("low"))).over(latest_first).alias("next_only"),
        F.lag("later_change").over(latest_first).alias("next_other_at"))


def reattempts_after_fake_fail(adjudicated: DataFrame) -> DataFrame:
    """Per hub and month: waypoints with a confirmed fake fail, those whose parcel was attempted again, and the mean wait."""
    fake = (adjudicated.where(F.col("final_result") == 1)
            .select("hub_id", F.trunc("attempt_date", "month").alias("month"), "waypoint_id", "tracking_id", "attempt_datetime"))
    again = F.when(F.col("next_only").eqNullSafe(F.col("waypoint_id")), F.col("next_other_at")).otherwise(F.col("next_at"))
    joined = fake.join(next_attempts(adjudicated), ["tracking_id", "attempt_datetime"]).withColumn("wait", again - F.col("attempt_datetime"))
    waits = joined.groupBy("hub_id", "month", "waypoint_id").agg(F.min("wait").alias("wait"))
    hours = (F.extract(F.lit("DAY"), "wait") * 24 + F.extract(F.lit("HOUR"), "wait")
             + F.extract(F.lit("MINUTE"), "wait") / 60 + F.extract(F.lit("SECOND"), "wait").cast("double") / 3600)
    return waits.groupBy("hub_id", "month").agg(
        F.count("waypoint_id").alias("real_FF_attempt"), F.count("wait").alias("reattempted"), F.avg(hours).alias("avg_wait_hours"))
