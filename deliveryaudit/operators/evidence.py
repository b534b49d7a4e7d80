"""Evidence flags derived from the call log, and the exported flags measured against them.

An attempt should have at least three calls to the customer with a minute between
them, one answered or three that rang long enough, all before the attempt and before
10 PM, and a photo. A flag of 1 is a breach of one of these rules.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.flags import NOT_ASSESSED, flag_value
from ..schema import FLAG_COLUMNS
from .cleaning import NO_PHOTO

LEAST_CALLS = 3
LEAST_RING_SECONDS = 10
EVIDENCE_KEY = ("export_id", "order_id", "waypoint_id", "waypoint_photo_id")


def call_evidence(calls: DataFrame) -> DataFrame:
    """For each waypoint that was called: calls, calls that rang, whether one was answered, the last start and the shortest gap between starts.

    Calls logged twice count once. One shuffle by waypoint serves all steps.
    """
    out = (calls.where("direction = 'out'").select("waypoint_id", "call_id", "called_at", "ring_seconds", "outcome")
           .repartition("waypoint_id").dropDuplicates(["waypoint_id", "call_id"]))
    before = F.lag("called_at").over(Window.partitionBy("waypoint_id").orderBy("called_at"))
    return (out.withColumn("gap", F.col("called_at") - before).groupBy("waypoint_id").agg(
        F.count(F.lit(1)).alias("calls"), F.count_if(F.col("ring_seconds") > LEAST_RING_SECONDS).alias("rung"),
        F.coalesce(F.max(F.col("outcome") == "answered"), F.lit(False)).alias("answered"), F.max("called_at").alias("last_call"), F.min("gap").alias("gap")))


def with_derived_flags(rows: DataFrame, calls: DataFrame) -> DataFrame:
    """Stored rows with their evidence flags replaced by those that the calls and the photo give."""
    def breach(condition: Column) -> Column:
        return F.coalesce(condition, F.lit(False)).cast("int")

    calls_made = F.coalesce("calls", F.lit(0))
    unanswered = ~F.coalesce("answered", F.lit(False))
    joined = rows.drop(*FLAG_COLUMNS).join(call_evidence(calls), "waypoint_id", "left")
    return joined.withColumns({
        "f_after_10pm": breach(F.expr("attempt_datetime - cast(cast(attempt_datetime as date) as timestamp_ntz) > INTERVAL '22' HOUR")),
        "f_min_calls": breach(calls_made < LEAST_CALLS),
        "f_call_gap": breach(F.expr("gap < INTERVAL '60' SECOND")),
        "f_call_before_fail": breach(F.col("last_call") > F.col("attempt_datetime")),
        "f_ring_time": breach(unanswered & (F.coalesce("rung", F.lit(0)) < LEAST_CALLS)),
        "f_no_success_call": breach(unanswered),
        "f_no_standard_call": breach(calls_made == 0),
        "f_no_photo": breach(F.col("pod_photo") == NO_PHOTO),
    }).select(*rows.columns)


def derive_evidence_flags(rows: DataFrame, calls: DataFrame) -> DataFrame:
    """The key and the eight derived flags of every stored row."""
    return with_derived_flags(rows, calls).select(*EVIDENCE_KEY, *FLAG_COLUMNS)


def evidence_flag_audit(rows: DataFrame, calls: DataFrame) -> DataFrame:
    """Per hub and flag: how many exported flags could be assessed, and how many of them the call log confirms."""
    exported = {c: F.when(F.col(c) != NOT_ASSESSED, flag_value(c)).alias(f"exported_{c}") for c in FLAG_COLUMNS}
    both = with_derived_flags(rows.select("hub_id", "waypoint_id", "attempt_datetime", "pod_photo", *FLAG_COLUMNS, *exported.values()), calls)
    pairs = F.inline(F.array(*(F.struct(F.lit(c).alias("flag"), F.col(f"exported_{c}").alias("exported"), F.col(c).alias("derived")) for c in FLAG_COLUMNS)))
    counted = both.select("hub_id", pairs)
    assessed = F.coalesce(F.col("exported").isin(0.0, 1.0), F.lit(False))
    return (counted.groupBy("hub_id", "flag").agg(
        F.count_if(assessed).alias("assessed"), F.count_if(~assessed).alias("not_assessed"),
        F.count_if((F.col("exported") == 1) & (F.col("derived") == 1)).alias("confirmed"),
        F.count_if((F.col("exported") == 1) & (F.col("derived") == 0)).alias("unfounded"),
        F.count_if((F.col("exported") == 0) & (F.col("derived") == 1)).alias("missed"),
        F.count_if(assessed & (F.col("exported") == F.col("derived"))).alias("equal"))
        .withColumn("agreement", F.try_divide("equal", "assessed")).drop("equal"))
