"""Driver risk tiers and the seeded review sample.

Draws are defined by a seeded hash of each row's key, so the seed alone fixes
which rows are drawn, whatever the partitioning. Exact per-tier sizes are found
without ranking a whole tier in one task: rows are counted per (tier, hash
bucket), whole buckets below the boundary are accepted, and only the boundary
bucket is ranked.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.drivers import FULLTIME, sampling_driver_type
from ..functions.labels import risk_tier
from ..schema import ROW_KEY
from ..session import broadcast_if_small

# Share of each risk tier drawn for review.
TIER_RATES = {0: "0.5", 1: "0.15", 2: "0.05"}

# A drawn sample this large is capped per driver; the cap per driver.
CAP_TRIGGER = 11_000
CAP_PER_DRIVER = 50

# The counting bucket is the top 20 bits of the 64-bit row hash: about a
# million buckets, so the one bucket per tier that is ranked holds a
# millionth of the tier.
_BUCKET_SHIFT = 44


def driver_fail_rate(route_stats: DataFrame) -> DataFrame:
    """Failed and successful waypoints per non-fulltime driver, failure % and risk tier."""
    typed = route_stats.where(sampling_driver_type("driver_name") != FULLTIME)
    sums = typed.groupBy("driver_id").agg(
        F.coalesce(F.sum("fail_waypoints_on_route"), F.lit(0)).cast("long").alias("sum_fail_waypoints"),
        F.coalesce(F.sum("success_waypoints_on_route"), F.lit(0)).cast("long").alias("sum_success_waypoints"))
    total = F.col("sum_fail_waypoints") + F.col("sum_success_waypoints")
    pct = F.when(total == 0, F.lit(None).cast("double")).otherwise(
        F.col("sum_fail_waypoints") * 100.0 / total)
    return (sums.where(F.col("driver_id").isNotNull())
            .withColumn("total", total).withColumn("percent_fail", pct)
            .withColumn("risk_tier", risk_tier("percent_fail")))


def join_driver_risk(candidates: DataFrame, rates: DataFrame) -> DataFrame:
    """Candidates of drivers with route statistics, with percent_fail and risk_tier."""
    risk = rates.select("driver_id", "percent_fail", "risk_tier")
    return candidates.join(risk, "driver_id", "inner").select(*candidates.columns, "percent_fail", "risk_tier")


def _row_hash(seed: int, key: Sequence[str]) -> Column:
    return F.xxhash64(F.lit(seed), *[F.col(c) for c in key])


def round_half_even(n: Column, rate: str) -> Column:
    """round-half-even(n * rate) in exact decimal arithmetic."""
    exact = n.cast("decimal(38,0)") * F.lit(Decimal(rate))
    return F.bround(exact, 0).cast("long")


def seeded_draw(df: DataFrame, stratum: str, quota: Column, seed: int,
                key: Sequence[str] = ROW_KEY) -> DataFrame:
    """Exactly ``quota`` rows of each stratum, chosen by a seeded hash order.

    ``quota`` is an expression over ``_n`` (the stratum size). Rows are ordered
    by (hash, key); the cut is found from per-(stratum, bucket) counts, so only
    the rows of one hash bucket per stratum are ever ranked together.
    """
    keyed = df.withColumn("_h", _row_hash(seed, key)).withColumn(
        "_b", F.shiftright("_h", _BUCKET_SHIFT))
    counts = keyed.groupBy(stratum, "_b").agg(F.count(F.lit(1)).alias("_c"))
    cum_w = Window.partitionBy(stratum).orderBy("_b").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    counts = (counts.withColumn("_cum", F.sum("_c").over(cum_w))
              .withColumn("_n", F.sum("_c").over(Window.partitionBy(stratum)))
              .withColumn("_q", quota))
    boundary = (counts.where((F.col("_q") > 0) & (F.col("_cum") >= F.col("_q"))
                             & (F.col("_cum") - F.col("_c") < F.col("_q")))
                .select(stratum, F.col("_b").alias("_cut"),
                        (F.col("_q") - (F.col("_cum") - F.col("_c"))).alias("_need")))
    # At most one boundary row per stratum, bounded by the number of strata.
    boundary = broadcast_if_small(boundary, max_rows=100_000)
    marked = keyed.join(boundary, stratum, "inner").where(F.col("_b") <= F.col("_cut"))
    whole = marked.where(F.col("_b") < F.col("_cut"))
    edge = marked.where(F.col("_b") == F.col("_cut"))
    rank_w = Window.partitionBy(stratum).orderBy("_h", *key)
    edge = edge.withColumn("_r", F.row_number().over(rank_w)).where(
        F.col("_r") <= F.col("_need")).drop("_r")
    return whole.unionByName(edge).select(*df.columns)


def stratified_sample(df: DataFrame, seed: int, rates: Mapping[int, str] = TIER_RATES,
                      key: Sequence[str] = ROW_KEY) -> DataFrame:
    """round-half-even(n_t * r_t) rows of each risk tier, without replacement."""
    quota = F.lit(0).cast("long")
    for tier, rate in sorted(rates.items()):
        quota = F.when(F.col("risk_tier") == tier, round_half_even(F.col("_n"), rate)).otherwise(quota)
    return seeded_draw(df, "risk_tier", quota, seed, key)


def cap_per_driver(df: DataFrame, seed: int, trigger: int = CAP_TRIGGER, cap: int = CAP_PER_DRIVER,
                   key: Sequence[str] = ROW_KEY, total: int | None = None) -> DataFrame:
    """Below ``trigger`` rows return ``df``; otherwise min(cap, n) random rows per driver.

    ``row_number() <= cap`` lets the optimizer keep at most ``cap`` rows per
    driver in each task before the shuffle, so a driver with a huge share of
    rows costs no more than any other.
    """
    n = df.count() if total is None else total
    if n < trigger:
        return df
    w = Window.partitionBy("driver_id").orderBy(_row_hash(seed, key), *key)
    return df.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= cap).drop("_r")


def review_yield(adjudicated: DataFrame, rates: DataFrame) -> DataFrame:
    """Per driver risk tier: attempts, those reviewed, and reviews that found an unqualified photo.

    Attempts of drivers without a failure rate form a row with a null tier.
    """
    tiers = rates.select("driver_id", "risk_tier")
    per_waypoint = adjudicated.join(tiers, "driver_id", "left").groupBy("risk_tier", "waypoint_id").agg(
        F.max("POD_sample_flag").alias("reviewed"), F.max("Final_Unqualified_POD_sample").alias("unqualified"))
    counts = per_waypoint.groupBy("risk_tier").agg(
        F.count("waypoint_id").alias("total_attempt"), F.sum("reviewed").cast("long").alias("reviewed"),
        F.sum("unqualified").cast("long").alias("unqualified"))
    return counts.withColumns({
        "reviewed_share": F.try_divide("reviewed", "total_attempt"),
        "unqualified_share": F.try_divide("unqualified", "reviewed")})
