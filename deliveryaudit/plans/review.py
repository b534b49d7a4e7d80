"""Review sample job: model-flagged undecided attempts, drawn by driver risk tier.

Candidates of the sampling range are scored by the saved model; those
predicted to be confirmed fake fails are joined to their driver's failure-rate
tier, drawn per tier with exact seeded sizes and, when the draw is large,
capped per driver. The sample is written with the review template's columns
first and is always returned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.drivers import FULLTIME
from ..operators.model import build_features, load_model, predict
from ..operators.sampling import cap_per_driver, driver_fail_rate, join_driver_risk, stratified_sample
from ..schema import NEED_TO_CHECK, ROW_KEY
from ..sources.exports import write_csv
from .report import materialize

# Column order of the manual review template; other columns follow.
TEMPLATE_COLUMNS = (
    "tracking_id", "callee", "attempt_datetime", "reason", "pod_photo", "hub_id", "hub_name",
    "region", "driver_id", "driver_name", "driver_contact", "transaction_id", "waypoint_id",
    "waypoint_photo_id", "order_id", "route_id", "attempt_date", "reason_no",
    "f_after_10pm", "f_min_calls", "f_call_gap", "f_call_before_fail", "f_ring_time",
    "f_no_success_call", "result", "link_to_search_callee", "count_call_log", "fail_pod_reason",
    "sales_channel", "driver_type", "affected_by_mass_bug", "final_result", "corrected_dispute",
    "affected_by_discreting_bug", "f_no_standard_call", "f_no_photo", "disputing",
    "count_valid_call_log", "shipper_id", "shipper_name", "first_attempt_date",
)
SAMPLE_EXTRA_COLUMNS = ("export_id", "percent_fail", "risk_tier")


def candidate_rows(adjudicated: DataFrame) -> DataFrame:
    """Full adjudicated rows of undecided attempts of drivers not known to be full-time."""
    keep = (~F.col("driver_type").eqNullSafe(FULLTIME)) & (F.col("result") == NEED_TO_CHECK)
    return adjudicated.where(keep)


def score_rows(spark: SparkSession, rows: DataFrame, model_dir: str) -> DataFrame:
    """``rows`` predicted 1 by the saved model.

    The candidate columns ride along with the features through the model, so
    every row is scored on its own features and no join back is needed.
    """
    model, vocab = load_model(spark, model_dir)
    carried = [c for c in rows.columns if c not in ROW_KEY]
    scored = predict(model, build_features(rows, vocab, keep=carried))
    return scored.where(F.col("prediction") == 1).select(*rows.columns)


def draw_stages(spark: SparkSession, adjudicated: DataFrame, route_stats: DataFrame,
                model_dir: str, seed: int, work: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(candidates with risk tiers, drawn rows, rows kept after the per-driver cap)."""
    flagged = score_rows(spark, candidate_rows(adjudicated), model_dir)
    risky = materialize(spark, join_driver_risk(flagged, driver_fail_rate(route_stats)), f"{work}/candidates")
    drawn = materialize(spark, stratified_sample(risky, seed), f"{work}/drawn")
    return risky, drawn, cap_per_driver(drawn, seed + 1)


def sample_coverage(risky: DataFrame, drawn: DataFrame, kept: DataFrame) -> DataFrame:
    """Per risk tier: candidates, drawn rows, rows kept after the cap (one aggregation)."""
    tagged = (risky.select("risk_tier", F.lit(1).alias("_c"), F.lit(0).alias("_d"), F.lit(0).alias("_k"))
              .unionByName(drawn.select("risk_tier", F.lit(0).alias("_c"), F.lit(1).alias("_d"),
                                        F.lit(0).alias("_k")))
              .unionByName(kept.select("risk_tier", F.lit(0).alias("_c"), F.lit(0).alias("_d"),
                                       F.lit(1).alias("_k"))))
    out = tagged.groupBy("risk_tier").agg(F.sum("_c").cast("long").alias("candidates"),
                                          F.sum("_d").cast("long").alias("drawn"),
                                          F.sum("_k").cast("long").alias("kept"))
    return out.withColumn("drawn_share", F.col("drawn") / F.col("candidates"))


def draw_review_sample(spark: SparkSession, adjudicated: DataFrame, route_stats: DataFrame,
                       model_dir: str, seed: int, work: str) -> DataFrame:
    _, _, capped = draw_stages(spark, adjudicated, route_stats, model_dir, seed, work)
    sample = capped.select(*TEMPLATE_COLUMNS, *SAMPLE_EXTRA_COLUMNS)
    sample = materialize(spark, sample, f"{work}/sample_table")
    write_csv(sample, f"{work}/sample_csv")
    return sample
