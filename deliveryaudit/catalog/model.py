"""Review-model jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ..operators import model
from ..plans import review, training
from ..schema import ROW_KEY
from ..session import materialize, work_dir
from ..sources.tables import AuditTables
from .common import (
    SAMPLE_SEED,
    SAMPLING_FROM,
    SAMPLING_TO,
    TRAINING_FROM,
    TRAINING_TO,
    adjudicated_plan,
    adjudicated_rows,
    adjudicated_stage_sql,
    built,
    tables_of,
)


def decided_rows(t: AuditTables) -> DataFrame:
    """Adjudicated rows of the training range, with the columns that training reads."""
    return adjudicated_rows(t, TRAINING_FROM, TRAINING_TO, (*model.TRAINING_COLUMNS, "result"))


def trained_model(spark, tables_dir) -> training.TrainedModel:
    """The review model trained on the training range, trained once for each job.

    Scoring, evaluation and sampling load this saved model, as a sampling run
    would load the model of the last training run.
    """
    t = tables_of(spark, tables_dir)
    return built(t, "review_model", lambda: training.train_review_model(
                     spark, decided_rows(t), work_dir(spark, "review_model")))


def training_features(spark, tables_dir):
    t = tables_of(spark, tables_dir)
    rows = model.training_rows(decided_rows(t))
    vocab_df = model.fit_vocabulary(rows)
    return rows, vocab_df, model.collect_vocabulary(vocab_df)


def one_hot_encode(spark, tables_dir):
    """Dummy vocabulary (region, reason code) fitted on the training rows."""
    return training_features(spark, tables_dir)[1]


def build_features(spark, tables_dir):
    """Feature vector and label of every training row."""
    rows, _, vocab = training_features(spark, tables_dir)
    return model.build_features(rows, vocab)


def train_holdout_split(spark, tables_dir):
    """Training rows with the first 500,000 in time order flagged for fitting."""
    rows = model.training_rows(decided_rows(tables_of(spark, tables_dir)))
    flagged = training.split_training_rows(rows)
    return flagged.select(*ROW_KEY, "attempt_datetime", "in_training")


def train_gaussian_nb(spark, tables_dir):
    """Class priors and per-class feature means and variances of the training split."""
    rows, _, vocab = training_features(spark, tables_dir)
    flagged = training.split_training_rows(rows).where("in_training")
    return model.gaussian_moments(model.build_features(flagged, vocab), model.feature_count(vocab))


def train_review_model(spark, tables_dir):
    """Train, save and reload the review model; every training row with its prediction."""
    return trained_model(spark, tables_dir).scored


def evaluate_model(spark, tables_dir):
    """Confusion table of the saved model on the held-out rows."""
    trained = trained_model(spark, tables_dir)
    return training.evaluate_saved_model(spark, trained.features, trained.model_dir)


def review_model_quality(spark, tables_dir, out_dir=None):
    """Accuracy, precision, recall and AUC of a model trained on 80% of all decided attempts, on the rest; the ROC curve goes to ``out_dir``."""
    rows = model.training_rows(decided_rows(tables_of(spark, tables_dir)))
    features = materialize(model.build_features(rows, model.collect_vocabulary(model.fit_vocabulary(rows))), "quality-features")
    return training.measure_review_model(spark, features, SAMPLE_SEED, out_dir or work_dir(spark, "review_model_quality"))


def score_candidates(spark, tables_dir):
    """Undecided attempts of the sampling range that the saved model flags."""
    trained = trained_model(spark, tables_dir)
    adj = adjudicated_plan(tables_of(spark, tables_dir), SAMPLING_FROM, SAMPLING_TO)
    cands = model.review_candidates(adj)
    return review.score_rows(spark, cands, trained.model_dir).select(
        "export_id", "order_id", "waypoint_id", "waypoint_photo_id", "reason", "hub_id", "region",
        "driver_id", *model.FLAG_COLUMNS, "final_result")


# ------------------------------------------------------------ reference SQL

def _training_stage_sql() -> str:
    from .rules import _REASON_CODE_EXPR
    return f"""WITH {adjudicated_stage_sql(TRAINING_FROM, TRAINING_TO)},
tr AS (SELECT *, {_REASON_CODE_EXPR} AS code FROM adjudicated WHERE result IS DISTINCT FROM 'need_to_check'),
ordered AS (
  SELECT *, row_number() OVER (ORDER BY attempt_datetime NULLS FIRST, waypoint_id NULLS FIRST,
                                        waypoint_photo_id NULLS FIRST, export_id NULLS FIRST) AS pos
  FROM tr),
vocab_regions AS (SELECT list(region ORDER BY region) AS regions
                  FROM (SELECT DISTINCT region FROM tr WHERE region IS NOT NULL)),
vocab_codes AS (SELECT list(code ORDER BY code) AS codes FROM (SELECT DISTINCT code FROM tr)),
feat AS (
  SELECT export_id, order_id, waypoint_id, waypoint_photo_id,
    [coalesce(f_after_10pm, 0), coalesce(f_min_calls, 0), coalesce(f_call_gap, 0),
     coalesce(f_call_before_fail, 0), coalesce(f_ring_time, 0), coalesce(f_no_success_call, 0),
     coalesce(f_no_standard_call, 0), coalesce(f_no_photo, 0), CAST(code AS DOUBLE)]
    || list_transform(regions, lambda x: CASE WHEN x = region THEN 1.0 ELSE 0.0 END)
    || list_transform(codes, lambda x: CASE WHEN x = code THEN 1.0 ELSE 0.0 END) AS features,
    final_result AS label, pos <= {TRAINING_SIZE} AS in_training
  FROM ordered, vocab_regions, vocab_codes)"""


TRAINING_SIZE = 500000

ONE_HOT_ENCODE_SQL = _training_stage_sql() + """
SELECT 'region' AS feature, region AS value, CAST(row_number() OVER (ORDER BY region) AS INTEGER) AS position
FROM (SELECT DISTINCT region FROM tr WHERE region IS NOT NULL)
UNION ALL
SELECT 'reason', CAST(code AS VARCHAR), CAST(row_number() OVER (ORDER BY code) AS INTEGER)
FROM (SELECT DISTINCT code FROM tr)"""

BUILD_FEATURES_SQL = _training_stage_sql() + """
SELECT export_id, order_id, waypoint_id, waypoint_photo_id, features, label FROM feat"""

TRAIN_HOLDOUT_SPLIT_SQL = _training_stage_sql() + f"""
SELECT export_id, order_id, waypoint_id, waypoint_photo_id, attempt_datetime, pos <= {TRAINING_SIZE} AS in_training
FROM ordered"""

TRAIN_GAUSSIAN_NB_SQL = _training_stage_sql() + """,
cells AS (SELECT label, generate_subscripts(features, 1) AS feature_index, unnest(features) AS x
          FROM feat WHERE in_training),
n AS (SELECT count(*) AS total FROM feat WHERE in_training)
SELECT label, CAST(feature_index AS INTEGER) AS feature_index, count(*) AS class_rows,
       count(*) / any_value(total) AS prior, avg(x) AS mean, var_pop(x) AS variance
FROM cells, n GROUP BY label, feature_index"""
