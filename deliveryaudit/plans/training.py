"""Training job for the review model.

Decided attempts of the training range are written once, the dummy
vocabulary is fitted on them, the first rows in time order train a Gaussian
naive Bayes model and the rest are held out. Model and vocabulary are saved
together; every training row is then scored by the reloaded model.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.model import (TRAINING_ORDER, TRAINING_SIZE, build_features, collect_vocabulary,
                               confusion_table, feature_count, fit_vocabulary, gaussian_moments,
                               load_model, model_quality, predict, roc_curve, save_model, train_gaussian_nb, training_rows)
from ..operators.ordering import first_n_flag
from ..operators.sampling import round_half_even, seeded_draw
from ..schema import ROW_KEY
from .report import materialize


def split_training_rows(rows: DataFrame, size: int = TRAINING_SIZE) -> DataFrame:
    """Add in_training: the first ``size`` rows in (time, waypoint, photo, export) order."""
    levels = [F.date_trunc("minute", F.col("attempt_datetime")), F.col("attempt_datetime"),
              F.struct("attempt_datetime", "waypoint_id")]
    return first_n_flag(rows, size, TRAINING_ORDER, levels, "in_training")


@dataclass
class TrainedModel:
    model_dir: str
    rows: DataFrame          # training rows with in_training
    features: DataFrame      # keys, features, label, in_training
    scored: DataFrame        # keys, label, in_training, prediction
    moments: DataFrame


def train_review_model(spark: SparkSession, adjudicated: DataFrame, work: str,
                       size: int = TRAINING_SIZE) -> TrainedModel:
    """Train on ``adjudicated`` rows of the training range and save into ``work``/model_dir."""
    rows = materialize(spark, split_training_rows(training_rows(adjudicated), size),
                       f"{work}/training_rows")
    vocab_df = materialize(spark, fit_vocabulary(rows), f"{work}/vocabulary_table")
    vocab = collect_vocabulary(vocab_df)
    feats = materialize(spark, build_features(rows, vocab, keep=["in_training"]), f"{work}/features")
    fit_on = feats.where("in_training")
    model = train_gaussian_nb(fit_on)
    model_dir = f"{work}/review_model"
    save_model(model, vocab_df, model_dir)
    reloaded, _ = load_model(spark, model_dir)
    scored = predict(reloaded, feats).select(*ROW_KEY, "label", "in_training", "prediction")
    return TrainedModel(model_dir, rows, feats, scored,
                        gaussian_moments(fit_on, feature_count(vocab)))


def evaluate_saved_model(spark: SparkSession, features: DataFrame, model_dir: str) -> DataFrame:
    """Confusion table of the saved model on held-out rows (all rows if none are held out)."""
    model, _ = load_model(spark, model_dir)
    held = features.where(~F.col("in_training"))
    if held.limit(1).count() == 0:
        held = features
    return confusion_table(predict(model, held))


# Share of each label's rows that measures the model instead of training it.
TEST_SHARE = "0.2"


def measure_review_model(spark: SparkSession, features: DataFrame, seed: int, out: str) -> DataFrame:
    """Train on 80% of the rows of either label, measure on the rest, and write the ROC curve to ``out``/roc_curve.

    ``features`` has the row key, ``features`` and ``label``. The seed alone decides which rows are held out.
    """
    held = materialize(spark, seeded_draw(features, "label", round_half_even(F.col("_n"), TEST_SHARE), seed), f"{out}/held_out")
    kept = [features[c].eqNullSafe(held[c]) for c in ROW_KEY]
    model = train_gaussian_nb(features.join(held, kept, "left_anti"))
    scored = materialize(spark, predict(model, held, "score").select("label", "prediction", "score"), f"{out}/scored")
    return model_quality(scored, materialize(spark, roc_curve(scored), f"{out}/roc_curve"))
