"""Review model: inputs, dummy vocabulary, feature vectors, Gaussian naive Bayes.

Features per attempt-photo row: the eight evidence flags (null -> 0), the
numeric reason code, then one 0/1 per region and one per reason code of a
vocabulary fitted on the training rows. A region or reason unseen in training
encodes as all zeros. Training and scoring run in MLlib; only the fitted class
moments and the small vocabulary reach the driver.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.drivers import FULLTIME
from ..functions.text import reason_code
from ..schema import FLAG_COLUMNS, NEED_TO_CHECK, ROW_KEY
from ..session import materialize

CANDIDATE_COLUMNS = (
    "order_id", "waypoint_id", "waypoint_photo_id", "export_id", "reason", "hub_id", "region",
    "driver_id", *FLAG_COLUMNS, "final_result",
)
TRAINING_COLUMNS = (
    "order_id", "waypoint_id", "waypoint_photo_id", "export_id", "attempt_datetime", "reason",
    "hub_id", "region", *FLAG_COLUMNS, "final_result",
)

# Training rows are taken in this order; the first TRAINING_SIZE fit the model.
TRAINING_ORDER = ("attempt_datetime", "waypoint_id", "waypoint_photo_id", "export_id")
TRAINING_SIZE = 500_000

REGION, REASON = "region", "reason"


def review_candidates(adjudicated: DataFrame) -> DataFrame:
    """Undecided attempts of drivers not known to be full-time, as the model scores them."""
    keep = (~F.col("driver_type").eqNullSafe(FULLTIME)) & (F.col("result") == NEED_TO_CHECK)
    return adjudicated.where(keep).select(*CANDIDATE_COLUMNS)


def training_rows(adjudicated: DataFrame) -> DataFrame:
    """Decided attempts (null result included) with the confirmed fake-fail label."""
    return adjudicated.where(~F.col("result").eqNullSafe(NEED_TO_CHECK)).select(*TRAINING_COLUMNS)


def fit_vocabulary(rows: DataFrame) -> DataFrame:
    """(feature, value, position): distinct regions by code point, reason codes numerically."""
    regions = rows.where(F.col("region").isNotNull()).select(
        F.lit(REGION).alias("feature"), F.col("region").alias("value"),
        F.lit(0).alias("_num")).distinct()
    reasons = rows.select(reason_code("reason").alias("_code")).distinct().select(
        F.lit(REASON).alias("feature"), F.col("_code").cast("string").alias("value"),
        F.col("_code").alias("_num"))
    both = regions.unionByName(reasons)
    w = Window.partitionBy("feature").orderBy("_num", "value")
    return both.select("feature", "value", F.row_number().over(w).cast("int").alias("position"))


def collect_vocabulary(vocab: DataFrame) -> dict[str, list[str]]:
    """Vocabulary as {feature: values in position order}: one value for each region and reason code."""
    rows = vocab.collect()
    out: dict[str, list[str]] = {REGION: [], REASON: []}
    for r in sorted(rows, key=lambda r: (r["feature"], r["position"])):
        out.setdefault(r["feature"], []).append(r["value"])
    return out


def feature_count(vocabulary: dict[str, list[str]]) -> int:
    return len(FLAG_COLUMNS) + 1 + len(vocabulary[REGION]) + len(vocabulary[REASON])


def feature_array(vocabulary: dict[str, list[str]]) -> Column:
    """array<double>: flags, reason code, region dummies, reason dummies."""
    code = reason_code("reason")
    flags = [F.coalesce(F.col(c), F.lit(0.0)).cast("double") for c in FLAG_COLUMNS]
    region = [F.coalesce((F.col("region") == v).cast("double"), F.lit(0.0))
              for v in vocabulary[REGION]]
    reason = [(code == int(v)).cast("double") for v in vocabulary[REASON]]
    return F.array(*flags, code.cast("double"), *region, *reason)


def build_features(rows: DataFrame, vocabulary: dict[str, list[str]], keep=()) -> DataFrame:
    """Row key, features and label, plus any ``keep`` columns of ``rows``."""
    return rows.select(*ROW_KEY, feature_array(vocabulary).alias("features"),
                       F.col("final_result").cast("int").alias("label"), *keep)


def gaussian_moments(features: DataFrame, n_features: int) -> DataFrame:
    """Class priors and per-class population mean and variance of every feature.

    One aggregation per class computes all moments at once; the per-class row
    is then unpivoted to (label, feature_index).
    """
    aggs = [F.count(F.lit(1)).alias("class_rows")]
    for i in range(n_features):
        x = F.col("features")[i]
        aggs += [F.avg(x).alias(f"_m{i}"), F.var_pop(x).alias(f"_v{i}")]
    per_label = features.groupBy("label").agg(*aggs)
    per_label = per_label.withColumn(
        "prior", F.col("class_rows") / F.sum("class_rows").over(Window.partitionBy()))
    cells = F.array(*[F.struct(F.lit(i + 1).alias("feature_index"), F.col(f"_m{i}").alias("mean"),
                               F.col(f"_v{i}").alias("variance")) for i in range(n_features)])
    return per_label.select("label", "class_rows", "prior", F.inline(cells)).select(
        F.col("label").cast("int"), F.col("feature_index").cast("int"), "class_rows", "prior",
        "mean", "variance")


def _as_vectors(features: DataFrame) -> DataFrame:
    return features.withColumn("_vec", array_to_vector("features"))


def train_gaussian_nb(features: DataFrame) -> PipelineModel:
    """The fitted classifier, followed by the labels its classes stand for; one class alone is fine."""
    nb = NaiveBayes(modelType="gaussian", featuresCol="_vec", labelCol="_label",
                    predictionCol="_prediction", probabilityCol="_probability",
                    rawPredictionCol="_raw")
    data = _as_vectors(features).withColumn("_text_label", F.col("label").cast("string"))
    classes = StringIndexer(inputCol="_text_label", outputCol="_label", stringOrderType="alphabetAsc").fit(data)
    labels = IndexToString(inputCol="_prediction", outputCol="_predicted", labels=classes.labels)
    return PipelineModel([nb.fit(classes.transform(data)), labels])


def predict(model: PipelineModel, features: DataFrame, score: str | None = None) -> DataFrame:
    """Add ``prediction`` (0/1 int), and the probability of label 1 as ``score`` if asked; each row is scored on its own features."""
    scored = model.transform(_as_vectors(features))
    if score:
        labels = model.stages[-1].getLabels()
        scored = scored.withColumn(score, vector_to_array("_probability")[labels.index("1")] if "1" in labels else F.lit(0.0))
    return scored.withColumn("prediction", F.col("_predicted").cast("int")).drop(
        "_vec", "_predicted", "_prediction", "_probability", "_raw")


def save_model(model: PipelineModel, vocab: DataFrame, path: str) -> None:
    """Model and its vocabulary side by side; the vocabulary is written first."""
    vocab.coalesce(1).write.mode("overwrite").parquet(f"{path}/vocabulary")
    model.write().overwrite().save(f"{path}/model")


def load_model(spark: SparkSession, path: str) -> tuple[PipelineModel, dict[str, list[str]]]:
    vocab = collect_vocabulary(spark.read.parquet(f"{path}/vocabulary"))
    return PipelineModel.load(f"{path}/model"), vocab


def confusion_table(scored: DataFrame) -> DataFrame:
    return scored.groupBy("label", "prediction").agg(F.count(F.lit(1)).alias("rows"))


def roc_curve(scored: DataFrame) -> DataFrame:
    """For each distinct ``score``, the rows of either ``label`` with it (``positives``, ``negatives``) and with a higher one (``positives_above``, ``negatives_above``).

    Scores are dealt into ranges; totals of the ranges above are added to running
    totals within each, so no task sees all scores.
    """
    counts = scored.groupBy("score").agg(F.count_if(F.col("label") == 1).alias("positives"), F.count_if(F.col("label") != 1).alias("negatives"))
    dealt = materialize(counts.repartitionByRange(F.col("score").desc()).withColumn("part", F.spark_partition_id()), "score-ranges")
    above = (Window.unboundedPreceding, -1)
    # One row for each range.
    ranges = dealt.groupBy("part").agg(F.sum("positives").alias("p"), F.sum("negatives").alias("n"))
    order = Window.orderBy("part").rowsBetween(*above)
    ranges = ranges.select("part", F.coalesce(F.sum("p").over(order), F.lit(0)).alias("p"), F.coalesce(F.sum("n").over(order), F.lit(0)).alias("n"))
    within = Window.partitionBy("part").orderBy(F.col("score").desc()).rowsBetween(*above)
    return dealt.join(F.broadcast(ranges), "part").select(
        "score", "positives", "negatives", (F.col("p") + F.coalesce(F.sum("positives").over(within), F.lit(0))).alias("positives_above"),
        (F.col("n") + F.coalesce(F.sum("negatives").over(within), F.lit(0))).alias("negatives_above"))


def model_quality(scored: DataFrame, curve: DataFrame) -> DataFrame:
    """One row of measures of scored rows (``label``, ``prediction``) and their ROC curve; a ratio without a divisor is null.

    ``auc`` is the share of pairs of a label-1 and another row in which the former scores higher; ties count half.
    """
    hit = F.col("label") == 1
    counts = scored.agg(
        F.count(F.lit(1)).alias("held_out"), F.count_if(hit).alias("fake_fails"), F.count_if(hit & (F.col("prediction") == 1)).alias("true_positives"),
        F.count_if(~hit & (F.col("prediction") == 1)).alias("false_positives"), F.count_if(F.col("prediction") == F.col("label")).alias("right"))
    pairs = curve.agg(F.sum(F.col("negatives").cast("double") * (F.col("positives_above") + F.col("positives") / 2)).alias("won"))
    return counts.crossJoin(pairs).select(
        "held_out", "fake_fails", "true_positives", "false_positives", F.try_divide("right", "held_out").alias("accuracy"),
        F.try_divide(F.col("true_positives"), F.col("true_positives") + F.col("false_positives")).alias("precision"), F.try_divide("true_positives", "fake_fails").alias("recall"),
        F.try_divide(F.col("won"), F.col("fake_fails").cast("double") * (F.col("held_out") - F.col("fake_fails"))).alias("auc"))
