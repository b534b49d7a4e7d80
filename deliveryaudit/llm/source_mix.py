"""Mixing documents to target shares of several marginals, with DataFrame functions only.

Token counts are summed by source, language and topic. Iterative proportional
fitting (raking) rescales these cells until every marginal has its target share.
The ratio of a cell's fitted to its actual tokens says how often each of its
documents should be seen; its whole part is taken as it is and the rest by a
seeded draw.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deliveryaudit.llm.tables import documents, join_same, materialize

TOLERANCE = 1e-4
MARGINALS = {"source": 0.7, "lang": 0.7, "topic": 1.0}


def token_count(text: str = "text") -> Column:
    return F.coalesce(F.regexp_count(F.col(text).cast("string"), F.lit(r"[^ \t\n\x0B\f\r]++")), F.lit(0)).cast("long")


def content_form() -> Column:
    """A topic for tables without one: what kind of writing a text is, by its length and lines."""
    chars = F.coalesce(F.char_length(F.col("text").cast("string")), F.lit(0))
    lines = F.coalesce(F.size(F.split(F.col("text").cast("string"), "\n")), F.lit(1))
    return F.when(chars < 600, "note").when(chars / lines < 80, "list").when(chars < 12000, "article").otherwise("long read")


def tempered_targets(cells: DataFrame, marginal: str, power: float) -> DataFrame:
    """Target shares proportional to the actual ones raised to ``power``; below 1 small values gain weight."""
    actual = cells.groupBy(marginal).agg(F.sum("tokens").alias("tokens")).where("tokens > 0")
    raised = actual.withColumn("target", F.pow(F.col("tokens").cast("double"), F.lit(power)))
    total = raised.agg(F.sum("target").alias("all_targets"))
    return raised.join(F.broadcast(total)).select(marginal, (F.col("target") / F.col("all_targets")).alias("target"))


def rake(cells: DataFrame, targets: dict[str, DataFrame], tolerance: float = TOLERANCE) -> DataFrame:
    """Fit ``share`` of each cell so that every marginal adds up to its targets.

    ``cells`` has the marginals' columns and ``tokens``; each target table has the
    marginal's column and ``target``, adding up to 1. Values without a target get
    no share. Sweeps go on until no marginal is off by more than ``tolerance``, or
    until they stop improving, as happens when targets contradict each other.
    """
    total = cells.agg(F.sum("tokens").alias("all_tokens"))
    fitted = cells.where("tokens > 0").join(F.broadcast(total)).withColumn("share", F.col("tokens") / F.col("all_tokens")).drop("all_tokens")
    for name, target in targets.items():
        fitted = join_same(fitted, target.withColumnRenamed("target", f"target_{name}"), [name], "left").fillna(0.0, [f"target_{name}"])
    fitted = materialize(fitted, "raking")
    last = float("inf")
    while True:
        off = F.lit(0.0)
        step = fitted
        for name in targets:
            now = f"now_{name}"
            step = step.withColumn(now, F.sum("share").over(Window.partitionBy(name)))
            off = F.greatest(off, F.abs(F.col(now) - F.col(f"target_{name}")))
            step = step.withColumn("share", F.when(F.col(now) > 0, F.col("share") * F.col(f"target_{name}") / F.col(now)).otherwise(0.0))
        step = materialize(step.withColumn("off", off), "raking")
        worst = step.agg(F.max("off")).first()[0] or 0.0
        fitted = step.drop("off", *(f"now_{name}" for name in targets))
        if worst <= tolerance or worst > 0.99 * last:
            return fitted.drop(*(f"target_{name}" for name in targets))
        last = worst


def mix_sources(docs: DataFrame, marginals: dict[str, float] | None = None, targets: dict[str, DataFrame] | None = None, size: float = 1.0, seed: int = 17) -> DataFrame:
    """``docs`` with ``tokens``, ``weight`` and ``copies``, how often each document is to be used.

    The expected tokens are ``size`` times those of the input, divided by the
    ``targets`` of each marginal, or by tempered shares with the powers in
    ``marginals``. ``weight`` is the expected number of copies. Null values of a
    marginal are a value of their own. Documents without words have weight 1. Equal
    rows get equal draws. Columns named like the new ones are replaced. An empty
    table gives no rows.
    """
    marginals = marginals or MARGINALS
    names = list(targets or marginals)
    counted = docs.drop("tokens", "weight", "copies").withColumn("tokens", token_count())
    cells = materialize(counted.groupBy(*names).agg(F.sum("tokens").alias("tokens")), "token-cells")
    targets = targets or {name: tempered_targets(cells, name, power) for name, power in marginals.items()}
    total = cells.agg(F.sum("tokens").alias("all_tokens"))
    weights = (rake(cells, targets).join(F.broadcast(total))
               .select(*names, (F.lit(size) * F.col("share") * F.col("all_tokens") / F.col("tokens")).alias("weight")))
    draw = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 30)) / F.lit(float(1 << 30))
    weighted = join_same(counted, weights, names, "left").withColumn("weight", F.when(F.col("tokens") > 0, F.coalesce("weight", F.lit(0.0))).otherwise(1.0))
    return weighted.withColumn("copies", (F.floor("weight") + F.when(draw < F.col("weight") - F.floor("weight"), 1).otherwise(0)).cast("long"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each document is used once sources, languages and kinds of writing have their target shares."""
    mixed = mix_sources(documents(spark, tables_dir).withColumn("topic", content_form()))
    return mixed.select("doc_id", "source", "lang", "topic", "tokens", "weight", "copies")


def draw_mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The drawn documents with the number of copies of each."""
    return mix_sources(docs.withColumn("topic", content_form())).where("copies > 0")
