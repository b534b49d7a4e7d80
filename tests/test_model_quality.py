"""Measures of the review model against all pairs of rows, and published folders that a second run replaces."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from deliveryaudit import catalog
from deliveryaudit.operators.model import model_quality, roc_curve
from deliveryaudit.plans.training import measure_review_model
from deliveryaudit.schema import ROW_KEY


@pytest.mark.parametrize("ties, share", [(3, 0.3), (40, 0.5), (5, 0.0), (5, 1.0)])
def test_measures_equal_all_pairs(spark, ties, share):
    draw = random.Random(ties)
    rows = [(int(draw.random() < share), draw.randint(0, 1), draw.randint(0, ties) / ties) for _ in range(200)]
    scored = spark.createDataFrame(rows, "label int, prediction int, score double").repartition(7)
    got = model_quality(scored, roc_curve(scored)).collect()[0]
    high, low = [s for y, _, s in rows if y], [s for y, _, s in rows if not y]
    hits = sum(y and p for y, p, _ in rows)
    claimed = sum(p for _, p, _ in rows)
    auc = sum((a > b) + (a == b) / 2 for a in high for b in low) / (len(high) * len(low)) if high and low else None
    expected = (200, len(high), hits, claimed - hits, sum(y == p for y, p, _ in rows) / 200, hits / claimed, hits / len(high) if high else None, auc)
    assert tuple(got) == pytest.approx(expected)


def test_each_label_keeps_its_share_whatever_the_partitions(spark):
    n = 103
    keys = [F.col("id").alias(c) for c in ROW_KEY]
    features = spark.range(n).select(*keys, F.array((F.col("id") % 3).cast("double"), (F.col("id") % 10 == 0).cast("double")).alias("features"), (F.col("id") % 10 == 0).cast("int").alias("label"))
    from deliveryaudit.session import work_dir
    drawn = []
    for parts in (2, 9):
        out = work_dir(spark, "quality-test")
        row = measure_review_model(spark, features.repartition(parts), 5, out).collect()[0]
        # 11 rows have label 1 and 92 label 0: 2 and 18 are held out.
        assert (row["held_out"], row["fake_fails"], row["auc"]) == (20, 2, 1.0)
        drawn.append(sorted(r[0] for r in spark.read.parquet(f"{out}/held_out").select(ROW_KEY[0]).collect()))
        assert spark.read.parquet(f"{out}/roc_curve").agg(F.sum("positives")).first()[0] == 2
    assert drawn[0] == drawn[1]


def test_second_export_replaces_the_first(spark, sf001, tmp_path):
    out = f"file://{tmp_path}/cards"
    for _ in range(2):
        listed = {(r["output"], r["period_label"]): r["rows"] for r in catalog.export_scorecard(spark, sf001, out).collect()}
    assert sorted(p.name for p in (tmp_path / "cards").iterdir()) == sorted(f"{a}_{b}" for a, b in listed)


def test_unreadable_flags_are_found_again(spark, sf001, tmp_path):
    rows = spark.read.parquet(f"{sf001}/attempt_rows.parquet").withColumn("f_min_calls", F.when(F.col("row_no") == 1, F.lit("maybe")).otherwise(F.col("f_min_calls")))
    rows.write.parquet(f"{tmp_path}/attempt_rows.parquet")
    for _ in range(2):
        typed = catalog.coerce_types(spark, str(tmp_path), f"{tmp_path}/bad").count()
    bad = spark.read.parquet(f"{tmp_path}/bad")
    assert {(r["column"], r["value"]) for r in bad.collect()} == {("f_min_calls", "maybe")} and typed + bad.count() == rows.count()
