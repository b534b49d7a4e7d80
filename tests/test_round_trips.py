"""Exports read back as written, exports in several parts, rewritten tables, and a model of one class."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from deliveryaudit import catalog
from deliveryaudit.operators.model import load_model, predict, save_model, train_gaussian_nb
from deliveryaudit.sources.exports import read_csv, write_csv


def test_csv_keeps_every_character(spark):
    rows = [(1, "  padded "), (2, 'a "quoted" word'), (3, "back\\slash\\"), (4, "two\nlines"), (5, "a, comma"), (6, None), (7, "")]
    df = spark.createDataFrame(rows, "n int, reason string")
    path = tempfile.mkdtemp() + "/card"
    for _ in range(2):
        write_csv(df, path, "n")
    assert sorted(map(tuple, read_csv(spark, path, df.schema).collect())) == rows


def test_rewritten_table_and_any_date_are_seen(spark, sf001):
    folder = tempfile.mkdtemp()
    rows = spark.read.parquet(f"{sf001}/attempt_rows.parquet")
    early = rows.where("attempt_date <= '2022-10-31'")
    for table, latest in ((rows, "2031-05-06"), (early, "2022-10-31")):
        if latest > "2023":
            table = table.withColumn("attempt_date", F.when(F.col("row_no") == 1, F.lit(latest).cast("date")).otherwise(F.col("attempt_date")))
        table.coalesce(1).write.mode("overwrite").parquet(f"{folder}/attempt_rows.parquet")
        dates = catalog.channel_ff_counts(spark, folder).agg(F.max("first_attempt_date")).first()[0]
        assert (str(dates) > "2023-01-15") == (latest > "2023")


def test_model_of_one_class_predicts_it(spark):
    features = spark.createDataFrame([([0.0, 1.0], 1), ([1.0, 1.0], 1)], "features array<double>, label int")
    vocabulary = spark.createDataFrame([("region", "north", 1)], "feature string, value string, position int")
    path = tempfile.mkdtemp() + "/model"
    save_model(train_gaussian_nb(features), vocabulary, path)
    assert {r["prediction"] for r in predict(load_model(spark, path)[0], features).collect()} == {1}
