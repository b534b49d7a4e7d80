"""Seeded draws, the first-n split, the review model and exports (rows are made up for the tests)."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from deliveryaudit.operators.model import (build_features, collect_vocabulary, feature_count,
                                           fit_vocabulary, gaussian_moments, load_model, predict,
                                           save_model, train_gaussian_nb)
from deliveryaudit.operators.ordering import first_n_flag
from deliveryaudit.operators.sampling import cap_per_driver, driver_fail_rate, stratified_sample
from deliveryaudit.session import work_dir
from deliveryaudit.sources.exports import read_csv, write_csv

KEY = "export_id long, order_id long, waypoint_id long, waypoint_photo_id long"


def _candidates(spark, sizes: dict[int, int], drivers: int = 3):
    rows, i = [], 0
    for tier, n in sizes.items():
        for _ in range(n):
            i += 1
            rows.append((1, i, i * 10, None if i % 3 else i, i % drivers, tier))
    return spark.createDataFrame(rows, KEY + ", driver_id long, risk_tier int")


def test_tier_sizes_round_half_even(spark):
    for n, want in ((1, 0), (3, 2), (5, 2), (7, 4), (0, 0)):
        df = _candidates(spark, {0: n}) if n else _candidates(spark, {1: 3}).where("false")
        assert stratified_sample(df, 11).count() == want
    df = _candidates(spark, {0: 10, 1: 10, 2: 30})
    got = {r[0]: r[1] for r in stratified_sample(df, 5).groupBy("risk_tier").count().collect()}
    assert got == {0: 5, 1: 2, 2: 2}


def test_draw_depends_on_seed_not_partitioning(spark):
    df = _candidates(spark, {0: 200, 1: 300, 2: 400})
    a = sorted(tuple(r) for r in stratified_sample(df, 3).collect())
    b = sorted(tuple(r) for r in stratified_sample(df.repartition(7), 3).collect())
    c = sorted(tuple(r) for r in stratified_sample(df, 4).collect())
    assert a == b and a != c
    assert len(set(a)) == len(a) == 100 + 45 + 20


def test_cap_per_driver_trigger(spark):
    small = _candidates(spark, {0: 10_999}, drivers=5)
    assert cap_per_driver(small, 1).count() == 10_999
    big = _candidates(spark, {0: 11_000}, drivers=5).unionByName(
        spark.createDataFrame([(2, 1, 1, None, 99, 0)], KEY + ", driver_id long, risk_tier int"))
    capped = cap_per_driver(big, 1)
    per = {r[0]: r[1] for r in capped.groupBy("driver_id").count().collect()}
    assert per == {0: 50, 1: 50, 2: 50, 3: 50, 4: 50, 99: 1}
    again = cap_per_driver(big.repartition(9), 1)
    assert sorted(tuple(r) for r in again.collect()) == sorted(tuple(r) for r in capped.collect())


def test_driver_fail_rate(spark):
    # Made-up driver names.
    rs = spark.createDataFrame([
        (1, 1, "FRLA-1 a", 9, 1), (2, 1, "FRLA-1 a", 8, None), (3, 2, "NEXT-2 b", 10, 0),
        (4, 2, "grab-2 b", 1, 1), (5, 3, "AHA-3 c", None, None), (6, 4, "x", 3, 7)],
        "route_id long, driver_id long, driver_name string, fail_waypoints_on_route long, "
        "success_waypoints_on_route long")
    got = {r["driver_id"]: (r["sum_fail_waypoints"], r["sum_success_waypoints"], r["total"],
                            r["percent_fail"], r["risk_tier"]) for r in driver_fail_rate(rs).collect()}
    assert got == {1: (17, 1, 18, pytest.approx(17 * 100 / 18), 0), 2: (1, 1, 2, 50.0, 1),
                   3: (0, 0, 0, None, 2), 4: (3, 7, 10, 30.0, 1)}


def test_first_n_matches_sorted_order_with_ties_and_nulls(spark):
    rnd = random.Random(3)
    base = dt.datetime(2022, 11, 1)
    rows = [(rnd.randint(1, 3), rnd.randint(1, 50), rnd.choice([None, 1, 2]),
             base + dt.timedelta(seconds=rnd.choice([0, 30, 61, 3600, 3601]))) for _ in range(400)]
    rows = list({(r[0], r[1], r[2]): r for r in rows}.values())
    df = spark.createDataFrame(rows, "export_id long, waypoint_id long, waypoint_photo_id long, "
                                     "attempt_datetime timestamp_ntz")
    order = ("attempt_datetime", "waypoint_id", "waypoint_photo_id", "export_id")

    def sort_key(r):
        return (r[3], r[1], (r[2] is not None, r[2] or 0), r[0])

    for n in (1, 37, len(rows) - 1, len(rows), len(rows) + 5):
        flagged = first_n_flag(df.repartition(4), n, order,
                               F.date_trunc("minute", "attempt_datetime"), "in_training")
        got = {(r[0], r[1], r[2]) for r in flagged.where("in_training").collect()}
        want = {(r[0], r[1], r[2]) for r in sorted(rows, key=sort_key)[:n]}
        assert got == want


def _training(spark):
    rnd = random.Random(5)
    rows = []
    for i in range(400):
        label = rnd.randint(0, 1)
        flags = [float(rnd.random() < (0.7 if label else 0.2)) for _ in range(8)]
        rows.append((1, i, i, None, rnd.choice(["HN", "hcm", None]),
                     rnd.choice(["Khách không đặt hàng", "other", None]), *flags, label))
    cols = (KEY + ", region string, reason string, "
            + ", ".join(f"{c} double" for c in ("f_after_10pm", "f_min_calls", "f_call_gap",
                                                "f_call_before_fail", "f_ring_time", "f_no_success_call",
                                                "f_no_standard_call", "f_no_photo")) + ", final_result int")
    return spark.createDataFrame(rows, cols)


def test_model_moments_match_mllib_and_reload_predicts_same(spark):
    rows = _training(spark)
    vocab_df = fit_vocabulary(rows)
    vocab = collect_vocabulary(vocab_df)
    assert vocab == {"region": ["HN", "hcm"], "reason": ["7", "16"]}
    feats = build_features(rows, vocab)
    assert {len(r["features"]) for r in feats.collect()} == {feature_count(vocab)} == {13}
    model = train_gaussian_nb(feats)
    moments = {(r["label"], r["feature_index"]): r for r in gaussian_moments(feats, 13).collect()}
    bayes = model.stages[0]
    theta, sigma = bayes.theta.toArray(), bayes.sigma.toArray()
    labels = [0, 1]  # MLlib keeps classes in label order
    for li, label in enumerate(labels):
        for j in range(13):
            m = moments[(label, j + 1)]
            assert theta[li][j] == pytest.approx(m["mean"], abs=1e-9)
            assert sigma[li][j] >= m["variance"] - 1e-12
            assert sigma[li][j] - m["variance"] < 1e-6
    assert sum(r["prior"] for r in moments.values()) == pytest.approx(13.0)
    path = work_dir(spark, "model-test")
    save_model(model, vocab_df, path)
    again, vocab2 = load_model(spark, path)
    a = sorted((r["waypoint_id"], r["prediction"]) for r in predict(model, feats).collect())
    b = sorted((r["waypoint_id"], r["prediction"]) for r in predict(again, build_features(rows, vocab2)).collect())
    assert a == b
    unseen = rows.withColumn("region", F.lit("never seen")).withColumn("reason", F.lit("new text"))
    assert predict(again, build_features(unseen, vocab2)).count() == rows.count()


def test_csv_export_round_trip(spark):
    df = spark.createDataFrame(
        [(dt.date(2022, 11, 2), 1, [3, 1], ["b", "a"], 0.5), (dt.date(2022, 11, 1), 2, [], [], None)],
        "attempt_date date, hub_id long, attempt_fake_fail_list array<bigint>, "
        "Final_Fake_fail_tracking_id_list array<string>, x double")
    path = work_dir(spark, "csv-test")
    write_csv(df, path, "attempt_date")
    back = read_csv(spark, path, df.schema)
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in df.collect())


def test_first_n_refines_a_crowded_boundary(spark, monkeypatch):
    """Many rows in one minute and one timestamp: the finer levels still find the exact cut."""
    from deliveryaudit.operators import ordering

    monkeypatch.setattr(ordering, "MAX_RANKED_ROWS", 5)
    t0 = dt.datetime(2022, 11, 1, 8, 0, 0)
    rows = [(i % 3, i // 3, None if i % 4 else i, t0 + dt.timedelta(seconds=(i % 2) * 10)) for i in range(90)]
    df = spark.createDataFrame(rows, "export_id long, waypoint_id long, waypoint_photo_id long, "
                                     "attempt_datetime timestamp_ntz")
    order = ("attempt_datetime", "waypoint_id", "waypoint_photo_id", "export_id")
    levels = [F.date_trunc("minute", "attempt_datetime"), F.col("attempt_datetime"),
              F.struct("attempt_datetime", "waypoint_id")]

    def sort_key(r):
        return (r[3], r[1], (r[2] is not None, r[2] or 0), r[0])

    for n in (1, 7, 44, 45, 46, 89, 90):
        got = {(r[0], r[1], r[2]) for r in first_n_flag(df, n, order, levels, "f").where("f").collect()}
        assert got == {(r[0], r[1], r[2]) for r in sorted(rows, key=sort_key)[:n]}


def test_sample_coverage_follows_tier_rates(spark, sf01):
    from decimal import ROUND_HALF_EVEN, Decimal

    from deliveryaudit.catalog import sample_coverage

    rates = {0: Decimal("0.5"), 1: Decimal("0.15"), 2: Decimal("0.05")}
    rows = sample_coverage(spark, sf01).collect()
    assert rows
    for r in rows:
        want = (r["candidates"] * rates[r["risk_tier"]]).quantize(Decimal(1), rounding=ROUND_HALF_EVEN)
        assert r["drawn"] == int(want)
        assert r["kept"] <= r["drawn"]
