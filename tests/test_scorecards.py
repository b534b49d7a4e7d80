"""Scorecards against a brute-force count, and volume upsert and slicing rules."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

from deliveryaudit.operators.scorecards import (TRACKING_LIST, ATTEMPT_LIST, attempt_measures, hub_scorecard,
                                                order_measures)
from deliveryaudit.operators.volume import slice_volume_to_period, upsert_hub_volume

FLAGS = ("f_after_10pm", "f_min_calls", "f_call_gap", "f_call_before_fail", "f_ring_time",
         "f_no_success_call", "f_no_standard_call", "f_no_photo")
COLS = ("first_attempt_date", "hub_id", "hub_name", "region", "order_id", "waypoint_id", "tracking_id",
        "fully_driver_result", "disputing", "corrected_dispute", "affected_by_mass_bug",
        "affected_by_discreting_bug", "POD_sample_flag", "Final_Unqualified_POD_sample", "final_POD_result",
        "final_result", *FLAGS)
SCHEMA = ("first_attempt_date date, hub_id long, hub_name string, region string, order_id long, "
          "waypoint_id long, tracking_id string, fully_driver_result string, disputing int, "
          "corrected_dispute int, affected_by_mass_bug int, affected_by_discreting_bug int, "
          "POD_sample_flag int, Final_Unqualified_POD_sample int, final_POD_result int, final_result int, "
          + ", ".join(f"{f} double" for f in FLAGS))


def _random_rows(n, seed=7):
    rnd = random.Random(seed)
    out = []
    for _ in range(n):
        o = rnd.randint(1, 40)
        w = o * 10 + rnd.randint(0, 2)
        out.append((dt.date(2022, 11, rnd.randint(1, 3)), rnd.choice([1, 2, None]), rnd.choice(["H", "h "]),
                    rnd.choice(["HN", None, "hcm"]), o, w, f"T{o}{rnd.choice(['', ' '])}",
                    rnd.choice(["fake_fail", "pass", None]), *[rnd.randint(0, 1) for _ in range(8)],
                    *[rnd.choice([0.0, 1.0, None, 2.0]) for _ in FLAGS]))
    return out


def _brute(rows):
    idx = {c: i for i, c in enumerate(COLS)}
    groups = defaultdict(list)
    for r in rows:
        key = tuple(r[idx[c]] for c in ("first_attempt_date", "hub_id", "hub_name", "region"))
        if None not in key:
            groups[key].append(r)
    out = {}
    for key, rs in groups.items():
        def get(r, c):
            return r[idx[c]]

        ff = lambda r: get(r, "fully_driver_result") == "fake_fail"
        tests = {
            **{f: (lambda r, f=f: get(r, f) == 1.0) for f in FLAGS},
            "total_attempt": lambda r: True, "total_fake_fail_attempt": ff,
            "disputing_attempt": lambda r: get(r, "disputing") == 1,
            "correted_by_disputing_attempt": lambda r: get(r, "corrected_dispute") == 1 and ff(r),
            "total_attempt_affected_by_mass_bug": lambda r: get(r, "affected_by_mass_bug") == 1 and ff(r),
            "total_attempt_affected_by_discreting_bug": lambda r: get(r, "affected_by_discreting_bug") == 1 and ff(r),
            "total_POD_sample_attempt_flag": lambda r: get(r, "POD_sample_flag") == 1,
            "total_POD_sample_attempt_flag_fake_fail": lambda r: get(r, "Final_Unqualified_POD_sample") == 1,
            "real_FF_attempt": lambda r: get(r, "final_result") == 1,
        }
        otests = {
            "total_orders": lambda r: True, "total_fake_fail_orders": ff,
            "disputing_orders": lambda r: get(r, "disputing") == 1,
            "correted_by_disputing_orders": lambda r: get(r, "corrected_dispute") == 1 and ff(r),
            "total_orders_affected_by_mass_bug": lambda r: get(r, "affected_by_mass_bug") == 1 and ff(r),
            "total_orders_affected_by_discreting_bug": lambda r: get(r, "affected_by_discreting_bug") == 1 and ff(r),
            "total_POD_sample_orders_flag": lambda r: get(r, "POD_sample_flag") == 1,
            "total_POD_sample_orders_flag_fake_fail": lambda r: get(r, "final_POD_result") == 1,
            "real_FF_orders": lambda r: get(r, "final_result") == 1,
        }
        m = {n: len({get(r, "waypoint_id") for r in rs if t(r)}) for n, t in tests.items()}
        m.update({n: len({get(r, "order_id") for r in rs if t(r)}) for n, t in otests.items()})
        m[ATTEMPT_LIST] = sorted({get(r, "waypoint_id") for r in rs if ff(r)})
        m[TRACKING_LIST] = sorted({get(r, "tracking_id") for r in rs if get(r, "final_result") == 1})
        out[key] = m
    return out


def test_hub_scorecard_equals_brute_force(spark):
    rows = _random_rows(600)
    card = hub_scorecard(spark.createDataFrame(rows, SCHEMA).repartition(5))
    expected = _brute(rows)
    names = [n for n, _ in attempt_measures()] + [n for n, _ in order_measures()] + [ATTEMPT_LIST, TRACKING_LIST]
    got = {(r["first_attempt_date"], r["hub_id"], r["hub_name"], r["region"]): {n: r[n] for n in names}
           for r in card.collect()}
    assert got == expected


def test_two_photos_of_one_waypoint_count_once(spark):
    rows = [(dt.date(2022, 11, 1), 1, "H", "HN", 1, 10, "T1", "fake_fail", *[0] * 8, *[1.0] * 8)] * 2
    r = hub_scorecard(spark.createDataFrame(rows, SCHEMA)).collect()[0]
    assert (r["total_attempt"], r["total_orders"], r["f_no_photo"]) == (1, 1, 1)


def test_upsert_keeps_latest_load_line(spark):
    d, t = dt.date(2022, 11, 1), dt.datetime
    vol = spark.createDataFrame([
        (d, 1, "a", 10, "history", t(2022, 12, 30), 1), (d, 1, "A", 12, "update", t(2023, 1, 17), 1),
        (d, 2, "b", 5, "history", t(2022, 12, 30), 2), (d, 2, "b", 5, "history", t(2022, 12, 30), 2),
        (d, 3, "c", 1, "history", t(2022, 12, 30), 3), (d, 3, "c", None, "history", t(2022, 12, 30), 4)],
        "dest_hub_date date, dest_hub_id long, dest_hub_name string, volume_of_ontime_kpi long, "
        "snapshot string, loaded_at timestamp_ntz, line_no long")
    got = sorted(tuple(r) for r in upsert_hub_volume(vol).collect())
    assert got == [(d, 1, "A", 12), (d, 2, "b", 5), (d, 3, "c", None)]
    again = upsert_hub_volume(vol.unionByName(vol))
    assert sorted(tuple(r) for r in again.collect()) == got


def test_slice_uses_first_attempt_bounds_and_empty_input(spark):
    d = dt.date
    vol = spark.createDataFrame([(d(2022, 10, 31), 1, "a", 1), (d(2022, 11, 1), 1, "a", 2),
                                 (d(2022, 11, 5), 1, "a", 3), (d(2022, 11, 6), 1, "a", 4)],
                                "dest_hub_date date, dest_hub_id long, dest_hub_name string, "
                                "volume_of_ontime_kpi long")
    cleaned = spark.createDataFrame([(d(2022, 11, 1),), (d(2022, 11, 5),)], "first_attempt_date date")
    assert sorted(r[3] for r in slice_volume_to_period(vol, cleaned).collect()) == [2, 3]
    assert slice_volume_to_period(vol, cleaned.where("false")).count() == 0


def test_approx_hub_scorecard_within_stated_error(spark, sf01):
    from pyspark.sql import functions as F

    from deliveryaudit.catalog.common import adjudicated_rows, tables_of
    from deliveryaudit.operators.scorecards import HUB_GROUP, hub_scorecard_approx

    adj = adjudicated_rows(tables_of(spark, sf01))
    # Widen one group so the estimate is tested away from the exact small-count regime.
    wide = adj.unionByName(adj.withColumn("waypoint_id", F.col("waypoint_id") + 10**9)
                           .withColumn("order_id", F.col("order_id") + 10**9))
    names = ("total_attempt", "total_orders", "total_fake_fail_orders", "real_FF_orders")
    for rows in (adj, wide):
        exact = hub_scorecard(rows).select(*HUB_GROUP, *names)
        approx = hub_scorecard_approx(rows).select(*HUB_GROUP, *[F.col(n).alias(f"a_{n}") for n in names])
        joined = exact.join(approx, list(HUB_GROUP), "full")
        assert joined.count() == exact.count() == approx.count()
        for r in joined.collect():
            for n in names:
                e, a = r[n], r[f"a_{n}"]
                assert a >= 0 and (a == 0) == (e == 0)
                assert abs(a - e) <= (2 if e < 40 else 0.05 * e)
