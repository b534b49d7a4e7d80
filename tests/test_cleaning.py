"""Landing and cleaning steps on hand-built export lines, including odd rows."""

from __future__ import annotations

import datetime as dt

from deliveryaudit.operators.cleaning import (coerce_types, dedup_keep_last, drop_empty, fill_defaults,
                                              land_exports, with_first_attempt_date)


def test_flag_typing_and_quarantine(spark):
    rows = [(1, 1, " 1 ", "-", None, "0", "1.5", "0", "1", "0"),
            (1, 2, "abc", "0", "0", "0", "0", "0", "0", "0"),
            (1, 3, "1", "2", "0", "0", "0", "0", "", "0")]
    cols = "export_id long, row_no long, " + ", ".join(
        f"{c} string" for c in ("f_after_10pm", "f_min_calls", "f_call_gap", "f_call_before_fail",
                                "f_ring_time", "f_no_success_call", "f_no_standard_call", "f_no_photo"))
    typed, quarantine = coerce_types(spark.createDataFrame(rows, cols))
    got = {r["row_no"]: r for r in typed.collect()}
    assert set(got) == {1}
    assert (got[1]["f_after_10pm"], got[1]["f_min_calls"], got[1]["f_call_gap"], got[1]["f_ring_time"]) == (
        1.0, 0.0, None, 1.5)
    bad = sorted((r["row_no"], r["column"], r["value"]) for r in quarantine.collect())
    assert bad == [(2, "f_after_10pm", "abc"), (3, "f_no_standard_call", "")]


def test_defaults_keep_empty_verdicts(spark):
    df = spark.createDataFrame([(None, "pass", None), (2, "fake_fail", ""), (None, None, None)],
                               "count_call_log int, result string, fully_driver_result string")
    got = [tuple(r) for r in fill_defaults(df).collect()]
    assert got == [(0, "pass", "pass"), (2, "fake_fail", ""), (0, None, None)]


def test_dedup_keeps_last_line_and_null_photos_group(spark):
    rows = [(1, 1, 10, 100, None, "a"), (1, 2, 10, 100, None, "b"), (1, 3, 10, 100, 7, "c"),
            (2, 1, 10, 100, None, "d")]
    df = spark.createDataFrame(rows, "export_id long, row_no long, order_id long, waypoint_id long, "
                                     "waypoint_photo_id long, v string")
    out = dedup_keep_last(df)
    assert sorted(r["v"] for r in out.collect()) == ["b", "c", "d"]
    assert sorted(r["v"] for r in dedup_keep_last(out).collect()) == ["b", "c", "d"]


def test_empty_review_lines_dropped(spark):
    df = spark.createDataFrame([(1, "u", None, None, None), (2, "u", None, "", None), (3, "u", 5, None, None)],
                               "review_id long, sheet_url string, waypoint_id long, verdict string, "
                               "reviewed_at timestamp_ntz")
    assert sorted(r["review_id"] for r in drop_empty(df).collect()) == [2, 3]


def test_first_attempt_date_per_exact_parcel(spark):
    d = dt.date
    df = spark.createDataFrame([("A", d(2022, 11, 3)), ("A", d(2022, 11, 1)), ("A ", d(2022, 10, 1)),
                                (None, d(2022, 11, 9)), (None, d(2022, 11, 8))],
                               "tracking_id string, attempt_date date")
    got = sorted((r["tracking_id"] or "", r["attempt_date"], r["first_attempt_date"])
                 for r in with_first_attempt_date(df).collect())
    assert got == [("", d(2022, 11, 8), d(2022, 11, 8)), ("", d(2022, 11, 9), d(2022, 11, 8)),
                   ("A", d(2022, 11, 1), d(2022, 11, 1)), ("A", d(2022, 11, 3), d(2022, 11, 1)),
                   ("A ", d(2022, 10, 1), d(2022, 10, 1))]


def _bag(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)
