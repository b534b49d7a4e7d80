"""Evidence flags of single attempts, from calls that are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from deliveryaudit.operators.evidence import derive_evidence_flags, evidence_flag_audit
from deliveryaudit.schema import FLAG_COLUMNS

CALLS = "call_id long, waypoint_id long, called_at timestamp_ntz, direction string, ring_seconds int, outcome string"
ROWS = ("export_id long, order_id long, waypoint_id long, waypoint_photo_id long, hub_id long, attempt_datetime timestamp_ntz, pod_photo string, "
        + ", ".join(f"{c} string" for c in FLAG_COLUMNS))
NOON = dt.datetime(2022, 11, 1, 12)


def _at(minutes, seconds=0):
    return NOON + dt.timedelta(minutes=minutes, seconds=seconds)


@pytest.mark.parametrize("calls, when, photo, breaches", [
    ([(-9, 0, "out", 20, "no_answer"), (-6, 0, "out", 20, "busy"), (-3, 0, "out", 11, None)], NOON, "url", {"f_no_success_call"}),
    ([(-9, 0, "out", 20, "no_answer"), (-6, 0, "out", 10, "busy"), (-3, 0, "out", None, "failed")], NOON, "url", {"f_no_success_call", "f_ring_time"}),
    ([(-9, 0, "out", 5, "answered"), (-8, -1, "out", 1, "busy"), (0, 1, "out", 1, "busy")], NOON, "url", {"f_call_gap", "f_call_before_fail"}),
    ([(-9, 0, "out", 5, "answered"), (-8, 0, "out", 1, "busy"), (0, 0, "out", 1, "busy")], dt.datetime(2022, 11, 1, 22), "no photo", {"f_no_photo"}),
    ([(-9, 0, "out", 5, "answered"), (-9, 0, "in", 5, "answered")], dt.datetime(2022, 11, 1, 22, 0, 1), None, {"f_after_10pm", "f_min_calls"}),
    ([(-9, 0, "in", 99, "answered")], NOON, "url", {"f_min_calls", "f_ring_time", "f_no_success_call", "f_no_standard_call"}),
])
def test_rules(spark, calls, when, photo, breaches):
    log = [(i, 5, _at(m, s), *rest) for i, (m, s, *rest) in enumerate(calls)]
    rows = spark.createDataFrame([(1, 2, 5, None, 7, when, photo, *["0"] * 8)], ROWS)
    got = derive_evidence_flags(rows, spark.createDataFrame([*log, *log], CALLS)).collect()[0]  # every call is logged twice
    assert {c for c in FLAG_COLUMNS if got[c] == 1} == breaches


def test_audit_counts_every_row_once(spark):
    flags = [" 1 ", "0", "-", None, "x", "1.0", "2", "0"]
    rows = spark.createDataFrame([(1, i, 5, i, 7, NOON, "no photo", *[f] * 8) for i, f in enumerate(flags)], ROWS)
    got = {r["flag"]: tuple(r)[2:] for r in evidence_flag_audit(rows, spark.createDataFrame([], CALLS)).collect()}
    assert got["f_no_photo"] == (4, 4, 2, 0, 2, 0.5) and got["f_call_gap"] == (4, 4, 0, 2, 0, 0.5) and len(got) == 8
