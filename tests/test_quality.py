"""Quality reports on hand-built rows (ids and parcels are made up for the tests)."""

from __future__ import annotations

import datetime as dt

from deliveryaudit.operators.quality import export_quality_report, hub_reference_check, orphan_side_records

D, T = dt.date, dt.datetime


def test_export_quality_report(spark):
    rows = spark.createDataFrame([
        # export 1: a repeated line, a late line, legacy layout
        (1, "f", D(2022, 10, 2), T(2022, 10, 2, 20), 1, 1, 10, 100, None, D(2022, 10, 2)),
        (1, "f", D(2022, 10, 2), T(2022, 10, 2, 20), 2, 1, 10, 100, None, D(2022, 10, 2)),
        (1, "f", D(2022, 10, 2), T(2022, 10, 2, 20), 3, 1, 11, 101, 5, D(2022, 10, 1)),
        # export 2: a later export of the same feed-day
        (2, "f", D(2022, 10, 2), T(2022, 10, 3, 8), 1, 2, 10, 100, None, D(2022, 10, 2)),
        # exports 3 and 4: same time, the larger id wins
        (3, "g", D(2022, 10, 2), T(2022, 10, 3, 8), 1, 2, 12, 102, None, D(2022, 10, 2)),
        (4, "g", D(2022, 10, 2), T(2022, 10, 3, 8), 1, 2, 12, 102, None, D(2022, 10, 2)),
    ], "export_id long, feed string, export_date date, exported_at timestamp_ntz, row_no long, "
       "schema_version int, order_id long, waypoint_id long, waypoint_photo_id long, attempt_date date")
    got = {r["export_id"]: (r["lines"], r["distinct_keys"], r["repeated_lines"], r["late_lines"],
                            r["legacy_lines"], r["superseded"]) for r in export_quality_report(rows).collect()}
    assert got == {1: (3, 2, 1, 1, 3, True), 2: (1, 1, 0, 0, 0, False), 3: (1, 1, 0, 0, 0, True),
                   4: (1, 1, 0, 0, 0, False)}


def test_hub_reference_check(spark):
    store = spark.createDataFrame([(1, 10), (1, 10), (1, 11), (2, 20), (3, 30), (3, 31)],
                                  "hub_id long, waypoint_id long")
    hubs = spark.createDataFrame([(2, False), (3, True), (4, True)], "hub_id long, is_deleted boolean")
    got = sorted(tuple(r) for r in hub_reference_check(store, hubs).collect())
    assert got == [(1, "missing", 3, 2), (3, "deleted", 2, 2)]


def test_orphan_side_records(spark):
    store = spark.createDataFrame([(100, "A"), (101, "B")], "waypoint_id long, tracking_id string")
    reviews = spark.createDataFrame([(1, 100), (2, 999), (3, None)], "review_id long, waypoint_id long")
    disputes = spark.createDataFrame([(1, 101), (2, 555)], "dispute_id long, waypoint_id long")
    v1 = spark.createDataFrame([(1, "A"), (2, "A "), (3, None)], "response_id long, tracking_id string")
    v2 = spark.createDataFrame([(1, "Z", "Single report"), (2, "Z", "Route report"), (3, "B", "Single report")],
                               "response_id long, tracking_id string, scope string")
    got = sorted(tuple(r) for r in orphan_side_records(store, reviews, disputes, v1, v2).collect())
    assert got == [("disputes", 2, "unknown key"), ("incident_form_v1", 2, "unknown key"),
                   ("incident_form_v1", 3, "null key"), ("incident_form_v2", 1, "unknown key"),
                   ("pod_reviews", 2, "unknown key"), ("pod_reviews", 3, "null key")]
