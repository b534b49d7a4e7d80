"""Exemption flags and verdicts on hand-built rows (ids, parcels and numbers are made up)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from deliveryaudit.operators.exemptions import SideTables, apply_exemptions, explode_routes, final_verdict

ROWS = ("export_id long, order_id long, waypoint_id long, waypoint_photo_id long, tracking_id string, "
        "route_id long, attempt_datetime timestamp_ntz, callee string, driver_contact string, "
        "fully_driver_result string")
T = dt.datetime


def side(spark, reviews=(), disputes=(), v1=(), v2=(), outages=(), manifest=None):
    manifest = manifest if manifest is not None else [(1, "pod_review", "rv"), (2, "dispute", "dp"),
                                                      (3, "dispute", None)]
    return SideTables(
        spark.createDataFrame(list(reviews), "review_id long, sheet_url string, waypoint_id long, verdict string, "
                                             "reviewed_at timestamp_ntz"),
        spark.createDataFrame(list(disputes), "dispute_id long, sheet_url string, waypoint_id long, status string, "
                                              "note string, submitted_at timestamp_ntz"),
        spark.createDataFrame(list(v1), "response_id long, submitted_at timestamp_ntz, tracking_id string, "
                                        "decision string"),
        spark.createDataFrame(list(v2), "response_id long, submitted_at timestamp_ntz, tracking_id string, "
                                        "decision string, scope string, route_ids string"),
        spark.createDataFrame(manifest, "entry_id long, kind string, url string"),
        spark.createDataFrame(list(outages), "outage_id long, start_ts timestamp_ntz, end_ts timestamp_ntz, "
                                             "prefixes array<string>"),
    )


def rows(spark, data):
    return spark.createDataFrame(data, ROWS)


def flags(df, key="waypoint_id"):
    return {r[key]: r for r in df.collect()}


def test_reviews_any_unqualified_and_listed_sheets_only(spark):
    r = rows(spark, [(1, 10, 100, None, "P1", 5, T(2022, 11, 1, 9), "0901", "8490", "fake_fail"),
                     (1, 11, 101, None, "P2", 5, T(2022, 11, 1, 9), "0901", "8490", "fake_fail"),
                     (1, 12, 102, None, "P3", 5, T(2022, 11, 1, 9), "0901", "8490", "fake_fail")])
    s = side(spark, reviews=[(1, "rv", 100, "Qualified", None), (2, "rv", 100, "Unqualified", None),
                             (3, "rv", 101, "unqualified", None), (4, "other", 102, "Unqualified", None),
                             (5, "rv", None, "Unqualified", None)])
    got = flags(final_verdict(apply_exemptions(r, s)))
    assert (got[100]["POD_sample_flag"], got[100]["Final_Unqualified_POD_sample"]) == (1, 1)
    assert (got[101]["POD_sample_flag"], got[101]["Final_Unqualified_POD_sample"]) == (1, 0)
    assert (got[102]["POD_sample_flag"], got[102]["Final_Unqualified_POD_sample"]) == (0, 0)
    assert got[100]["final_POD_result"] == 1


def test_first_dispute_decides_correction(spark):
    r = rows(spark, [(1, 10, 100, None, "P1", 5, T(2022, 11, 1, 9), None, None, "fake_fail"),
                     (1, 11, 101, None, "P2", 5, T(2022, 11, 1, 9), None, None, "fake_fail"),
                     (1, 12, 102, None, "P3", 5, T(2022, 11, 1, 9), None, None, "fake_fail")])
    s = side(spark, disputes=[(1, "dp", 100, "Rejected", None, T(2022, 11, 2)),
                              (2, "dp", 100, "Corrected", None, T(2022, 11, 1)),
                              (3, "dp", 101, "no", None, T(2022, 11, 2)),
                              (4, "dp", 102, " Corrected", None, T(2022, 11, 2))])
    got = flags(final_verdict(apply_exemptions(r, s)))
    assert (got[100]["disputing"], got[100]["corrected_dispute"], got[100]["final_result"]) == (1, 0, 1)
    assert (got[101]["disputing"], got[101]["corrected_dispute"], got[101]["final_result"]) == (1, 1, 0)
    assert (got[102]["disputing"], got[102]["corrected_dispute"]) == (1, 0)


def test_outage_bounds_are_inclusive_to_the_second(spark):
    r = rows(spark, [(1, 10, 100, None, "P1", 5, T(2022, 10, 5, 23, 59, 0), None, None, "fake_fail"),
                     (1, 11, 101, None, "P2", 5, T(2022, 10, 5, 23, 59, 1), None, None, "fake_fail"),
                     (1, 12, 102, None, "P3", 5, T(2022, 10, 24, 7), "9001", "8412", "fake_fail"),
                     (1, 13, 103, None, "P4", 5, T(2022, 10, 24, 7), "0101", "8490", "fake_fail"),
                     (1, 14, 104, None, "P5", 5, T(2022, 10, 24, 7), None, None, "fake_fail")])
    s = side(spark, outages=[(1, T(2022, 10, 5, 16, 30), T(2022, 10, 5, 23, 59), None),
                             (2, T(2022, 10, 24, 6), T(2022, 10, 24, 23, 59), ["90", "93"])])
    got = flags(final_verdict(apply_exemptions(r, s)))
    assert [got[w]["affected_by_mass_bug"] for w in (100, 101, 102, 103, 104)] == [1, 0, 1, 1, 0]
    assert got[100]["final_result"] == 0 and got[101]["final_result"] == 1


def test_incident_forms_and_outage_guard(spark):
    inside, outside = T(2022, 9, 28, 13), T(2022, 9, 30, 9)
    r = rows(spark, [
        (1, 10, 100, None, "A", 7, outside, None, None, "fake_fail"),
        (1, 11, 101, None, "B", 7, outside, None, None, "fake_fail"),
        (1, 12, 102, None, "C", 7, inside, None, None, "fake_fail"),    # wholly inside an outage
        (1, 13, 103, None, "D", 7, inside, None, None, "fake_fail"),    # partly inside ...
        (1, 13, 104, None, "D", 7, outside, None, None, "fake_fail"),   # ... so both rows excused
        (1, 14, 105, None, "E", 12, outside, None, None, "fake_fail"),
        (1, 15, 106, None, "F", 13, outside, None, None, "fake_fail"),
        (1, 16, 107, None, "G", None, outside, None, None, "fake_fail")])
    s = side(spark,
             v1=[(1, None, "A", "reject"), (2, None, "A", "accept"), (3, None, "B", "accept"),
                 (4, None, "C", "accept"), (5, None, "D ", "accept")],
             v2=[(1, None, "D", "accept", "Single report", None), (2, None, "G", "reject", "Single report", None),
                 (3, None, "G", "accept", "Single report", None),
                 (4, None, None, "accept", "Route report", "12; 13 ;n/a;;x1"),
                 (5, None, None, "accept", "route report", "7")],
             outages=[(1, T(2022, 9, 28, 12), T(2022, 9, 29, 23, 59), None)])
    got = flags(final_verdict(apply_exemptions(r, s)))
    inc = {w: got[w]["affected_by_discreting_bug"] for w in got}
    assert inc == {100: 0, 101: 1, 102: 0, 103: 1, 104: 1, 105: 1, 106: 1, 107: 1}
    assert got[103]["affected_by_mass_bug"] == 1 and got[103]["final_result"] == 0


def test_route_list_parsing(spark):
    s = side(spark, v2=[(1, None, None, "accept", "Route report", " 12; 13 ;n/a;;12"),
                        (2, None, None, "Accept", "Route report", "99"),
                        (3, None, None, "accept", "Route report", None),
                        (4, None, None, "accept", "Route report", "-4; 5x")])
    assert sorted(r[0] for r in explode_routes(s.incident_form_v2).collect()) == [-4, 12, 13]


def test_final_verdict_laws(spark, sf001):
    from deliveryaudit.catalog.common import adjudicated_rows, tables_of

    adj = final_verdict(adjudicated_rows(tables_of(spark, sf001)))
    ff = F.col("fully_driver_result") == "fake_fail"
    assert adj.where((F.col("final_result") == 1) & ~F.coalesce(ff, F.lit(False))).count() == 0
    assert adj.where((F.col("exempt") == 1) & ((F.col("final_result") == 1)
                                               | (F.col("final_POD_result") == 1))).count() == 0


def test_many_outage_windows_use_the_day_join_with_same_flags(spark, monkeypatch):
    from deliveryaudit.operators import exemptions

    data = []
    for i, minute in enumerate(range(0, 24 * 60, 37)):
        ts = T(2022, 10, 24) + dt.timedelta(minutes=minute)
        data.append((1, i, 100 + i, None, f"P{i}", 5, ts, "9001" if i % 2 else "0101", "8412", "fake_fail"))
    data.append((1, 999, 999, None, "PX", 5, None, None, None, "fake_fail"))
    r = rows(spark, data)
    outages = [(1, T(2022, 10, 23, 22), T(2022, 10, 24, 3), None),
               (2, T(2022, 10, 24, 6), T(2022, 10, 24, 23, 59), ["90", "93"]),
               (3, T(2022, 10, 24, 12), T(2022, 10, 24, 12, 30), [])]
    s = side(spark, outages=outages)
    cols = ["waypoint_id", "_system_outage", "_carrier_outage", "affected_by_mass_bug"]
    literal = sorted(tuple(x) for x in exemptions.with_outage_flags(r, s.outage_windows).select(*cols).collect())
    monkeypatch.setattr(exemptions, "MAX_LITERAL_WINDOWS", 0)
    joined = sorted(tuple(x) for x in exemptions.with_outage_flags(r, s.outage_windows).select(*cols).collect())
    assert joined == literal
    assert any(x[1] for x in literal) and any(x[2] for x in literal)
