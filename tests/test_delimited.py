"""Delimited exports and side files on hand-built content (all values are made up for the tests)."""

from __future__ import annotations

import datetime as dt

from deliveryaudit.sources.delimited import land_delimited_exports, read_side_files

FILES = "file_id long, kind string, source string, covers_date date, received_at timestamp_ntz, url string, content string"
HEADERS = "kind string, header string, column_name string"
DAY, EARLY, LATE = dt.date(2022, 11, 12), dt.datetime(2022, 11, 12, 20), dt.datetime(2022, 11, 13, 8)


def _headers(spark):
    attempts = ["order_id", "waypoint_id", "hub_id", "reason", "count_call_log", "pod_photo", "attempt_datetime"]
    rows = [("attempts", c, c) for c in attempts] + [("attempts", "Hub", "hub_id"), ("attempts", "old index", None)]
    rows += [("pod_review", "Waypoint ID", "waypoint_id"), ("pod_review", "Verdict", "verdict"), ("hubs", "ID", "hub_id"), ("hubs", "Deleted", "is_deleted")]
    return spark.createDataFrame(rows, HEADERS)


def test_exports_with_old_headers_quotes_and_bad_lines(spark):
    content = ('\ufeffHub,old index,order_id,waypoint_id,reason,attempt_datetime\r\n'
               '7.0,0,1,10,"said ""no"",\nthen left \\",2022-11-12 09:30:00\r\n'
               '7,1,2\r\n'                      # short: no waypoint
               '7,2,3,30,r,2022-11-12 10:00:00,extra\r\n'
               '7,3,4,forty,r,\r\n'
               '7,4,5,50,,\r\n')
    older = "order_id,waypoint_id,hub_id\n9,90,7\n"
    legacy = "order_id,waypoint_id,hub_id,count_call_log,pod_photo\n8,80,7,0,no photo\n"
    files = spark.createDataFrame([
        (1, "attempts", "f", DAY, EARLY, None, older), (2, "attempts", "f", DAY, LATE, None, content),
        (3, "attempts", "g", dt.date(2022, 11, 11), EARLY, None, legacy), (4, "attempts", "h", DAY, EARLY, None, older), (5, "attempts", "h", DAY, LATE, None, None)], FILES)
    rows, quarantine = land_delimited_exports(files, _headers(spark))
    got = sorted((r["export_id"], r["row_no"], r["order_id"], r["waypoint_id"], r["hub_id"], r["reason"], r["f_no_photo"]) for r in rows.collect())
    assert got == [(2, 1, 1, 10, 7, 'said "no",\nthen left \\', None), (2, 5, 5, 50, 7, None, None), (3, 1, 8, 80, 7, None, "1")]
    bad = {tuple(r) for r in quarantine.collect()}
    assert bad == {(2, 2, "waypoint_id", None), (2, 3, None, None), (2, 4, "waypoint_id", "forty")}


def test_side_files_follow_the_manifest(spark):
    sheet = "Waypoint ID,Verdict,note\n10.0, Unqualified ,x\n,,only a note\n11,\n"
    files = spark.createDataFrame([
        (1, "pod_review", "s", DAY, EARLY, "u1", sheet), (2, "pod_review", "s", DAY, EARLY, "u2", sheet),
        (3, "hubs", "h", DAY, EARLY, None, "ID,Deleted\n7,TRUE\n8,maybe\n")], FILES)
    manifest = spark.createDataFrame([("pod_review", "u1"), ("pod_review", "u1"), ("dispute", "u2")], "kind string, url string")
    read = read_side_files(files, _headers(spark), manifest)
    assert sorted(tuple(r) for r in read["pod_review"][0].collect()) == [(1, 1, 10, " Unqualified "), (1, 3, 11, None)]
    assert [(r["hub_id"], r["is_deleted"]) for r in read["hubs"][0].collect()] == [(7, True)]
    assert [tuple(r) for r in read["hubs"][1].collect()] == [(3, 2, "is_deleted", "maybe")]
