"""Delimited exports in folders: split files, name ranges and arrival one by one (all values are made up for the tests)."""

from __future__ import annotations

import csv
import io
import random

import pytest
from pyspark.sql import functions as F
from deliveryaudit.sources.delimited import land_delimited_exports
from deliveryaudit.sources.export_folders import  read_records

HEADERS = "kind string, header string, column_name string"
COLUMNS = ["order_id", "waypoint_id", "hub_id", "reason"]


def _headers(spark):
    return spark.createDataFrame([("attempts", c, c) for c in COLUMNS] + [("attempts", "Hub", "hub_id"), ("attempts", "why", "reason"), ("attempts", "old", None)], HEADERS)


def _content(draw, n):
    out = io.StringIO(newline="")
    rows = csv.writer(out, lineterminator=draw.choice(["\n", "\r\n"]))
    rows.writerow(draw.choice([COLUMNS, ["why", "Hub", "old", "waypoint_id", "order_id"]]))
    for i in range(n):
        text = draw.choice(["plain", "", 'said "no"', "two\nlines", "a, b", 'end"\r\n"x', "é;\\", "\n\n"])
        rows.writerow([i, draw.choice([i, "12.0", "#REF!"]), 7, text] if "order_id" == out.getvalue()[:8] else [text, 7, 0, i, i, *(["more"] if i % 9 == 8 else [])])
    return draw.choice(["", "﻿"]) + out.getvalue()


def _files(seed):
    draw = random.Random(seed)
    stamp = [("feed-a", "2022-11-10", "20221110T200000"), ("feed-a", "2022-11-10", "20221112T080000"), ("feed b", "2022-11-12", "20221112T200000"), ("feed-a", "2022-11-13", "20221113T200000")]
    return [(i, *x, _content(draw, 40)) for i, x in enumerate(stamp, 1)]


def _write(folder, files):
    for file_id, source, day, received, content in files:
        (folder / f"{file_id}_{source}_{day}_{received}.csv").write_bytes(content.encode())


def _bag(df):
    return sorted(map(tuple, df.collect()), key=repr)


def _expected(spark, files):
    table = spark.createDataFrame([(i, "attempts", s, d, r, None, c) for i, s, d, r, c in files], "file_id long, kind string, source string, day string, received string, url string, content string")
    table = table.withColumns({"covers_date": F.col("day").cast("date"), "received_at": F.to_timestamp_ntz("received", F.lit("yyyyMMdd'T'HHmmss"))})
    rows, quarantine = land_delimited_exports(table, _headers(spark))
    return _bag(rows), _bag(quarantine)


@pytest.mark.parametrize("split", ["64", "1000", "10000000"])
def test_records_do_not_depend_on_where_files_are_split(spark, tmp_path, split):
    files = _files(int(split))
    _write(tmp_path, files)
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", split)
        spark.conf.set("spark.sql.files.openCostInBytes", "1")
        got = {(int(r["place"].rsplit("/")[-1].split("_")[0]), r["record"]): r["text"].removesuffix("\r").removeprefix("﻿")
               for r in read_records(spark, [str(tmp_path)]).collect()}
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    whole = {}
    for file_id, *_, content in files:
        rows = csv.reader(io.StringIO(content.removeprefix("﻿"), newline=""))
        whole |= {(file_id, i): row for i, row in enumerate(rows)}
    assert {k: next(csv.reader(v.splitlines(keepends=True)), []) for k, v in got.items()} == whole
