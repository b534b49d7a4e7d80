"""Delimited exports and sheets as files in a folder, landed at once or as they arrive.

Files are read by the line and split where Spark splits them, so one file may be
larger than a task. Quoted fields can hold line breaks: a line starts a record if the
quotes before it in its file are even. Each split counts its quotes and the lines that
start a record in either case; added up over the splits before it, they give
every record its number in the file. Line ends are LF or CRLF.

An export's name says what it is: ``<file id>_<feed>_<day>_<received, as 20221113T080000>``, in
the name of the file or of the folder that holds it.
"""

from __future__ import annotations

import csv
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.literals import date_lit
from ..session import broadcast_if_small, materialize
from .delimited import ATTEMPT_TYPES, LEGACY_UNTIL, LINES, REQUIRED, as_attempt_rows, header_names, line_cells, typed_lines
from .store import land_into_store

EXPORT_NAME = r"(\d+)_([^/]*)_(\d{4}-\d{2}-\d{2})_(\d{8}T\d{6})(?:\.csv|/[^/]*)?$"

PLACE = "_metadata.file_path AS place"


def files_in(spark: SparkSession, folder: str) -> DataFrame:
    """Every file below ``folder`` by ``path``, by ``place`` (the same, encoded) and by what its folders name; no file is opened."""
    return spark.read.format("binaryFile").load(folder).selectExpr("*", PLACE).drop("modificationTime", "length", "content")


def exports_in(files: DataFrame, from_date=None, to_date=None) -> DataFrame:
    """Exports among the files, by the day in their names: ``path``, ``place``, ``kind``, ``file_id``, ``source``, ``covers_date`` and ``received_at``."""
    part = [F.regexp_extract("path", EXPORT_NAME, i) for i in range(1, 5)]
    found = files.where(part[0] != "").select("path", "place", F.lit("attempts").alias("kind"), part[0].cast("long").alias("file_id"), part[1].alias("source"),
                                              part[2].cast("date").alias("covers_date"), F.to_timestamp_ntz(part[3], F.lit("yyyyMMdd'T'HHmmss")).alias("received_at"))
    if from_date is not None:
        found = found.where(F.col("covers_date") >= date_lit(from_date))
    return found if to_date is None else found.where(F.col("covers_date") <= date_lit(to_date))


def _count_quotes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the lines of each split, with the quotes before them, and how many lines up to them start after an even and an odd number."""
    at, line, quotes, starts = None, 0, 0, [0, 0]
    for batch in batches:
        rows = []
        for place, split, text in zip(*(column.to_pylist() for column in batch.columns)):
            if (place, split) != at:
                at, line, quotes, starts = (place, split), 0, 0, [0, 0]
            starts[quotes % 2] += 1
            rows.append((line, quotes, *starts))
            line, quotes = line + 1, quotes + text.count('"')
        yield pa.record_batch({"place": batch.column(0), "split": batch.column(1), "value": batch.column(2),
                               **{name: pa.array([row[i] for row in rows], pa.int64()) for i, name in enumerate(("line", "quotes", "even", "odd"))}})


def read_records(spark: SparkSession, paths: list[str]) -> DataFrame:
    """The records of the files: ``place``, ``record`` from 0 for the header, and ``text``."""
    lines = spark.read.option("lineSep", "\n").text(paths).selectExpr(PLACE, "_metadata.file_block_start AS split", "value")
    lines = lines.mapInArrow(_count_quotes, "place string, split long, value string, line long, quotes long, even long, odd long")
    own = F.length(F.regexp_replace("value", '[^"]+', ""))
    # One row for each split.
    last = lines.groupBy("place", "split").agg(F.max(F.struct("line", (F.col("quotes") + own).alias("quotes"), "even", "odd")).alias("last")).select("place", "split", "last.*")
    before = Window.partitionBy("place").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    last = last.withColumn("inside", F.coalesce(F.sum("quotes").over(before) % 2, F.lit(0)))
    last = last.withColumn("records", F.coalesce(F.sum(F.when(F.col("inside") == 0, F.col("even")).otherwise(F.col("odd"))).over(before), F.lit(0)))
    splits = materialize(last.select("place", "split", "inside", "records"), "file-splits")

    starts = F.col("records") + F.when(F.col("inside") == 0, F.col("even")).otherwise(F.col("odd"))
    known = lines.join(broadcast_if_small(splits), ["place", "split"]).select(
        "place", "split", "line", "value", (starts - 1).alias("record"), (((F.col("quotes") + F.col("inside")) % 2 == 0) & (own % 2 == 0)).alias("whole"))
    broken = known.where(~F.col("whole")).groupBy("place", "record").agg(F.array_sort(F.collect_list(F.struct("split", "line", "value"))).alias("lines"))
    return (known.where("whole").select("place", "record", F.col("value").alias("text"))
            .unionByName(broken.select("place", "record", F.array_join("lines.value", "\n").alias("text"))))


def _read_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    csv.field_size_limit(2**31 - 1)

    def fields(text: str) -> list[str]:
        return next(csv.reader(text.splitlines(keepends=True)), [])

    @lru_cache(1000)
    def columns_of(header: str, names: tuple) -> list[str | None]:
        known = dict(names)
        return [known.get(x) for x in fields(header.removeprefix("﻿"))]

    for batch in batches:
        ids, numbers, *rest = batch.columns
        rows = [line_cells(columns_of(header or "", tuple(names or ())), fields(text)) for text, header, names in zip(*(x.to_pylist() for x in rest))]
        yield pa.record_batch({"file_id": ids, "row_no": numbers, "too_long": pa.array([x[0] for x in rows], pa.bool_()),
                               "cells": pa.array([x[1] for x in rows], pa.map_(pa.string(), pa.string()))})


def read_file_lines(files: DataFrame, header_map: DataFrame) -> DataFrame:
    """Data lines of ``files`` (``path``, ``place``, ``kind``, ``file_id``): ``file_id``, ``row_no`` from 1, ``too_long``, and the non-empty ``cells`` by column."""
    spark = files.sparkSession
    paths = [r["path"] for r in files.select("path").distinct().collect()]
    if not paths:
        return spark.createDataFrame([], LINES)
    records = read_records(spark, paths)
    headers = records.where("record = 0").select("place", F.col("text").alias("header"))
    about = files.join(headers, "place", "left").join(header_names(header_map), "kind", "left").select("place", "file_id", "header", "names")
    return (records.where("record > 0").join(broadcast_if_small(about, size_source=files), "place")
            .select(F.col("file_id").cast("long").alias("file_id"), F.col("record").alias("row_no"), "text", "header", "names").mapInArrow(_read_cells, LINES))


def land_export_files(exports: DataFrame, header_map: DataFrame, store_path: str, quarantine_path: str, batch_name: str | None = None, legacy_until: str = LEGACY_UNTIL) -> list[tuple]:
    """Land exports listed by ``exports_in`` into the store; unreadable lines go below ``quarantine_path``, in a folder for each landing.

    Returns (export_date, feed, export_id) of every feed-day replaced.
    """
    spark = exports.sparkSession
    lines = materialize(read_file_lines(exports, header_map), "export-lines")
    good, quarantine = typed_lines(lines, ATTEMPT_TYPES, REQUIRED)
    quarantine.write.mode("append").parquet(quarantine_path)
    files = exports.select(F.col("file_id").alias("export_id"), F.col("source").alias("feed"), F.col("covers_date").alias("export_date"), F.col("received_at").alias("exported_at"))
    return land_into_store(spark, as_attempt_rows(good, files, legacy_until), store_path, batch_name, files)


def start_export_files(spark: SparkSession, folder: str, header_map: DataFrame, store_path: str, quarantine_path: str, checkpoint_dir: str,
                       available_now: bool = True, max_files_per_trigger: int = 64) -> StreamingQuery:
    """Land delimited exports as they arrive in ``folder``; the columns of each file follow its own header."""
    def land(batch: DataFrame, batch_id: int) -> None:
        land_export_files(exports_in(batch), header_map, store_path, f"{quarantine_path}/batch={batch_id}", f"{checkpoint_dir} {batch_id}")

    arriving = spark.readStream.format("binaryFile").schema("path string, modificationTime timestamp, length long, content binary").option("maxFilesPerTrigger", max_files_per_trigger)
    writer = arriving.load(folder).selectExpr("path", PLACE).writeStream.foreachBatch(land).option("checkpointLocation", checkpoint_dir)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()
