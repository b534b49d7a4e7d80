"""Reading exports and side files that arrive as comma-delimited text.

Each input row holds one file: ``file_id``, ``kind`` and its ``content`` with a header
line. A header map (``kind``, ``header``, ``column_name``) names the column of every header,
old spellings included. Quoted fields may hold commas, doubled quotes and line
breaks. Lines longer than the header and lines with a value that can't be read go to
a quarantine of ``file_id``, ``row_no``, ``column`` and ``value``; ``column`` is null for a
line that is too long.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.literals import date_lit
from ..operators.cleaning import dedup_keep_last, drop_obsolete_columns, latest_exports, migrate_legacy_schema
from ..operators.exemptions import DISPUTE_SHEET, REVIEW_SHEET
from ..schema import STORE_COLUMNS
from ..session import broadcast_if_small, materialize
from .store import STORE_SCHEMA

# Columns of the export file itself; all other store columns come from its lines.
FILE_COLUMNS = ("export_id", "feed", "export_date", "exported_at", "row_no", "schema_version")
ATTEMPT_TYPES = {f.name: f.dataType.simpleString() for f in STORE_SCHEMA if f.name not in FILE_COLUMNS}
REQUIRED = ("order_id", "waypoint_id", "hub_id")
# Last day of exports in the legacy layout.
LEGACY_UNTIL = "2022-11-11"

SIDE_TYPES = {
    REVIEW_SHEET: {"waypoint_id": "bigint", "verdict": "string"},
    DISPUTE_SHEET: {"waypoint_id": "bigint", "status": "string"},
    "hub_volume": {"dest_hub_date": "date", "dest_hub_id": "bigint", "dest_hub_name": "string", "volume_of_ontime_kpi": "bigint"},
    "route_stats": {"route_id": "bigint", "route_date": "date", "driver_id": "bigint", "driver_name": "string",
                    "fail_waypoints_on_route": "bigint", "success_waypoints_on_route": "bigint"},
    "hubs": {"hub_id": "bigint", "name": "string", "is_deleted": "boolean", "province_code": "string", "region": "string"},
}

LINES = "file_id long, row_no long, too_long boolean, cells map<string,string>"
LINES_AT_ONCE = 10_000


def line_cells(columns: list[str | None], fields: list[str]) -> tuple[bool, list[tuple[str, str]]]:
    """Whether a line is longer than the header, and its non-empty cells by column."""
    cells: dict[str, str] = {}
    for column, field in zip(columns, fields):
        if column and field:
            cells.setdefault(column, field)
    return len(fields) > max(1, len(columns)), list(cells.items())


def _read_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    csv.field_size_limit(2**31 - 1)
    for batch in batches:
        for file_id, content, names in zip(*(batch.column(i) for i in range(3))):
            names = dict(names.as_py() or [])
            lines = csv.reader(io.StringIO((content.as_py() or "").removeprefix("\ufeff"), newline=""))
            columns = [names.get(header) for header in next(lines, [])]
            held: list[tuple[int, bool, list]] = []

            def packed() -> pa.RecordBatch:
                return pa.record_batch({
                    "file_id": pa.array([file_id.as_py()] * len(held), pa.int64()), "row_no": pa.array([x[0] for x in held], pa.int64()),
                    "too_long": pa.array([x[1] for x in held], pa.bool_()), "cells": pa.array([x[2] for x in held], pa.map_(pa.string(), pa.string()))})

            for row_no, fields in enumerate(lines, 1):
                held.append((row_no, *line_cells(columns, fields)))
                if len(held) == LINES_AT_ONCE:
                    yield packed()
                    held = []
            if held:
                yield packed()


def header_names(header_map: DataFrame) -> DataFrame:
    """For each ``kind`` of file, the column of every header as a map ``names``."""
    names = (header_map.where("header is not null and column_name is not null").dropDuplicates(["kind", "header"])
             .groupBy("kind").agg(F.map_from_entries(F.collect_list(F.struct("header", "column_name"))).alias("names")))
    return broadcast_if_small(names, size_source=header_map)


def read_lines(files: DataFrame, header_map: DataFrame) -> DataFrame:
    """Data lines of the files: ``file_id``, ``row_no`` from 1, ``too_long``, and the non-empty ``cells`` by column."""
    return (files.join(header_names(header_map), "kind", "left")
            .select("file_id", "content", "names").mapInArrow(_read_lines, LINES))


def _typed(text: Column, kind: str) -> Column:
    """The value of a cell, or null if it can't be read."""
    if kind == "string":
        return text
    bare = F.btrim(text)
    if kind in ("bigint", "int"):
        return F.when(bare.rlike(r"^[+-]?[0-9]+(\.0*)?$"), F.regexp_replace(bare, r"\.0*$", "").try_cast(kind))
    if kind == "boolean":
        return F.when(F.lower(bare) == "true", True).when(F.lower(bare) == "false", False)
    return F.when(bare.rlike(r"^\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}(:\d{2}(\.\d+)?)?)?$"), bare.try_cast(kind))


def typed_lines(lines: DataFrame, types: dict[str, str], required: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """Lines with one typed column for each of ``types``, and the quarantine of those that can't be read."""
    def bad(name: str) -> Column:
        missing = F.lit(name in required) & F.col(name).isNull()
        unread = F.col(f"cells.{name}").isNotNull() & F.col(name).isNull()
        return F.when(missing | unread, F.struct(F.lit(name).alias("column"), F.col(f"cells.{name}").alias("value")))

    too_long = F.when(F.col("too_long"), F.struct(F.lit(None).cast("string").alias("column"), F.lit(None).cast("string").alias("value")))
    read = lines.withColumns({name: _typed(F.col(f"cells.{name}"), kind) for name, kind in types.items()})
    checked = [name for name, kind in types.items() if kind != "string" or name in required]
    marked = read.withColumn("bad", F.array_compact(F.array(too_long, *(bad(name) for name in checked))))
    good = marked.where(F.size("bad") == 0).drop("bad", "too_long", "cells")
    quarantine = marked.where(F.size("bad") > 0).select("file_id", "row_no", F.explode("bad").alias("b")).select("file_id", "row_no", "b.column", "b.value")
    return good, quarantine


def as_attempt_rows(lines: DataFrame, exports: DataFrame, legacy_until: str = LEGACY_UNTIL) -> DataFrame:
    """Typed lines with the columns of the export they came in; ``exports`` has one row for each file."""
    version = F.when(F.col("export_date") <= date_lit(legacy_until), 1).otherwise(2)
    return lines.withColumnRenamed("file_id", "export_id").join(broadcast_if_small(exports), "export_id").withColumn("schema_version", version)


def land_delimited_exports(files: DataFrame, header_map: DataFrame, legacy_until: str = LEGACY_UNTIL) -> tuple[DataFrame, DataFrame]:
    """Attempt store rows of delimited daily exports, and their quarantine.

    ``files`` has ``file_id``, ``kind``, ``source`` (the feed), ``covers_date``, ``received_at`` and
    ``content``. Only the newest file of a feed-day is read, and it replaces older
    ones even if none of its lines can be used.
    """
    exports = files.select(F.col("file_id").alias("export_id"), F.col("source").alias("feed"),
                           F.col("covers_date").alias("export_date"), F.col("received_at").alias("exported_at"))
    newest = latest_exports(exports)
    chosen = files.join(broadcast_if_small(newest.select(F.col("export_id").alias("file_id"))), "file_id", "left_semi")
    # Parsed once for the rows and the quarantine.
    good, quarantine = typed_lines(materialize(read_lines(chosen, header_map), "export-lines"), ATTEMPT_TYPES, REQUIRED)
    rows = as_attempt_rows(good, newest, legacy_until)
    return drop_obsolete_columns(migrate_legacy_schema(dedup_keep_last(rows))).select(*STORE_COLUMNS), quarantine


def read_side_files(files: DataFrame, header_map: DataFrame, manifest: DataFrame) -> dict[str, tuple[DataFrame, DataFrame]]:
    """For each kind of side file, its typed lines and their quarantine.

    Review and dispute sheets are read only if the manifest lists their url with the
    same kind. Lines without any value are left out.
    """
    listed = manifest.select("kind", "url").where("url is not null").distinct()
    sheets = F.col("kind").isin(REVIEW_SHEET, DISPUTE_SHEET)
    wanted = files.where(~sheets).unionByName(files.where(sheets).join(listed, ["kind", "url"], "left_semi").select(*files.columns))
    out = {}
    for kind, types in SIDE_TYPES.items():
        lines = materialize(read_lines(wanted.where(F.col("kind") == kind), header_map), f"{kind}-lines")
        out[kind] = typed_lines(lines.where(F.col("too_long") | (F.size("cells") > 0)), types)
    return out
