"""The audit straight from folders of delimited files: daily exports, and the sheets that the manifest lists."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.cleaning import clean_attempts
from ..operators.exemptions import DISPUTE_SHEET, REVIEW_SHEET, SideTables, adjudicate
from ..session import materialize
from ..sources.delimited import SIDE_TYPES, typed_lines
from ..sources.export_folders import exports_in, files_in, land_export_files, read_file_lines
from ..sources.store import read_store


def read_sheets(spark: SparkSession, folder: str, header_map: DataFrame, manifest: DataFrame, quarantine_path: str) -> tuple[DataFrame, DataFrame]:
    """Photo reviews and disputes from the sheets that the manifest lists, with the place of each sheet in the list.

    Sheets lie in ``kind=<kind>/url=<url>/file_id=<id>``. Others aren't opened. A waypoint
    keeps the dispute of the sheet listed first, then of the lowest file and line.
    """
    listed = manifest.where("url is not null").groupBy("kind", "url").agg(F.min("entry_id").alias("entry_id"))
    sheets = materialize(files_in(spark, folder).join(listed, ["kind", "url"]), "listed-sheets")
    read = {}
    for kind in (REVIEW_SHEET, DISPUTE_SHEET):
        files = sheets.where(F.col("kind") == kind)
        lines = materialize(read_file_lines(files, header_map).where("too_long or size(cells) > 0"), f"{kind}-lines")
        good, quarantine = typed_lines(lines, SIDE_TYPES[kind])
        quarantine.write.mode("overwrite").parquet(f"{quarantine_path}/{kind}")
        read[kind] = good.join(files.select(F.col("file_id").cast("long").alias("file_id"), "entry_id", F.col("url").alias("sheet_url")), "file_id")
    first = F.struct("entry_id", "file_id", "row_no")
    disputes = (read[DISPUTE_SHEET].where("waypoint_id is not null").groupBy("waypoint_id")
                .agg(F.min_by(F.struct("sheet_url", "status"), first).alias("first")).select("waypoint_id", "first.*", F.lit(1).cast("long").alias("dispute_id")))
    return read[REVIEW_SHEET], disputes


def audit_folders(spark: SparkSession, exports_dir: str, sheets_dir: str, header_map: DataFrame, side: SideTables, out: str, from_date, to_date) -> DataFrame:
    """Adjudicated rows of the exports whose names give a day in the range, attempted in it too.

    The store and the unreadable lines with their file and line are kept below ``out``.
    ``side`` gives the manifest, incident forms and outages; reviews and disputes come from
    the sheets. An empty range gives no rows.
    """
    land_export_files(exports_in(files_in(spark, exports_dir), from_date, to_date), header_map, f"{out}/store", f"{out}/quarantine/attempts")
    reviews, disputes = read_sheets(spark, sheets_dir, header_map, side.sheet_manifest, f"{out}/quarantine")
    cleaned = materialize(clean_attempts(read_store(spark, f"{out}/store"), from_date, to_date)[0], "cleaned-files")
    return adjudicate(cleaned, replace(side, pod_reviews=reviews, disputes=disputes))
