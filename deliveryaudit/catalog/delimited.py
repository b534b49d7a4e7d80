"""Landing of exports and side files that arrive as delimited text."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schema import STORE_COLUMNS
from ..session import work_dir
from ..sources.delimited import SIDE_TYPES, land_delimited_exports, read_side_files
from ..sources.tables import AuditTables


def ingest_delimited_exports(spark, tables_dir, out_dir: str | None = None) -> DataFrame:
    """Land delimited daily exports: ``store`` by export day and ``quarantine`` below ``out_dir``."""
    t = AuditTables(spark, tables_dir)
    out = out_dir or work_dir(spark, "delimited-exports")
    rows, quarantine = land_delimited_exports(t.text_files.where(F.col("kind") == "attempts"), t.header_map)
    rows.hint("rebalance", "export_date").write.mode("overwrite").partitionBy("export_date").parquet(f"{out}/store")
    quarantine.write.mode("overwrite").parquet(f"{out}/quarantine")
    return spark.read.schema(rows.schema).parquet(f"{out}/store").select(*STORE_COLUMNS)


def ingest_side_files(spark, tables_dir, out_dir: str | None = None) -> DataFrame:
    """Land delimited side files: a typed table for each kind and its quarantine below ``out_dir``; returns all lines."""
    t = AuditTables(spark, tables_dir)
    out = out_dir or work_dir(spark, "side-files")
    landed = []
    for kind, (rows, quarantine) in read_side_files(t.text_files, t.header_map, t.sheet_manifest).items():
        rows.write.mode("overwrite").parquet(f"{out}/{kind}")
        quarantine.write.mode("overwrite").parquet(f"{out}/quarantine/{kind}")
        landed.append(spark.read.parquet(f"{out}/{kind}").withColumn("kind", F.lit(kind)))
    columns = dict.fromkeys(name for types in SIDE_TYPES.values() for name in types)
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), landed).select("file_id", "row_no", "kind", *columns)
