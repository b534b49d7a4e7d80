"""Readers for the audit tables: one Parquet dataset per table in a folder."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

ATTEMPT_ROWS = "attempt_rows"
POD_REVIEWS = "pod_reviews"
DISPUTES = "disputes"
INCIDENT_FORM_V1 = "incident_form_v1"
INCIDENT_FORM_V2 = "incident_form_v2"
ROUTE_STATS = "route_stats"
SHEET_MANIFEST = "sheet_manifest"
HUBS = "hubs"
HUB_VOLUME = "hub_volume"
OUTAGE_WINDOWS = "outage_windows"
TEXT_FILES = "text_files"
HEADER_MAP = "header_map"
CALL_LOG = "call_log"

TABLE_NAMES = (
    ATTEMPT_ROWS,
    POD_REVIEWS,
    DISPUTES,
    INCIDENT_FORM_V1,
    INCIDENT_FORM_V2,
    ROUTE_STATS,
    SHEET_MANIFEST,
    HUBS,
    HUB_VOLUME,
    OUTAGE_WINDOWS,
    TEXT_FILES,
    HEADER_MAP,
    CALL_LOG,
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table; column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(tables_dir, name))


class AuditTables:
    """The audit's input tables in one folder, each read on first use."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def _read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)

    @cached_property
    def attempt_rows(self) -> DataFrame:
        return self._read(ATTEMPT_ROWS)

    @cached_property
    def pod_reviews(self) -> DataFrame:
        return self._read(POD_REVIEWS)

    @cached_property
    def disputes(self) -> DataFrame:
        return self._read(DISPUTES)

    @cached_property
    def incident_form_v1(self) -> DataFrame:
        return self._read(INCIDENT_FORM_V1)

    @cached_property
    def incident_form_v2(self) -> DataFrame:
        return self._read(INCIDENT_FORM_V2)

    @cached_property
    def route_stats(self) -> DataFrame:
        return self._read(ROUTE_STATS)

    @cached_property
    def sheet_manifest(self) -> DataFrame:
        return self._read(SHEET_MANIFEST)

    @cached_property
    def hubs(self) -> DataFrame:
        return self._read(HUBS)

    @cached_property
    def hub_volume(self) -> DataFrame:
        return self._read(HUB_VOLUME)

    @cached_property
    def outage_windows(self) -> DataFrame:
        return self._read(OUTAGE_WINDOWS)

    @cached_property
    def text_files(self) -> DataFrame:
        return self._read(TEXT_FILES)

    @cached_property
    def header_map(self) -> DataFrame:
        return self._read(HEADER_MAP)

    @cached_property
    def call_log(self) -> DataFrame:
        return self._read(CALL_LOG)
