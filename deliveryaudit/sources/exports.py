"""Delimited-text publication of scorecards, dashboard copies and hub volume.

Each output is a folder of CSV parts with a header, named ``{output}_{label}``
and overwritten when exported again under the same label. List columns are
written as JSON arrays. The returned listing has one row per output.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.labels import month_label, range_label
from ..operators.scorecards import ATTEMPT_LIST, TRACKING_LIST

LIST_COLUMNS = (ATTEMPT_LIST, TRACKING_LIST)
LIST_TYPES = {ATTEMPT_LIST: T.ArrayType(T.LongType()), TRACKING_LIST: T.ArrayType(T.StringType())}

# Label used when an output has no dated rows.
EMPTY_LABEL = "empty"

# Text comes back as it was: outer spaces stay, quotes are doubled, line breaks stand inside quotes.
TEXT_OPTIONS = {"header": True, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "quote": '"', "escape": '"'}

EMPTY_TEXT = "\x00"

LISTING_SCHEMA = T.StructType([
    T.StructField("output", T.StringType()),
    T.StructField("period_label", T.StringType()),
    T.StructField("rows", T.LongType()),
])


@dataclass(frozen=True)
class Written:
    output: str
    period_label: str
    rows: int
    path: str


def range_month_label(df: DataFrame, date_col: str) -> str:
    label = df.agg(range_label(F.min(date_col), F.max(date_col)).alias("l")).first()["l"]
    return label or EMPTY_LABEL


def write_csv(df: DataFrame, path: str, sort_col: str | None = None) -> None:
    """Sorted CSV with header; list columns as JSON text."""
    out = df.withColumns({c: F.to_json(c) for c in LIST_COLUMNS if c in df.columns})
    if sort_col:
        out = out.orderBy(F.col(sort_col).asc_nulls_last())
    out.write.mode("overwrite").options(**TEXT_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read an exported file set back with the scorecard's own schema."""
    text_schema = T.StructType([
        T.StructField(f.name, T.StringType() if f.name in LIST_COLUMNS else f.dataType, True)
        for f in schema.fields])
    # An empty text is written as two quotes and null as nothing; the marker keeps them apart.
    df = spark.read.options(**TEXT_OPTIONS, multiLine=True, emptyValue=EMPTY_TEXT).schema(text_schema).csv(path)
    df = df.replace(EMPTY_TEXT, "")
    return df.withColumns({c: F.from_json(c, LIST_TYPES[c]) for c in LIST_COLUMNS if c in df.columns})


def export_table(spark: SparkSession, df: DataFrame, out_dir: str, output: str, label: str,
                 sort_col: str | None, rows: int | None = None) -> Written:
    """Write one output; ``rows`` is the known row count of ``df`` when already taken."""
    path = f"{out_dir.rstrip('/')}/{output}_{label}"
    write_csv(df, path, sort_col)
    if rows is None:
        rows = spark.read.options(**TEXT_OPTIONS, multiLine=True).csv(path).count()
    return Written(output, label, rows, path)


def label_and_rows(df: DataFrame, date_col: str) -> tuple[str, int]:
    """Latest month label of ``date_col`` and the row count, from one aggregation."""
    r = df.agg(month_label(F.max(date_col)).alias("l"), F.count(F.lit(1)).alias("n")).first()
    return (r["l"] or EMPTY_LABEL), r["n"]


def listing(spark: SparkSession, written: list[Written]) -> DataFrame:
    return spark.createDataFrame([(w.output, w.period_label, w.rows) for w in written], LISTING_SCHEMA)


def without_lists(card: DataFrame) -> DataFrame:
    return card.drop(*LIST_COLUMNS)


def export_scorecards(spark: SparkSession, cards: dict[str, tuple[DataFrame, str]], out_dir: str,
                      dashboard: bool = False) -> list[Written]:
    """Write each (scorecard, date column) as ``final_<name>``, or ``DB_final_<name>`` without lists."""
    written = []
    for name, (df, date_col) in cards.items():
        label, rows = label_and_rows(df, date_col)
        out = without_lists(df) if dashboard else df
        prefix = "DB_final_" if dashboard else "final_"
        written.append(export_table(spark, out, out_dir, prefix + name, label, date_col, rows))
    return written


def export_volume(spark: SparkSession, history: DataFrame, period: DataFrame, out_dir: str) -> list[Written]:
    """Write the merged volume history and the report-period slice with true range labels."""
    return [
        export_table(spark, history, out_dir, "volume_history",
                     range_month_label(history, "dest_hub_date"), "dest_hub_date"),
        export_table(spark, period, out_dir, "volume_period",
                     range_month_label(period, "dest_hub_date"), "dest_hub_date"),
    ]
