"""Landing and cleaning of daily export lines.

Raw lines become the attempt store (newest export per feed-day, last line per
key, legacy layout migrated, obsolete columns dropped); stored rows for a date
range become cleaned rows (typed flags, defaults, driver type, channel and
first attempt date per parcel).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.channels import attribute_channel
from ..functions.drivers import THREE_PL, report_driver_type
from ..functions.flags import flag_readable, flag_value
from ..functions.literals import date_lit
from ..schema import (CLEAN_COLUMNS, FLAG_COLUMNS, LINE_KEY, NEED_TO_CHECK,
                      OBSOLETE_COLUMNS, STORE_COLUMNS)
from ..session import BROADCAST_MAX_ROWS, broadcast_if_small, materialize

LEGACY_SCHEMA_VERSION = 1
NO_PHOTO = "no photo"

DateLike = str | dt.date


def dedup_keep_last(rows: DataFrame) -> DataFrame:
    """Keep the line with the largest row_no per export file and line key.

    Null photo ids form one group. Few keys come twice as a rule: hashes of the
    keys tell which may, and only the lines with such a hash are shuffled and
    ranked. If too many hashes come twice to be shipped, all lines are.
    """
    key = F.xxhash64("export_id", *LINE_KEY)
    hashes = rows.groupBy(key.alias("_key")).agg(F.count(F.lit(1)).alias("_lines"))
    repeated = materialize(hashes.where(F.col("_lines") > 1).select("_key"), "repeated_keys")
    if repeated.count() > BROADCAST_MAX_ROWS:
        return _last_lines(rows)
    hashed, repeated = rows.withColumn("_key", key), F.broadcast(repeated)
    single = hashed.join(repeated, "_key", "left_anti")
    return single.unionByName(_last_lines(hashed.join(repeated, "_key", "left_semi"))).drop("_key")


def _last_lines(rows: DataFrame) -> DataFrame:
    w = Window.partitionBy("export_id", *LINE_KEY).orderBy(F.col("row_no").desc())
    return rows.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def migrate_legacy_schema(rows: DataFrame) -> DataFrame:
    """Derive the two flags legacy-layout lines lack from call count and photo."""
    legacy = F.col("schema_version") == LEGACY_SCHEMA_VERSION
    no_standard = F.when(F.col("count_call_log") == 0, F.lit("1")).otherwise(F.lit("0"))
    no_photo = F.when(F.col("pod_photo") == NO_PHOTO, F.lit("1")).otherwise(F.lit("0"))
    return rows.withColumns({
        "f_no_standard_call": F.when(legacy, no_standard).otherwise(F.col("f_no_standard_call")),
        "f_no_photo": F.when(legacy, no_photo).otherwise(F.col("f_no_photo")),
    })


def drop_obsolete_columns(rows: DataFrame) -> DataFrame:
    """Drop the saved index, the retired 8 PM rule and the stale first attempt date."""
    return rows.drop(*OBSOLETE_COLUMNS)


def export_files(rows: DataFrame) -> DataFrame:
    """One row per export file: export_id, feed, export_date, exported_at.

    Only four narrow columns are scanned and the distinct runs map-side, so
    the result has one row per file whatever the line count.
    """
    return rows.select("export_id", "feed", "export_date", "exported_at").distinct()


def latest_exports(files: DataFrame) -> DataFrame:
    """Winning export per (feed, export_date): latest exported_at, then larger export_id."""
    w = Window.partitionBy("feed", "export_date").orderBy(
        F.col("exported_at").desc(), F.col("export_id").desc())
    return (files.withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") == 1).drop("_rn"))


def land_exports(rows: DataFrame) -> DataFrame:
    """Raw export lines -> attempt store rows.

    Lines of superseded exports of a feed-day are dropped (even keys the newest
    export lacks); within the winning export the last line per key is kept.
    The winner list has one row per feed-day and is broadcast once its size is
    checked, so the lines themselves are never shuffled by feed-day.
    """
    winners = latest_exports(export_files(rows)).select("export_id")
    kept = rows.join(broadcast_if_small(winners), "export_id", "left_semi")
    kept = dedup_keep_last(kept)
    kept = migrate_legacy_schema(kept)
    return drop_obsolete_columns(kept).select(*STORE_COLUMNS)


def filter_date_range(rows: DataFrame, from_date: DateLike | None = None, to_date: DateLike | None = None,
                      column: str = "attempt_date") -> DataFrame:
    """Inclusive date filter; pushed to the scan. A bound left out doesn't limit, a given one excludes null dates."""
    if from_date is not None:
        rows = rows.where(F.col(column) >= date_lit(from_date))
    if to_date is not None:
        rows = rows.where(F.col(column) <= date_lit(to_date))
    return rows


def drop_empty(reviews: DataFrame) -> DataFrame:
    """Review lines projected to their fields, lines with no waypoint and no verdict removed."""
    return (reviews.select("review_id", "sheet_url", "waypoint_id", "verdict")
            .where(F.col("waypoint_id").isNotNull() | F.col("verdict").isNotNull()))


def coerce_types(rows: DataFrame, flags=FLAG_COLUMNS) -> tuple[DataFrame, DataFrame]:
    """Type the flag columns as doubles; set aside lines with unreadable flag text.

    Returns (typed rows, quarantine). The quarantine has one row per unreadable
    cell: export_id, row_no, column and the offending value.
    """
    bad = F.filter(
        F.array(*[F.when(~flag_readable(c), F.struct(F.lit(c).alias("column"),
                                                     F.col(c).alias("value")))
                  for c in flags]),
        lambda x: x.isNotNull())
    marked = rows.withColumn("_bad", bad)
    typed = (marked.where(F.size("_bad") == 0).drop("_bad")
             .withColumns({c: flag_value(c) for c in flags}))
    quarantine = (marked.where(F.size("_bad") > 0)
                  .select("export_id", "row_no", F.explode("_bad").alias("_b"))
                  .select("export_id", "row_no", "_b.column", "_b.value"))
    return typed, quarantine


def fill_defaults(rows: DataFrame) -> DataFrame:
    """Null call count -> 0; null driver verdict -> the system result."""
    return rows.withColumns({
        "count_call_log": F.coalesce(F.col("count_call_log"), F.lit(0)).cast("int"),
        "fully_driver_result": F.coalesce(F.col("fully_driver_result"), F.col("result")),
    })


def override_3pl_verdict(rows: DataFrame) -> DataFrame:
    """Third-party carrier drivers always need checking; result is untouched."""
    return rows.withColumn(
        "fully_driver_result",
        F.when(F.col("driver_type") == THREE_PL, F.lit(NEED_TO_CHECK))
        .otherwise(F.col("fully_driver_result")))


def first_attempt_dates(rows: DataFrame) -> DataFrame:
    """Least attempt_date per tracking_id among ``rows`` (exact text)."""
    return rows.groupBy("tracking_id").agg(F.min("attempt_date").alias("first_attempt_date"))


def with_first_attempt_date(rows: DataFrame) -> DataFrame:
    """Attach each parcel's first attempt date.

    Aggregate (map-side partial) then join back rather than a window, so a
    parcel with very many rows can be split by adaptive skew-join handling.
    """
    firsts = first_attempt_dates(rows).withColumnRenamed("tracking_id", "_tid")
    joined = rows.drop("first_attempt_date").join(
        firsts, rows["tracking_id"].eqNullSafe(firsts["_tid"]), "left")
    return joined.drop("_tid")


def clean_attempts(store: DataFrame, from_date: DateLike | None = None, to_date: DateLike | None = None
                   ) -> tuple[DataFrame, DataFrame]:
    """Stored rows in [from_date, to_date], or all -> (cleaned rows, quarantine).

    An empty range gives an empty result with the cleaned schema.
    """
    rows = filter_date_range(store, from_date, to_date)
    typed, quarantine = coerce_types(rows)
    typed = fill_defaults(typed)
    typed = typed.withColumn("driver_type", report_driver_type("driver_name"))
    typed = override_3pl_verdict(typed)
    typed = typed.withColumn("sales_channel", attribute_channel())
    typed = with_first_attempt_date(typed)
    return typed.select(*CLEAN_COLUMNS), quarantine
