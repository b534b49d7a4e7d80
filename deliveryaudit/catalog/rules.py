"""Scalar rule jobs over distinct input values."""

from __future__ import annotations

from pyspark.sql import functions as F

from ..functions.channels import attribute_channel as channel_expr
from ..functions.drivers import report_driver_type, sampling_driver_type
from ..functions.labels import month_label, range_label
from ..functions.phones import AFFECTED_CARRIER_PREFIXES, callee_prefix, contact_prefix, prefix_hit
from ..functions.text import normalize_reason as normalize_expr, reason_code
from .common import (
    store_rows,
    store_stage_sql,
    tables_of,
)


def classify_driver(spark, tables_dir):
    """Driver contract type of every distinct driver name, by the report's rules."""
    names = tables_of(spark, tables_dir).attempt_rows.select("driver_name").distinct()
    return names.withColumn("driver_type", report_driver_type("driver_name"))


def classify_driver_sampling(spark, tables_dir):
    """Driver contract type of every distinct route-statistics name, by the sampling rules."""
    names = tables_of(spark, tables_dir).route_stats.select("driver_name").distinct()
    return names.withColumn("driver_type", sampling_driver_type("driver_name"))


def attribute_channel(spark, tables_dir):
    """Marketplace channel of every distinct (tracking id, exported channel) pair."""
    pairs = tables_of(spark, tables_dir).attempt_rows.select("tracking_id", "sales_channel").distinct()
    return pairs.withColumn("channel", channel_expr())


def phone_prefixes(spark, tables_dir):
    """Carrier prefixes of every distinct (callee, driver contact) pair and whether they hit."""
    pairs = tables_of(spark, tables_dir).attempt_rows.select("callee", "driver_contact").distinct()
    return pairs.select("callee", "driver_contact",
                        callee_prefix().alias("callee_prefix"), contact_prefix().alias("contact_prefix"),
                        prefix_hit(prefixes=AFFECTED_CARRIER_PREFIXES).alias("carrier_hit"))


def normalize_reason(spark, tables_dir):
    """Normalised text of every distinct failure reason."""
    reasons = tables_of(spark, tables_dir).attempt_rows.select("reason").distinct()
    return reasons.withColumn("reason_clean", normalize_expr("reason"))


def encode_reason(spark, tables_dir):
    """Numeric code of every distinct failure reason."""
    reasons = tables_of(spark, tables_dir).attempt_rows.select("reason").distinct()
    return reasons.withColumn("reason_code", reason_code("reason"))


def period_label(spark, tables_dir):
    """Earliest and latest attempt month of the landed rows, as file-name labels."""
    rows = store_rows(tables_of(spark, tables_dir))
    bounds = rows.agg(F.min("attempt_date").alias("earliest_date"), F.max("attempt_date").alias("latest_date"))
    return bounds.select("earliest_date", "latest_date",
                         month_label("earliest_date").alias("earliest_label"),
                         month_label("latest_date").alias("latest_label"),
                         range_label("earliest_date", "latest_date").alias("range_label"))


# ------------------------------------------------------------ reference SQL

CLASSIFY_DRIVER_SQL = """
SELECT driver_name,
  CASE WHEN contains(upper(driver_name), 'NEXT') THEN 'fulltime'
       WHEN contains(upper(driver_name), 'AGAR') OR contains(upper(driver_name), '518-FRLA')
         OR contains(upper(driver_name), 'XDOCT') OR contains(upper(driver_name), 'XDOCK')
         OR contains(upper(driver_name), '936-TSS') OR contains(upper(driver_name), 'GRAB') THEN '3PLs'
       WHEN contains(upper(driver_name), 'FRLA') THEN 'freelancer' ELSE 'others' END AS driver_type
FROM (SELECT DISTINCT driver_name FROM attempt_rows)"""

CLASSIFY_DRIVER_SAMPLING_SQL = """
SELECT driver_name,
  CASE WHEN contains(driver_name, 'NEXT') THEN 'fulltime'
       WHEN contains(driver_name, 'FRLA') THEN 'freelancer'
       WHEN contains(driver_name, 'FTS') OR contains(driver_name, 'AGAR') OR contains(driver_name, 'XDOCT')
         OR contains(driver_name, 'TSS') OR contains(driver_name, 'GRAB') OR contains(driver_name, 'RAGA')
         OR contains(driver_name, 'AHA') THEN '3PLs'
       ELSE 'others' END AS driver_type
FROM (SELECT DISTINCT driver_name FROM route_stats)"""

ATTRIBUTE_CHANNEL_SQL = """
SELECT tracking_id, sales_channel,
  CASE WHEN contains(tracking_id, 'SPE') THEN 'Shopee' WHEN contains(tracking_id, 'NLVN') THEN 'Lazada'
       WHEN contains(tracking_id, 'KNJVN') THEN 'Tiktok'
       WHEN contains(sales_channel, 'RSPVNSPEVN') THEN 'Shopee' ELSE sales_channel END AS channel
FROM (SELECT DISTINCT tracking_id, sales_channel FROM attempt_rows)"""

PHONE_PREFIXES_SQL = """
SELECT callee, driver_contact, substring(callee, 1, 2) AS callee_prefix,
       substring(driver_contact, 3, 2) AS contact_prefix,
       coalesce(substring(callee, 1, 2) IN ('90', '93', '89', '70', '79', '77', '76', '78'), false)
       OR coalesce(substring(driver_contact, 3, 2) IN ('90', '93', '89', '70', '79', '77', '76', '78'), false)
         AS carrier_hit
FROM (SELECT DISTINCT callee, driver_contact FROM attempt_rows)"""

_CLEAN_REASON_SQL = r"""coalesce(replace(regexp_replace(regexp_replace(reason,
    '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g'), ' {2,}', ' ', 'g'), ';', ''), 'nan')"""

NORMALIZE_REASON_SQL = f"""
SELECT reason, {_CLEAN_REASON_SQL} AS reason_clean FROM (SELECT DISTINCT reason FROM attempt_rows)"""

_PHRASES = ("Người nhận không nghe máy", "Khách hàng yêu cầu thay đổi ngày/giờ giao",
            "Khách hàng muốn hủy đơn hàng", "Số điện thoại không chính xác",
            "Giao sai hàng hóa - Đã đồng kiểm", "Không đủ thời gian để tài xế hoàn thành lộ trình",
            "Khách không đặt hàng", "Khách hàng yêu cầu thay đổi địa điểm giao hàng",
            "Khách hàng đặt trùng đơn hàng", "Từ chối do không cho phép đồng kiểm",
            "Bị trì hoãn do thiên tai hoặc những trường hợp khẩn cấp", "Bị hư hỏng - Đã đồng kiểm",
            "Địa chỉ nằm ngoài khu vực giao hàng", "Giao sai hàng hóa - Chưa đồng kiểm",
            "Shop báo hủy đơn hàng")
_REASON_CODE_EXPR = ("CASE " + _CLEAN_REASON_SQL + " "
                   + " ".join(f"WHEN '{p}' THEN {i}" for i, p in enumerate(_PHRASES, start=1))
                   + " ELSE 16 END")

ENCODE_REASON_SQL = f"""
SELECT reason, CAST({_REASON_CODE_EXPR} AS INTEGER) AS reason_code FROM (SELECT DISTINCT reason FROM attempt_rows)"""

PERIOD_LABEL_SQL = f"""WITH {store_stage_sql()}
SELECT min(attempt_date) AS earliest_date, max(attempt_date) AS latest_date,
       strftime(min(attempt_date), '%Y_%m') AS earliest_label,
       strftime(max(attempt_date), '%Y_%m') AS latest_label,
       strftime(min(attempt_date), '%Y_%m') || ' ' || strftime(max(attempt_date), '%Y_%m') AS range_label
FROM store"""
