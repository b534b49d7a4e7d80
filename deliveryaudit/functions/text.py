"""Text rules: white space trimming, reason normalisation and reason codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex with Unicode classes: \s then covers every Unicode white space,
# tabs and newlines included.
_EDGE_SPACE = r"(?U)^\s+|\s+$"

# The fifteen failure reasons the model knows, in code order 1..15; any other
# text (after normalisation) gets code 16.
REASON_PHRASES = (
    "Người nhận không nghe máy",
    "Khách hàng yêu cầu thay đổi ngày/giờ giao",
    "Khách hàng muốn hủy đơn hàng",
    "Số điện thoại không chính xác",
    "Giao sai hàng hóa - Đã đồng kiểm",
    "Không đủ thời gian để tài xế hoàn thành lộ trình",
    "Khách không đặt hàng",
    "Khách hàng yêu cầu thay đổi địa điểm giao hàng",
    "Khách hàng đặt trùng đơn hàng",
    "Từ chối do không cho phép đồng kiểm",
    "Bị trì hoãn do thiên tai hoặc những trường hợp khẩn cấp",
    "Bị hư hỏng - Đã đồng kiểm",
    "Địa chỉ nằm ngoài khu vực giao hàng",
    "Giao sai hàng hóa - Chưa đồng kiểm",
    "Shop báo hủy đơn hàng",
)
UNKNOWN_REASON_CODE = len(REASON_PHRASES) + 1

# Text a missing reason turns into before it is encoded.
MISSING_REASON_TEXT = "nan"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def normalize_reason(c: Column | str) -> Column:
    """Strip, collapse runs of two or more spaces, then delete ';'.

    Null becomes 'nan'. Only U+0020 runs are collapsed, so a tab inside the
    text stays; case and Unicode form are kept.
    """
    text = strip_space(c)
    text = F.regexp_replace(text, " {2,}", " ")
    text = F.regexp_replace(text, ";", "")
    return F.coalesce(text, F.lit(MISSING_REASON_TEXT))


def reason_code(c: Column | str) -> Column:
    """Code 1..15 for an exact known phrase after normalisation, else 16."""
    pairs = []
    for code, phrase in enumerate(REASON_PHRASES, start=1):
        pairs += [F.lit(phrase), F.lit(code)]
    lookup = F.create_map(*pairs)
    return F.coalesce(F.try_element_at(lookup, normalize_reason(c)),
                      F.lit(UNKNOWN_REASON_CODE)).cast("int")
