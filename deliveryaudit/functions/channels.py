"""Marketplace sales channel attribution."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Ordered (column, substring, channel) rules; the first hit wins and a row
# with no hit keeps its exported sales channel. Tests are case-sensitive.
CHANNEL_RULES = (
    ("tracking_id", "SPE", "Shopee"),
    ("tracking_id", "NLVN", "Lazada"),
    ("tracking_id", "KNJVN", "Tiktok"),
    ("sales_channel", "RSPVNSPEVN", "Shopee"),
)


def attribute_channel(tracking_id: Column | str = "tracking_id",
                      sales_channel: Column | str = "sales_channel",
                      rules=CHANNEL_RULES) -> Column:
    cols = {
        "tracking_id": F.col(tracking_id) if isinstance(tracking_id, str) else tracking_id,
        "sales_channel": F.col(sales_channel) if isinstance(sales_channel, str) else sales_channel,
    }
    expr = None
    for source, needle, channel in rules:
        hit = F.coalesce(cols[source].contains(needle), F.lit(False))
        expr = F.when(hit, F.lit(channel)) if expr is None else expr.when(hit, F.lit(channel))
    return expr.otherwise(cols["sales_channel"])
