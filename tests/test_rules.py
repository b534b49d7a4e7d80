"""Column rules on small hand-built rows (names, numbers and texts are made up for the tests)."""

from __future__ import annotations


from deliveryaudit.functions.channels import attribute_channel
from deliveryaudit.functions.drivers import report_driver_type, sampling_driver_type
from deliveryaudit.functions.labels import risk_tier, share
from deliveryaudit.functions.phones import callee_prefix, contact_prefix, prefix_hit
from deliveryaudit.functions.text import normalize_reason, reason_code


def _one_col(spark, values, typ="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {typ}")


def test_driver_types_of_both_rule_lists(spark):
    names = ["518-FRLA x", "grab x", "FTS x", "next x", "NEXT-1 a", "frla-2 b", None, "Someone 12"]
    df = _one_col(spark, names).select(
        "v", report_driver_type("v").alias("r"), sampling_driver_type("v").alias("s"))
    got = {r["v"]: (r["r"], r["s"]) for r in df.collect()}
    assert got["518-FRLA x"] == ("3PLs", "freelancer")
    assert got["grab x"] == ("3PLs", "others")
    assert got["FTS x"] == ("others", "3PLs")
    assert got["next x"] == ("fulltime", "others")
    assert got["frla-2 b"] == ("freelancer", "others")
    assert got[None] == ("others", "others")
    assert got["Someone 12"] == ("others", "others")


def test_report_driver_type_ignores_case(spark):
    names = ["Agar-7 a", "aGaR-7 a", "xdock 1", "XDock 1", "936-tss z"]
    df = _one_col(spark, names).select(report_driver_type("v").alias("r"))
    assert {r["r"] for r in df.collect()} == {"3PLs"}


def test_channel_attribution_order(spark):
    rows = [("KNJVNSPE1", None), ("NLVN1", "RSPVNSPEVN"), ("X1", "RSPVNSPEVN"), ("X2", " retail"),
            ("X3", None), ("spevn1", "Retail"), (None, "RSPVNSPEVN-2")]
    df = spark.createDataFrame(rows, "tracking_id string, sales_channel string")
    got = [r["c"] for r in df.select(attribute_channel().alias("c")).collect()]
    assert got == ["Shopee", "Lazada", "Shopee", " retail", None, "Retail", "Shopee"]


def test_reason_normalisation(spark):
    vals = ["a ; b", "  x  y  ", "\tleading tab", "in\tside", "end;", None, "a;;b"]
    got = [r["n"] for r in _one_col(spark, vals).select(normalize_reason("v").alias("n")).collect()]
    assert got == ["a  b", "x y", "leading tab", "in\tside", "end", "nan", "ab"]


def test_reason_codes(spark):
    # Stripping comes before ';' is deleted, so "... ;" keeps a trailing space and is unknown.
    vals = ["Người nhận không nghe máy", "  Người nhận   không nghe máy;", "Người nhận không nghe máy ;",
            "Shop báo hủy đơn hàng", "something else", None, ""]
    got = [r["c"] for r in _one_col(spark, vals).select(reason_code("v").alias("c")).collect()]
    assert got == [1, 1, 16, 15, 16, 16, 16]


def test_risk_tiers(spark):
    df = spark.createDataFrame([(80.01,), (80.0,), (30.0,), (29.99,), (None,)], "p double")
    assert [r[0] for r in df.select(risk_tier("p")).collect()] == [0, 1, 1, 2, 2]


def test_share_is_zero_without_divisor(spark):
    df = spark.createDataFrame([(1, 0), (0, 0), (1, None), (3, 4)], "n long, d long")
    assert [r[0] for r in df.select(share("n", "d")).collect()] == [0.0, 0.0, 0.0, 0.75]


def test_phone_prefixes(spark):
    # Made-up phone numbers.
    rows = [("0903000000", "84930000000"), ("+84123", "+8"), ("9", None), (None, "8477"), ("", "")]
    df = spark.createDataFrame(rows, "callee string, driver_contact string").select(
        callee_prefix().alias("a"), contact_prefix().alias("b"), prefix_hit().alias("hit"))
    got = [tuple(r) for r in df.collect()]
    assert got == [("09", "93", True), ("+8", "", False), ("9", None, False), (None, "77", True),
                   ("", "", False)]
