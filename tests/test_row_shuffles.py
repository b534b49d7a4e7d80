"""Wide rows are shuffled once at most, and scorecards shuffle short items."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from deliveryaudit import catalog
from deliveryaudit.operators import cleaning, exemptions
from deliveryaudit.operators.exemptions import SideTables, adjudicate
from deliveryaudit.operators.scorecards import driver_scorecard, hub_scorecard, reason_scorecard
from deliveryaudit.session import materialize
from deliveryaudit.sources.tables import AuditTables


def _bag(df):
    return sorted(map(repr, df.collect()))


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


LINES = "export_id long, order_id long, waypoint_id long, waypoint_photo_id long, row_no long"


@pytest.mark.parametrize("shipped", [2_000_000, 0])
def test_last_lines_are_kept_whether_or_not_repeated_keys_can_be_shipped(spark, monkeypatch, shipped):
    monkeypatch.setattr(cleaning, "BROADCAST_MAX_ROWS", shipped)
    rows = [(1, 1, 1, None, 1), (1, 1, 1, None, 2), (1, 1, None, 1, 3), (1, 2, 1, 1, 4), (1, 2, 1, 1, 4), (2, 2, 1, 1, 1)]
    kept = cleaning.dedup_keep_last(spark.createDataFrame(rows, LINES))
    assert _bag(kept) == _bag(spark.createDataFrame([rows[1], rows[2], rows[3], rows[5]], LINES))


def test_lines_with_a_key_of_their_own_are_not_shuffled(spark):
    lines = spark.range(100).select(*[F.col("id").alias(c.split()[0]) for c in LINES.split(", ")])
    plan = cleaning.dedup_keep_last(lines)._jdf.queryExecution().executedPlan().toString()
    single = plan[plan.index("LeftAnti"):plan.index("LeftSemi")]
    assert plan.index("Union") < plan.index("LeftAnti") and "Window" in plan
    assert "Exchange hashpartitioning" not in plan[:plan.index("LeftAnti")] + single.split("Window")[0]


def test_flags_of_many_waypoints_leave_the_rows_by_parcel(spark, sf001, monkeypatch):
    t = AuditTables(spark, sf001)
    cleaned = cleaning.clean_attempts(cleaning.land_exports(t.attempt_rows))[0]
    expected = _bag(adjudicate(cleaned, SideTables.from_tables(t)))
    monkeypatch.setattr(exemptions, "BROADCAST_MAX_ROWS", 100)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        got = adjudicate(cleaned, SideTables.from_tables(t))
        plan = got._jdf.queryExecution().executedPlan().toString()
        # Rows come from the join with first dates to the one with flags without another shuffle.
        assert "Exchange" not in plan.split("SortMergeJoin")[1]
        assert _bag(got) == expected
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_a_scorecard_shuffles_one_number_for_all_measures(spark, sf001):
    t = AuditTables(spark, sf001)
    rows = adjudicate(cleaning.clean_attempts(cleaning.land_exports(t.attempt_rows))[0], SideTables.from_tables(t))
    plan = driver_scorecard(rows)._jdf.queryExecution().executedPlan().toString()
    assert "partial_bit_or(met" in plan and "partial_max(p0" not in plan


@pytest.mark.parametrize("card", [driver_scorecard, hub_scorecard, reason_scorecard])
def test_a_scorecard_moves_each_row_once(spark, sf001, card):
    t = AuditTables(spark, sf001)
    rows = materialize(adjudicate(cleaning.clean_attempts(cleaning.land_exports(t.attempt_rows))[0], SideTables.from_tables(t)), "rows")
    assert _plan(card(rows)).count("Exchange") == 1


def test_a_job_that_reads_verdicts_once_moves_only_the_columns_it_needs(spark, sf001):
    plan = _plan(catalog.hub_scorecard(spark, sf001))
    assert "final_result" in plan and "attempt_rows.parquet" in plan
    assert "fail_pod_reason" not in plan and "link_to_search_callee" not in plan
