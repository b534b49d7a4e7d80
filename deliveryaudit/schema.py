"""Column lists shared by every stage of the audit.

Three tables are kept apart: raw export lines, cleaned rows (typed flags,
driver type, first attempt date) and adjudicated rows (eight 0/1 flags and the
two final verdicts added).
"""

from __future__ import annotations

# The eight evidence flags, in the order the scorecards and the model use.
FLAG_COLUMNS = (
    "f_after_10pm",
    "f_min_calls",
    "f_call_gap",
    "f_call_before_fail",
    "f_ring_time",
    "f_no_success_call",
    "f_no_standard_call",
    "f_no_photo",
)

# Identity of one exported line inside one export file.
LINE_KEY = ("order_id", "waypoint_id", "waypoint_photo_id")

# Identity of one stored attempt-photo row.
ROW_KEY = ("export_id", "order_id", "waypoint_id", "waypoint_photo_id")

# Columns of raw export files that later stages never use.
OBSOLETE_COLUMNS = ("saved_index", "f_before_8pm", "first_attempt_date")

# Columns of the attempt store, in order (raw lines minus the obsolete ones).
STORE_COLUMNS = (
    "export_id",
    "feed",
    "export_date",
    "exported_at",
    "row_no",
    "schema_version",
    "order_id",
    "waypoint_id",
    "waypoint_photo_id",
    "transaction_id",
    "route_id",
    "driver_id",
    "shipper_id",
    "hub_id",
    "tracking_id",
    "attempt_datetime",
    "attempt_date",
    "hub_name",
    "region",
    "driver_name",
    "driver_contact",
    "shipper_name",
    "sales_channel",
    "callee",
    "link_to_search_callee",
    "reason",
    "reason_no",
    "pod_photo",
    "fail_pod_reason",
    "count_call_log",
    "count_valid_call_log",
    *FLAG_COLUMNS,
    "result",
    "fully_driver_result",
)

CLEAN_COLUMNS = (*STORE_COLUMNS, "driver_type", "first_attempt_date")

EXEMPTION_COLUMNS = (
    "disputing",
    "corrected_dispute",
    "affected_by_mass_bug",
    "affected_by_discreting_bug",
)

REVIEW_COLUMNS = ("POD_sample_flag", "Final_Unqualified_POD_sample")

VERDICT_COLUMNS = ("final_result", "final_POD_result")

ADJUDICATED_COLUMNS = (
    *CLEAN_COLUMNS,
    *REVIEW_COLUMNS,
    *EXEMPTION_COLUMNS,
    *VERDICT_COLUMNS,
)

# Verdict values written by the evidence checker and by drivers.
FAKE_FAIL = "fake_fail"
NEED_TO_CHECK = "need_to_check"
