"""Every audit job as a function of (spark, tables_dir).

``tables_dir`` is a folder holding one Parquet dataset per input table. Jobs
that write (the store, write-backs, exports, models) write under a fresh folder
below the session's ``spark.checkpoint.dir``.
"""

from .cleaning import (
    dedup_keep_last,
    migrate_legacy_schema,
    drop_obsolete_columns,
    drop_empty,
    coerce_types,
    fill_defaults,
    override_3pl_verdict,
    filter_date_range,
    ingest_daily_exports,
    scan_date_range,
    clean_attempts,
    first_attempt_date,
    flag_quarantine,
    review_candidates,
    training_rows,
)
from .delimited import (
    ingest_delimited_exports,
    ingest_side_files,
)
from .evidence import (
    derive_evidence_flags,
    evidence_flag_audit,
)
from .model import (
    trained_model,
    training_features,
    one_hot_encode,
    build_features,
    train_holdout_split,
    train_gaussian_nb,
    train_review_model,
    evaluate_model,
    review_model_quality,
    score_candidates,
)
from .quality import (
    export_quality_report,
    hub_reference_check,
    orphan_side_records,
    reviewer_agreement,
)
from .rules import (
    classify_driver,
    classify_driver_sampling,
    attribute_channel,
    phone_prefixes,
    normalize_reason,
    encode_reason,
    period_label,
)
from .sampling import (
    driver_fail_rate,
    risky_candidates,
    join_driver_risk,
    stratified_sample,
    cap_per_driver,
    review_sample,
    sample_coverage,
    review_yield,
)
from .scorecards import (
    driver_dispute_outcomes,
    driver_scorecard,
    hub_scorecard,
    channel_scorecard,
    reason_scorecard,
    channel_ff_counts,
    hub_scorecard_approx,
    driver_ff_index,
    hub_ff_index,
    hub_ff_trend,
    reattempts_after_fake_fail,
)
from .sinks import (
    run_report,
    audit_report,
    write_daily_partitions,
    export_scorecard,
    export_dashboard,
    export_volume,
)
from .volume import (
    upsert_hub_volume,
    slice_volume_to_period,
    volume_gap,
    volume_unmatched_hub_days,
    run_profile,
)
