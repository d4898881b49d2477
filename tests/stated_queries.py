"""Map each built-in query that can be expressed in SQL to its reference SQL."""

from tillwatch.plans import (
    cleaning,
    cleaning_sql,
    features,
    features_sql,
    loading,
    loading_sql,
    model,
    model_sql,
    reports,
    reports_sql,
    rings,
    rings_sql,
    signals,
    signals_sql,
    streams,
    streams_sql,
)

SQL_BY_QUERY = {
    cleaning.clean_contact_fields: cleaning_sql.CONTACT_FIELDS,
    cleaning.parse_money_fields: cleaning_sql.MONEY_FIELDS,
    cleaning.parse_time_fields: cleaning_sql.TIME_FIELDS,
    cleaning.normalise_code_fields: cleaning_sql.CODE_FIELDS,
    cleaning.mask_personal_data: cleaning_sql.MASKED_RECORDS,
    cleaning.raw_reject_quarantine: cleaning_sql.REJECTED_RECORDS,
    cleaning.raw_column_profile: cleaning_sql.COLUMN_PROFILE,
    cleaning.load_reconciliation: cleaning_sql.LOAD_RECONCILIATION,
    features.transaction_row_features: features_sql.ROW_FEATURES,
    features.customer_velocity: features_sql.VELOCITY_COUNTS,
    features.customer_recent_behaviour: features_sql.RECENT_BEHAVIOUR,
    features.device_usage_count: features_sql.DEVICE_USES,
    features.baseline_rule_verdict: features_sql.RULE_VERDICTS,
    features.watchlist_hit_report: features_sql.WATCHLIST_HITS,
    features.baseline_recall_by_window: features_sql.RULE_RECALL_PER_WINDOW,
    features.placeholder_verdict_impact: features_sql.VERDICTS_WITHOUT_PLACEHOLDERS,
    features.gold_incremental_backfill: features_sql.INCREMENTAL_FEATURES,
    features.incremental_feature_drift: features_sql.FEATURE_UNDERCOUNTS,
    features.gold_late_row_repair: features_sql.VELOCITY_CORRECTIONS,
    loading.raw_load_runs: loading_sql.RAW_ROWS_PER_REQUEST,
    loading.silver_full_rebuild: loading_sql.REBUILT_SILVER,
    loading.gold_full_rebuild: loading_sql.REBUILT_GOLD,
    loading.medallion_full_refresh: loading_sql.GOLD_OF_ALL_RECORDS,
    loading.silver_incremental_append: loading_sql.APPENDED_SILVER,
    loading.medallion_incremental_refresh: loading_sql.APPENDED_GOLD,
    loading.gold_append_full_history: loading_sql.APPENDED_GOLD_WITH_FULL_HISTORY,
    loading.medallion_named_tables: loading_sql.LOAD_TOTALS_AT_EACH_STAGE,
    loading.medallion_run_requests: loading_sql.GOLD_AFTER_ALL_REQUESTS,
    signals.scored_window_inputs: signals_sql.WINDOW_INPUTS,
    signals.amount_iqr_outliers: signals_sql.IQR_FENCES,
    signals.amount_zscore_outliers: signals_sql.Z_SCORES,
    signals.amount_mad_outliers: signals_sql.MODIFIED_Z_SCORES,
    signals.amount_running_percentile: signals_sql.RUNNING_PERCENTILES,
    signals.hourly_velocity_bursts: signals_sql.HOURLY_COUNTS,
    signals.poisson_bursts: signals_sql.POISSON_P_VALUES,
    signals.odd_hour_deviation: signals_sql.HOUR_DEVIATIONS,
    signals.spend_cosine_similarity: signals_sql.SPEND_COSINE_SIMILARITIES,
    signals.structuring_amounts: signals_sql.STRUCTURING_FLAGS,
    signals.mahalanobis_outliers: signals_sql.MAHALANOBIS_DISTANCES,
    signals.merchant_category_entropy: signals_sql.CATEGORY_ENTROPIES,
    signals.rare_merchant_paths: signals_sql.MERCHANT_PATHS,
    signals.benford_high_digits: signals_sql.BENFORD_HIGH_DIGIT_RATIOS,
    signals.shared_device_ip_rings: signals_sql.SHARED_USER_COUNTS,
    signals.forensic_signal_table: signals_sql.ALL_SIGNALS,
    signals.composite_risk_bands: signals_sql.RISK_BANDS,
    signals.risk_reason_text: signals_sql.REASON_TEXTS,
    signals.final_risk_decision: signals_sql.DECISIONS,
    reports.decision_vs_fraud_counts: reports_sql.DECISIONS_BY_LABEL,
    reports.risk_band_summary: reports_sql.BAND_TOTALS,
    reports.signal_count_histogram: reports_sql.ROWS_BY_SIGNAL_COUNT,
    reports.business_summary: reports_sql.MANAGEMENT_SUMMARY,
    reports.dashboard_attack_types: reports_sql.ATTACK_TYPE_TOTALS,
    reports.dashboard_country_category_risk: reports_sql.COUNTRY_AND_CATEGORY_TOTALS,
    reports.dashboard_daily_trend: reports_sql.DAILY_TOTALS,
    reports.baseline_vs_final_decision: reports_sql.VERDICTS_AGAINST_DECISIONS,
    reports.riskiest_customers: reports_sql.TOP_CUSTOMERS,
    reports.signal_precision_report: reports_sql.SIGNAL_PRECISION,
    reports.score_threshold_sweep: reports_sql.THRESHOLD_SWEEP,
    reports.score_distribution_summary: reports_sql.SCORE_DISTRIBUTION,
    reports.score_ranking_metrics: reports_sql.RANKING_METRICS,
    reports.merchant_category_transitions: reports_sql.CATEGORY_TRANSITIONS,
    reports.feed_late_arrivals: reports_sql.LATE_ARRIVALS_PER_LOAD,
    rings.shared_users_so_far: rings_sql.CUMULATIVE_USERS,
    rings.fraud_ring_components: rings_sql.RING_MEMBERS,
    rings.drop_address_exposure_hops: rings_sql.HOPS_TO_DROP_ADDRESSES,
    model.training_feature_table: model_sql.WEIGHTED_TRAINING_ROWS,
    model.model_input_drift: model_sql.FEATURE_STABILITY,
    streams.stream_raw_to_silver: loading_sql.REBUILT_SILVER,
    streams.stream_rule_verdicts: streams_sql.VERDICT_PER_TRANSACTION,
    streams.stream_hourly_verdict_totals: streams_sql.HOURLY_VERDICT_TOTALS,
    streams.stream_customer_baselines: streams_sql.CUSTOMER_BASELINES,
    streams.stream_velocity_alerts: streams_sql.VELOCITY_ALERTS,
    streams.stream_ring_alerts: streams_sql.RING_ALERTS,
    streams.stream_history_features: streams_sql.FEATURES_ON_ARRIVAL,
}
