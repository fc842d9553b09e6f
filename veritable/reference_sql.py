"""Reference SQL (DuckDB dialect) for the jobs whose result SQL can state, keyed by job name.

Each statement lives beside its job in :mod:`veritable.plans`; this module only gathers them.
"""

from veritable.plans import cleaning, exports, history, ledger, payments, profiling, rules, streams

REFERENCE_SQL = {
    "row_duplicate_stats": profiling.DISTINCT_EMPLOYEE_ROW_COUNTS_SQL,
    "missing_by_column": profiling.LEADS_MISSING_PER_COLUMN_SQL,
    "missing_overall": profiling.LEADS_MISSING_CELLS_SQL,
    "missing_ranked": profiling.LEADS_MISSING_RANKED_SQL,
    "numeric_stats": profiling.EMPLOYEE_NUMERIC_STATS_SQL,
    "column_cardinality": profiling.LEDGER_DISTINCT_VALUES_SQL,
    "repeated_values": profiling.LEADS_REPEATED_VALUES_SQL,
    "repeated_value_summary": profiling.LEADS_REPEATED_VALUE_SUMMARY_SQL,
    "duplicate_columns": profiling.LEDGER_IDENTICAL_COLUMN_PAIRS_SQL,
    "cleaning_impact": cleaning.EMPLOYEE_CLEANING_IMPACT_SQL,
    "drop_duplicate_rows": cleaning.DISTINCT_EMPLOYEE_ROWS_SQL,
    "classify_payment_status": payments.INVOICE_STATUS_CLASSES_SQL,
    "payment_summary": payments.INVOICE_STATUS_TOTALS_SQL,
    "collection_health": payments.INVOICE_COLLECTION_HEALTH_SQL,
    "transaction_payment_summary": payments.TRANSACTION_STATUS_TOTALS_SQL,
    "recent_datasets": history.NEWEST_DATASETS_WITH_FIRST_INSIGHT_SQL,
    "confidence_trend": history.DAILY_CONFIDENCE_SINCE_SQL,
    "severity_distribution": history.SEVERITY_COUNTS_SINCE_SQL,
    "recent_folders": history.FOLDERS_AMONG_NEWEST_SQL,
    "folder_analysis": history.FOLDER_CHILDREN_SQL,
    "folder_confidence_spread": history.FOLDER_CONFIDENCE_QUARTILES_SQL,
    "history_by_month": history.MONTHLY_HISTORY_SQL,
    "outlier_values": rules.LEDGER_AMOUNT_FENCES_SQL,
    "exact_quantiles": rules.NUMERIC_QUARTILES_SQL,
    "unusual_for_account": ledger.AMOUNTS_UNUSUAL_FOR_ACCOUNT_SQL,
    "file_drift": ledger.FILE_FORMAT_DISTANCE_SQL,
    "value_patterns": rules.LEADS_VALUE_PATTERNS_SQL,
    "preview_rows": rules.FIRST_LEDGER_ROWS_SQL,
    "table_health": profiling.LEDGER_HEALTH_SQL,
    "file_health": profiling.LEDGER_FILE_HEALTH_SQL,
    "similar_columns": profiling.LEDGER_SIMILAR_COLUMNS_SQL,
    "profile_table": profiling.EMPLOYEE_PROFILE_SQL,
    "normalize_text": cleaning.NORMALIZED_LEADS_SQL,
    "fill_median": cleaning.EMPLOYEES_MEDIAN_FILLED_SQL,
    "fill_mode": cleaning.EMPLOYEES_MODE_FILLED_SQL,
    "payment_ledger": payments.INVOICE_LEDGER_SQL,
    "consistency_issues": rules.LEDGER_SPELLING_VARIANTS_SQL,
    "type_validation": rules.INVOICE_TYPE_SHARES_SQL,
    "cross_file_duplicates": rules.LEDGER_ROWS_IN_SEVERAL_FILES_SQL,
    "confidence_trend_stream": streams.DAILY_CONFIDENCE_ALL_SQL,
    "severity_counts_stream": streams.DAILY_SEVERITY_COUNTS_SQL,
    "ledger_status_stream": streams.DAILY_STATUS_TOTALS_SQL,
    "register_uploads_stream": streams.ACCEPTED_UPLOADS_SQL,
    "export_csv": exports.LEADS_ROUND_TRIP_SQL,
    "drop_sparse_columns": cleaning.DATASET_SPARSE_REPORT_SQL,
    "similarity_matrix": profiling.LEDGER_SIMILARITY_MATRIX_SQL,
}
