"""Index of the reference SQL kept beside the jobs it states.

Each statement runs on DuckDB over the service's tables registered as views
under their names, and returns what its job returns.  Jobs over the raw log
have none: their JSON rules (NaN and Infinity tokens, per-field typing) are
checked against a plain-Python restatement in the tests instead.
"""

from __future__ import annotations

from strata.plans import history as H

QUERIES: dict[str, str] = {
    "history_count": H.HISTORY_COUNT_SQL,
    "instrument_records": H.INSTRUMENT_RECORDS_SQL,
    "instrument_sample": H.INSTRUMENT_SAMPLE_SQL,
    "borehole_series": H.BOREHOLE_SERIES_SQL,
    "pivot_max_reading": H.PIVOT_MAX_READING_SQL,
    "chart_series": H.CHART_SERIES_SQL,
    "wide_daily_pivot": H.WIDE_DAILY_PIVOT_SQL,
    "dashboard_pivot_report": H.DASHBOARD_PIVOT_REPORT_SQL,
    "history_dedup_compaction": H.HISTORY_DEDUP_COMPACTION_SQL,
    "borehole_current_state_merge": H.BOREHOLE_CURRENT_STATE_MERGE_SQL,
    "history_partitioned_export": H.HISTORY_PARTITIONED_EXPORT_SQL,
    "export_unwrap": H.EXPORT_UNWRAP_SQL,
    "dashboard_typed_view": H.DASHBOARD_TYPED_VIEW_SQL,
}
