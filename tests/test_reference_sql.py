"""History reports against their reference SQL on DuckDB."""

from __future__ import annotations

import collections
import math
from datetime import datetime, timezone

import duckdb
import pytest

from strata.plans import history as PH
from strata.plans import reference_sql

JOBS = {
    "history_count": PH.history_count,
    "instrument_records": PH.instrument_records,
    "instrument_sample": PH.instrument_sample,
    "borehole_series": PH.borehole_series,
    "pivot_max_reading": PH.pivot_max_reading,
    "chart_series": PH.chart_series,
    "wide_daily_pivot": PH.wide_daily_pivot,
    "dashboard_pivot_report": PH.dashboard_pivot_report,
    "history_dedup_compaction": PH.history_dedup_compaction,
    "borehole_current_state_merge": PH.borehole_current_state_merge,
    "history_partitioned_export": PH.history_partitioned_export,
    "dashboard_typed_view": PH.dashboard_typed_view,
}


def _norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 9)
    if isinstance(v, datetime):
        return v if v.tzinfo is None else v.astimezone(timezone.utc).replace(tzinfo=None)
    return v


def _duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    con.execute(f"CREATE VIEW record_history AS SELECT * FROM read_parquet('{root}/record_history.parquet')")
    return con


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_equals_reference_sql(spark, data_dir, table_set, name):
    root = f"{data_dir}/{table_set}"
    exp = collections.Counter(tuple(_norm(x) for x in r)
                              for r in _duck(root).execute(reference_sql.QUERIES[name]).fetchall())
    got = collections.Counter(tuple(_norm(x) for x in r) for r in JOBS[name](spark, root).collect())
    assert got == exp


def test_every_reference_sql_has_a_job():
    assert set(reference_sql.QUERIES) - set(JOBS) == {"export_unwrap"}
