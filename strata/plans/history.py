"""Jobs over the history table: dashboard reports, export and maintenance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import history as H
from strata.plans import common as C
from strata.session import scratch_folder
from strata.sources import history_store


def history_count(spark: SparkSession, root: str) -> DataFrame:
    """Number of rows of the history table."""
    return H.record_count(C.history(spark, root))


def instrument_records(spark: SparkSession, root: str, instrument: str = "piezometer") -> DataFrame:
    """History records of one instrument type."""
    return H.records_of_instrument(C.history(spark, root), instrument)


def instrument_sample(spark: SparkSession, root: str, instrument: str = "piezometer", n: int = 5) -> DataFrame:
    """Any five records of one instrument type, the same on every run."""
    return H.sample_records(C.history(spark, root), instrument, n)


def dashboard_typed_view(spark: SparkSession, root: str) -> DataFrame:
    """History as the dashboard reads it: typed fields under display captions."""
    return H.typed_report_view(C.history(spark, root))


def borehole_series(spark: SparkSession, root: str, borehole: str = "BH-7001") -> DataFrame:
    """One borehole's history numbered in time order."""
    return H.borehole_series(C.history(spark, root), borehole)


def pivot_max_reading(spark: SparkSession, root: str) -> DataFrame:
    """Leaf cells of the dashboard pivot in long form."""
    return H.pivot_cells(C.history(spark, root))


def chart_series(spark: SparkSession, root: str) -> DataFrame:
    """Data behind the dashboard line chart."""
    return H.chart_series(C.history(spark, root))


WEEK = ["2025-04-07", "2025-04-08", "2025-04-09", "2025-04-10", "2025-04-11", "2025-04-12", "2025-04-13"]


def wide_daily_pivot(spark: SparkSession, root: str, days: list[str] | None = None) -> DataFrame:
    """Instrument and borehole by day of a given week, maximum reading."""
    return H.daily_pivot(C.history(spark, root), days or WEEK)


def dashboard_pivot_report(spark: SparkSession, root: str) -> DataFrame:
    """Expanded dashboard pivot with every subtotal and total."""
    return H.dashboard_pivot(C.history(spark, root))


def history_json_export(spark: SparkSession, root: str) -> DataFrame:
    """Every record as the dashboard's JSON object, written as JSON Lines."""
    export = H.json_export(C.history(spark, root))
    folder = scratch_folder(spark, "history-export")
    history_store.write_json_lines(export, folder)
    return history_store.read_json_lines(spark, folder)


def history_dedup_compaction(spark: SparkSession, root: str) -> DataFrame:
    """History without replayed repeats, written to a new table in one commit."""
    kept = H.dedup_history(C.history(spark, root))
    folder = scratch_folder(spark, "history-compacted")
    history_store.replace_table(kept, folder)
    return spark.read.parquet(folder)


def borehole_current_state_merge(spark: SparkSession, root: str, batches: int = 4) -> DataFrame:
    """Current-state table keyed by borehole, upserted from the history in id batches.

    Each batch is merged into the table's latest version and written as the
    next version, so the state is a table on shared storage and each merge
    reads the previous version instead of a growing lineage.
    """
    hist = C.history(spark, root)
    bounds = hist.agg(F.min("id"), F.max("id")).first()
    folder = scratch_folder(spark, "current-state")
    if bounds[0] is None:
        return H.upsert_latest(None, hist)
    lo, hi = bounds
    step = max(1, (hi - lo + batches) // batches)
    state = None
    for version, start in enumerate(range(lo, hi + 1, step)):
        part = hist.where((F.col("id") >= start) & (F.col("id") < start + step))
        history_store.replace_table(H.upsert_latest(state, part), f"{folder}/v{version}")
        state = spark.read.parquet(f"{folder}/v{version}")
    return state


def history_partitioned_export(spark: SparkSession, root: str) -> DataFrame:
    """History rewritten as files partitioned by instrument and month of reading time.

    A folder name cannot hold an empty text, so folders are named by a copy of the instrument, and
    the column itself stays in the files as it is.
    """
    name = F.when(F.col("instrument") == "", "(empty)").otherwise(F.col("instrument"))
    rows = H.with_month(C.history(spark, root)).withColumn("instrument_folder", name)
    folder = scratch_folder(spark, "history-by-month")
    history_store.write_partitioned(rows, folder, ["instrument_folder", "month"])
    back = spark.read.parquet(folder)
    return back.select("id", "boreholenumber", "instrument", "surfacelevel", "northing", "easting",
                       "reading", "ts", "month")


# Reference SQL (DuckDB, tables as views under their names) -------------------

# Reading time of a history row: zoned ISO-8601 text as a UTC timestamp, else null.
_T = ("CASE WHEN regexp_full_match(ts, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]+)?"
      "(Z|[+-][0-9]{2}:[0-9]{2})') THEN timezone('UTC', try_cast(ts AS TIMESTAMPTZ)) END")

HISTORY_COUNT_SQL = "SELECT count(*) AS record_count FROM record_history"

INSTRUMENT_RECORDS_SQL = (
    "SELECT id, boreholenumber, instrument, surfacelevel, northing, easting, reading, ts "
    "FROM record_history WHERE instrument = 'piezometer'")

INSTRUMENT_SAMPLE_SQL = INSTRUMENT_RECORDS_SQL + " ORDER BY id LIMIT 5"

BOREHOLE_SERIES_SQL = f"""
SELECT row_number() OVER (ORDER BY t NULLS LAST, id) AS seq, id, instrument, surfacelevel, northing,
       easting, reading, ts, t
FROM (SELECT *, {_T} AS t FROM record_history WHERE boreholenumber = 'BH-7001')
"""

PIVOT_MAX_READING_SQL = f"""
SELECT instrument, boreholenumber, t, max(reading) AS max_reading, count(*) AS records
FROM (SELECT *, {_T} AS t FROM record_history) GROUP BY instrument, boreholenumber, t
"""

CHART_SERIES_SQL = """
SELECT ts, boreholenumber, instrument, reading, max(reading) AS max_reading, count(*) AS records
FROM record_history GROUP BY ts, boreholenumber, instrument, reading
"""

WIDE_DAILY_PIVOT_SQL = f"""
SELECT instrument, boreholenumber,
  max(reading) FILTER (WHERE d = DATE '2025-04-07') AS d_2025_04_07,
  max(reading) FILTER (WHERE d = DATE '2025-04-08') AS d_2025_04_08,
  max(reading) FILTER (WHERE d = DATE '2025-04-09') AS d_2025_04_09,
  max(reading) FILTER (WHERE d = DATE '2025-04-10') AS d_2025_04_10,
  max(reading) FILTER (WHERE d = DATE '2025-04-11') AS d_2025_04_11,
  max(reading) FILTER (WHERE d = DATE '2025-04-12') AS d_2025_04_12,
  max(reading) FILTER (WHERE d = DATE '2025-04-13') AS d_2025_04_13
FROM (SELECT *, CAST({_T} AS DATE) AS d FROM record_history)
WHERE d BETWEEN DATE '2025-04-07' AND DATE '2025-04-13'
GROUP BY instrument, boreholenumber
"""

DASHBOARD_PIVOT_REPORT_SQL = f"""
SELECT CASE WHEN grouping(instrument) = 0 THEN 'instrument' ELSE 'total' END AS row_level,
       CASE WHEN grouping(t) = 0 THEN 'time' WHEN grouping(boreholenumber) = 0 THEN 'borehole'
            ELSE 'total' END AS col_level,
       instrument, boreholenumber, t, max(reading) AS max_reading
FROM (SELECT *, {_T} AS t FROM record_history)
GROUP BY GROUPING SETS ((instrument, boreholenumber, t), (instrument, boreholenumber), (instrument),
                        (boreholenumber, t), (boreholenumber), ())
"""

HISTORY_DEDUP_COMPACTION_SQL = """
SELECT min(id) AS id, boreholenumber, instrument, surfacelevel, northing, easting, reading, ts
FROM record_history GROUP BY boreholenumber, instrument, surfacelevel, northing, easting, reading, ts
"""

BOREHOLE_CURRENT_STATE_MERGE_SQL = """
SELECT id, boreholenumber, instrument, surfacelevel, northing, easting, reading, ts
FROM (SELECT *, row_number() OVER (PARTITION BY boreholenumber ORDER BY id DESC) AS r
      FROM record_history WHERE boreholenumber IS NOT NULL) WHERE r = 1
"""

HISTORY_PARTITIONED_EXPORT_SQL = f"""
SELECT id, boreholenumber, instrument, surfacelevel, northing, easting, reading, ts,
       CAST(date_trunc('month', {_T}) AS DATE) AS month
FROM record_history
"""

DASHBOARD_TYPED_VIEW_SQL = f"""
SELECT boreholenumber AS "Borehole Number", instrument AS "Instrument",
       CAST(surfacelevel AS DOUBLE) AS "Surface Level", CAST(northing AS DOUBLE) AS "Northing",
       CAST(easting AS DOUBLE) AS "Easting", CAST(reading AS DOUBLE) AS "Reading", {_T} AS "Timestamp"
FROM record_history
"""

EXPORT_UNWRAP_SQL = """
SELECT boreholenumber, instrument, surfacelevel, northing, easting, reading, ts FROM record_history
"""
