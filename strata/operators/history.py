"""The history table of merged readings and the reports the dashboard reads.

The table holds one row per emitted update of a borehole's merged state, with
a serial ``id``.  Reports aggregate on the cluster and return small results;
nothing collects the table to one machine.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.timeparse import parse_reading_time
from strata.operators.ordered import row_numbers, time_bucket
from strata.schemas import RECORD_COLUMNS, RECORD_TEXT_LIMITS, RECORD_VALUE_COLUMNS

# Label of the history model in the dashboard's data export.
EXPORT_MODEL = "dashboard.record"


# Display captions of the dashboard's fields, by history column.
REPORT_CAPTIONS = {
    "boreholenumber": "Borehole Number",
    "instrument": "Instrument",
    "surfacelevel": "Surface Level",
    "northing": "Northing",
    "easting": "Easting",
    "reading": "Reading",
    "ts": "Timestamp",
}
# Fields the dashboard reads as numbers.
REPORT_NUMBERS = ("surfacelevel", "northing", "easting", "reading")


def typed_report_view(history: DataFrame, time_as_datetime: bool = True) -> DataFrame:
    """History rows as the dashboard types them: numbers as doubles, the time
    as a timestamp (or kept as text, as the chart reads it), under display
    captions."""
    cols = []
    for name, caption in REPORT_CAPTIONS.items():
        c = F.col(name)
        if name in REPORT_NUMBERS:
            c = c.cast("double")
        elif name == "ts" and time_as_datetime:
            c = parse_reading_time(c)
        cols.append(c.alias(caption))
    return history.select(*cols)


def record_count(history: DataFrame) -> DataFrame:
    return history.agg(F.count(F.lit(1)).alias("record_count"))


def records_of_instrument(history: DataFrame, instrument: str) -> DataFrame:
    """Records whose instrument equals ``instrument`` exactly (pushed to the scan)."""
    return history.where(F.col("instrument") == F.lit(instrument)).select(*RECORD_COLUMNS)


def sample_records(history: DataFrame, instrument: str, n: int = 5) -> DataFrame:
    """Any ``n`` records of an instrument, repeatably: the lowest ids, via a
    distributed top-k rather than a global sort."""
    return records_of_instrument(history, instrument).orderBy("id").limit(n)


def borehole_series(history: DataFrame, borehole: str, bucket_seconds: int = 86400) -> DataFrame:
    """One borehole's records with parsed time ``t`` and ``seq`` in time order
    (nulls last, ties by id), numbered without a single-partition window."""
    rows = history.where(F.col("boreholenumber") == F.lit(borehole)).withColumn(
        "t", parse_reading_time(F.col("ts")))
    never = F.lit(2 ** 62).cast("long")
    bucket = F.coalesce(time_bucket(F.col("t"), bucket_seconds), never)
    numbered = row_numbers(rows, [], [F.col("t").asc_nulls_last(), F.col("id")], bucket, out="seq")
    return numbered.select("seq", "id", "instrument", "surfacelevel", "northing", "easting",
                           "reading", "ts", "t")


def with_time(history: DataFrame) -> DataFrame:
    return history.withColumn("t", parse_reading_time(F.col("ts")))


def pivot_cells(history: DataFrame) -> DataFrame:
    """Leaf cells of the dashboard pivot: max reading per instrument, borehole and time."""
    return with_time(history).groupBy("instrument", "boreholenumber", "t").agg(
        F.max("reading").alias("max_reading"), F.count(F.lit(1)).alias("records"))


def chart_series(history: DataFrame) -> DataFrame:
    """Line-chart data: max reading per raw time text, borehole, instrument and reading."""
    return history.groupBy("ts", "boreholenumber", "instrument", "reading").agg(
        F.max("reading").alias("max_reading"), F.count(F.lit(1)).alias("records"))


def daily_pivot(history: DataFrame, days: Sequence[str]) -> DataFrame:
    """One row per (instrument, borehole), one column ``d_YYYY_MM_DD`` per day.

    The pivot values are given, so Spark never scans for them, and the column
    count is bounded by the caller.
    """
    names = {d: "d_" + d.replace("-", "_") for d in days}
    rows = with_time(history).withColumn("_day", F.date_format(F.to_date("t"), "yyyy-MM-dd"))
    rows = rows.where(F.col("_day").isin(list(days)))
    wide = rows.groupBy("instrument", "boreholenumber").pivot("_day", list(days)).agg(F.max("reading"))
    return wide.select("instrument", "boreholenumber", *[F.col(d).alias(names[d]) for d in days])


def dashboard_pivot(history: DataFrame) -> DataFrame:
    """Every cell, subtotal and grand total of the expanded dashboard pivot.

    Rows are instrument or total; columns are (borehole, time), borehole or
    total.  ``GROUPING SETS`` computes all six levels in one aggregation, and
    ``grouping()`` tells a rolled-up column from a null member.
    """
    rows = with_time(history)
    sets = [
        [F.col("instrument"), F.col("boreholenumber"), F.col("t")],
        [F.col("instrument"), F.col("boreholenumber")],
        [F.col("instrument")],
        [F.col("boreholenumber"), F.col("t")],
        [F.col("boreholenumber")],
        [],
    ]
    agg = rows.groupingSets(sets, "instrument", "boreholenumber", "t").agg(
        F.max("reading").alias("max_reading"),
        F.grouping("instrument").alias("_gi"), F.grouping("boreholenumber").alias("_gb"),
        F.grouping("t").alias("_gt"))
    row_level = F.when(F.col("_gi") == 0, F.lit("instrument")).otherwise(F.lit("total"))
    col_level = (F.when(F.col("_gt") == 0, F.lit("time"))
                 .when(F.col("_gb") == 0, F.lit("borehole")).otherwise(F.lit("total")))
    return agg.select(row_level.alias("row_level"), col_level.alias("col_level"),
                      "instrument", "boreholenumber", "t", "max_reading")


def json_export(history: DataFrame) -> DataFrame:
    """Each record as ``{"model", "pk", "fields"}``; nulls are written, and
    infinite numbers as the bare tokens the dashboard's parser accepts."""
    fields = F.struct(*[F.col(c) for c in RECORD_VALUE_COLUMNS])
    doc = F.to_json(F.struct(F.lit(EXPORT_MODEL).alias("model"), F.col("id").alias("pk"),
                             fields.alias("fields")), {"ignoreNullFields": "false"})
    # to_json quotes non-finite doubles; the export writes them as bare tokens.
    for member in ("surfacelevel", "reading"):
        doc = F.regexp_replace(doc, f'"{member}":"(-?Infinity|NaN)"', f'"{member}":$1')
    return history.select("id", doc.alias("json"))


EXPORT_ELEMENT = (
    "struct<model:string,pk:bigint,fields:struct<boreholenumber:string,instrument:string,"
    "surfacelevel:double,northing:bigint,easting:bigint,reading:double,ts:string>>"
)


def unwrap_export(documents: DataFrame, text_col: str = "json") -> DataFrame:
    """Rows of an export: each document is a JSON array of elements or a single
    element; each element's ``fields`` become the row and the key is dropped."""
    text = F.col(text_col)
    is_array = F.ltrim(text).startswith("[")
    elems = F.when(is_array, F.from_json(text, f"array<{EXPORT_ELEMENT}>")).otherwise(
        F.array(F.from_json(text, EXPORT_ELEMENT)))
    return documents.select(F.explode(elems).alias("e")).select("e.fields.*")


def dedup_history(history: DataFrame) -> DataFrame:
    """Keep the first (smallest id) of each set of rows equal in every value column.

    Grouping treats null as equal to null; the partial aggregate removes
    repeats before the shuffle.
    """
    return history.groupBy(*RECORD_VALUE_COLUMNS).agg(F.min("id").alias("id")).select(*RECORD_COLUMNS)


def upsert_latest(state: DataFrame | None, updates: DataFrame) -> DataFrame:
    """Current-state upsert keyed by borehole: a larger id replaces a smaller one,
    never the reverse, so any split of the updates into batches agrees."""
    rows = updates.where(F.col("boreholenumber").isNotNull()).select(*RECORD_COLUMNS)
    if state is not None:
        rows = state.select(*RECORD_COLUMNS).unionByName(rows)
    best = F.max_by(F.struct(*RECORD_COLUMNS), F.col("id")).alias("r")
    return rows.groupBy("boreholenumber").agg(best).select("r.*")


def with_month(history: DataFrame) -> DataFrame:
    """Add ``month``: first day of the UTC month of the reading time, or null."""
    return history.withColumn("month", F.trunc(F.to_date(parse_reading_time(F.col("ts"))), "month"))


def assign_ids(batch: DataFrame, start: Column, order: Sequence[str], buckets: int | None = None) -> DataFrame:
    """Give rows ids ``start + 1 .. start + n`` deterministically.

    Rows are numbered within hash buckets of ``order`` and offset by the sizes
    of lower buckets, so no single task sees every row and a retried batch gets
    the same ids.  There are four buckets for each shuffle partition unless ``buckets`` is given.
    """
    buckets = buckets or 4 * int(batch.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in order]), F.lit(buckets)).cast("long")
    numbered = row_numbers(batch, [], list(order), bucket, out="_seq")
    return numbered.withColumn("id", (start + F.col("_seq")).cast("long")).drop("_seq")


def index_rows(df: DataFrame, start: int) -> DataFrame:
    """Number rows ``start + 1 .. start + n`` in their current partition order.

    A small job counts the rows of each partition; ids are then the partition's
    offset plus the row's position in it, so no task sees every row.  The
    numbering follows the physical order, so ``df`` should be cached when it is
    used again afterwards.
    """
    staged = df.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_pos", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33))
    counts = sorted(tuple(r) for r in staged.groupBy("_pid").count().collect())
    offsets, total = {}, start
    for pid, n in counts:
        offsets[pid] = total
        total += n
    base = F.element_at(F.create_map(*[x for pid, off in offsets.items() for x in (F.lit(pid), F.lit(off))]),
                        F.col("_pid")) if offsets else F.lit(start)
    return staged.withColumn("id", (base + F.col("_pos") + F.lit(1)).cast("long")).drop("_pid", "_pos")


def as_records(readings: DataFrame) -> DataFrame:
    """Readings under the history table's column names, without ids."""
    return readings.select(
        F.col("boreholeNumber").alias("boreholenumber"), "instrument",
        F.col("surfaceLevel").alias("surfacelevel"), "northing", "easting", "reading", "ts")


def conform_records(readings: DataFrame) -> DataFrame:
    """Shape readings as history rows (lower-case names) and refuse over-long text.

    Values are never truncated: an over-long value raises an error naming the
    column and the value, which fails the whole job.  The check sits in a
    filter, which Catalyst cannot prune away like an unused column.
    """
    out = as_records(readings)
    checks = [
        F.when(F.char_length(col) > limit, F.raise_error(
            F.concat(F.lit(f"value too long for {col} (limit {limit} characters): "), F.col(col))))
        for col, limit in RECORD_TEXT_LIMITS.items()
    ]
    return out.where(F.coalesce(*checks).isNull())
