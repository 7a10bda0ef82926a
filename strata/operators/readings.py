"""From raw log messages to clean, typed readings.

The chain is parse -> flatten -> clean, with two quarantine views for what the
chain drops: messages that yield no envelope, and items that cleaning removes.
All steps are narrow (no shuffle) and stay in JVM expressions, so they work the
same on a batch table and on a stream.  Each row keeps its log position
(partition, offset, item position) so later folds can follow arrival order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.envelope import with_envelope
from strata.functions.timeparse import parse_reading_time
from strata.schemas import ITEM_TO_READING, READING_COLUMNS

POSITION_COLUMNS = ["partition", "offset", "item_pos"]


def parse_messages(log: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Every message with its typed envelope, ``parsed`` flag and ``parse_reason``."""
    keep = keep if keep is not None else ["partition", "offset", "timestamp"]
    cols = list(dict.fromkeys(keep + ["value"]))
    return with_envelope(log.select(*cols))


def envelope_headers(parsed: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Header fields and item count of each message; all null when it does not parse."""
    keep = keep if keep is not None else ["partition", "offset"]
    ok = F.col("parsed")
    env = F.col("_env")
    return parsed.select(
        *keep,
        ok.alias("parsed"),
        F.when(ok, env["instruments"]).alias("instruments"),
        F.when(ok, env["units"]).alias("units"),
        F.when(ok, env["timezone"]).alias("timezone"),
        F.when(ok, F.size(env["items"])).cast("int").alias("item_count_raw"),
        F.when(ok, env["items"].isNull()).alias("_items_null"),
    ).select(
        *keep, "parsed", "instruments", "units", "timezone",
        F.when(~F.col("_items_null"), F.col("item_count_raw")).cast("int").alias("item_count"),
    )


def _item_columns(item: Column) -> list[Column]:
    out = []
    for src, dst in ITEM_TO_READING.items():
        c = item[src]
        if src in ("northing", "easting"):
            c = c.cast("long")
        out.append(c.alias(dst))
    return out


def flatten_items(parsed: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per element of ``items`` of every parsed message, before cleaning.

    The explode is conditional rather than preceded by a filter on ``parsed``:
    a filter would be pushed below the projection that parses the JSON and
    parse it again, and a plain ``explode`` makes Catalyst infer such filters.
    With ``posexplode_outer`` over a conditional array the plan parses each
    message once.
    """
    keep = keep if keep is not None else ["partition", "offset", "timestamp"]
    items = F.when(F.col("parsed"), F.col("_env")["items"])
    exploded = parsed.select(*keep, F.posexplode_outer(items).alias("item_pos", "item"))
    return exploded.where(F.col("item_pos").isNotNull()).select(
        *keep, F.col("item_pos").cast("int").alias("item_pos"), *_item_columns(F.col("item"))
    )


def _all_null(cols: list[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNull()
    return cond


def _any_null(cols: list[str]) -> Column:
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return cond


def drop_reason() -> Column:
    """First reason cleaning drops a flattened item; null when it is kept."""
    nan = F.isnan("surfaceLevel") | F.isnan("reading")
    empty = (F.col("boreholeNumber") == "") | (F.col("instrument") == "") | (F.col("ts") == "")
    return (
        F.when(_all_null(READING_COLUMNS), F.lit("null_item"))
        .when(_any_null(READING_COLUMNS), F.lit("missing_field"))
        .when(nan, F.lit("nan_value"))
        .when(empty, F.lit("empty_text"))
    )


def is_clean() -> Column:
    """Kept items: no null field, no NaN, and no exactly-empty text."""
    cond = ~_any_null(READING_COLUMNS)
    cond = cond & ~F.isnan("surfaceLevel") & ~F.isnan("reading")
    return cond & (F.col("boreholeNumber") != "") & (F.col("instrument") != "") & (F.col("ts") != "")


def clean_items(flat: DataFrame) -> DataFrame:
    """Items that pass cleaning.  White space is text, and Infinity is a value."""
    return flat.where(is_clean())


def clean_readings(log: DataFrame) -> DataFrame:
    """Typed, valid readings of a raw log, keyed by log position."""
    flat = flatten_items(parse_messages(log))
    return clean_items(flat).select(*POSITION_COLUMNS, "timestamp", *READING_COLUMNS)


def dropped_items(log: DataFrame) -> DataFrame:
    """Items that cleaning drops, each with the first reason that applies."""
    flat = flatten_items(parse_messages(log))
    return flat.withColumn("reason", drop_reason()).where(F.col("reason").isNotNull()).select(
        *POSITION_COLUMNS, "reason", *READING_COLUMNS
    )


def rows_where(df: DataFrame, cond: Column, cols: list[Column]) -> DataFrame:
    """``df.where(cond).select(cols)`` for conditions over the parsed envelope.

    A filter would be pushed below the projection that parses the JSON and
    parse it again; a conditional ``inline`` keeps the parse in one place.
    """
    return df.select(F.inline(F.when(cond, F.array(F.struct(*cols)))))


def parse_failures(log: DataFrame) -> DataFrame:
    """Messages that yield no envelope, with a reason and the text as decoded."""
    parsed = parse_messages(log, keep=["partition", "offset", "timestamp"])
    return rows_where(parsed, ~F.col("parsed"), [
        F.col("partition"), F.col("offset"), F.col("timestamp"), F.col("parse_reason").alias("reason"),
        F.make_valid_utf8(F.col("_text")).alias("raw"),
    ])


def distinct_readings(clean: DataFrame) -> DataFrame:
    """One row per distinct reading with its copy count and first broker time.

    Grouping on all seven fields spreads a hot borehole across many groups, and
    the partial aggregate collapses repeats before the shuffle.
    """
    return clean.groupBy(*READING_COLUMNS).agg(
        F.count(F.lit(1)).alias("copies"), F.min("timestamp").alias("first_timestamp")
    )


def with_reading_time(df: DataFrame, ts_col: str = "ts", out: str = "t") -> DataFrame:
    """Add the parsed reading time ``t``; rows whose text is no ISO time get null."""
    return df.withColumn(out, parse_reading_time(F.col(ts_col)))


def timed_readings(df: DataFrame, ts_col: str = "ts") -> DataFrame:
    """Readings whose time text parses, with ``t``; the others are skipped."""
    return with_reading_time(df, ts_col).where(F.col("t").isNotNull())


__all__ = [
    "POSITION_COLUMNS", "parse_messages", "envelope_headers", "flatten_items",
    "clean_items", "clean_readings", "dropped_items", "parse_failures", "distinct_readings",
    "with_reading_time", "timed_readings", "drop_reason", "is_clean", "rows_where",
]
