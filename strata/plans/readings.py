"""Jobs over the raw log: parsing, cleaning, quarantines and data-quality reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import analytics as A
from strata.operators import readings as R
from strata.plans import common as C


def clean_readings(spark: SparkSession, root: str) -> DataFrame:
    """Typed, valid reading items of the raw topic with their log position."""
    return C.clean(spark, root).select(
        "partition", "offset", "item_pos", "timestamp", "boreholeNumber", "instrument",
        "surfaceLevel", "northing", "easting", "reading", "ts")


def parse_envelopes(spark: SparkSession, root: str) -> DataFrame:
    """Header fields and item count of every raw message."""
    return R.envelope_headers(C.parsed_log(spark, root))


def flatten_items(spark: SparkSession, root: str) -> DataFrame:
    """Every item of every parsed message, before cleaning."""
    flat = R.flatten_items(C.parsed_log(spark, root))
    return flat.select("partition", "offset", "item_pos", "boreholeNumber", "instrument",
                       "surfaceLevel", "northing", "easting", "reading", "ts")


def dropped_item_audit(spark: SparkSession, root: str) -> DataFrame:
    """Items cleaning drops, each with the first reason that applies."""
    return R.dropped_items(C.raw_log(spark, root))


def parse_failure_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Raw messages that yield no envelope, with a reason and their text."""
    return R.parse_failures(C.raw_log(spark, root))


def distinct_clean_readings(spark: SparkSession, root: str) -> DataFrame:
    """Distinct readings with copy counts, removing producer retries and re-sends."""
    return C.distinct(spark, root)


def envelope_count_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Parsed messages whose declared instrument count differs from their items."""
    return A.envelope_count_mismatch(C.parsed_log(spark, root))


def unknown_instrument_report(spark: SparkSession, root: str) -> DataFrame:
    """Clean readings of instrument texts outside the five known types."""
    return A.unknown_instruments(C.clean(spark, root))


def unknown_field_report(spark: SparkSession, root: str) -> DataFrame:
    """Item member names the fixed schema does not know (schema drift)."""
    return A.unknown_item_fields(C.parsed_log(spark, root))


def unparseable_timestamp_report(spark: SparkSession, root: str) -> DataFrame:
    """Time texts that are not zoned ISO-8601, per instrument and shape."""
    return A.unparseable_timestamps(C.clean(spark, root))


def top_boreholes_by_volume(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The busiest boreholes by clean readings, ties sharing a rank."""
    return A.top_boreholes(C.clean_table(spark, root, "top-boreholes"), k)


def borehole_coordinate_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Boreholes whose readings disagree on position or surface level."""
    return A.coordinate_conflicts(C.clean(spark, root))


def borehole_locations(spark: SparkSession, root: str) -> DataFrame:
    """Register of boreholes: usual position and level, instrument texts, volume."""
    return A.borehole_register(C.clean_table(spark, root, "borehole-register"))


def mixed_instrument_boreholes(spark: SparkSession, root: str) -> DataFrame:
    """Boreholes carrying more than one instrument text."""
    return A.mixed_instrument_boreholes(C.clean(spark, root))


def ingest_volume_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Messages, bytes, parsed envelopes and clean items per broker hour and partition."""
    return A.ingest_volume_hourly(C.parsed_log(spark, root))


def duplicate_message_report(spark: SparkSession, root: str) -> DataFrame:
    """Raw messages sent more than once, with every copy's position."""
    return A.duplicate_messages(C.raw_log(spark, root))


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    """Lag of reading time behind broker time per instrument and broker day."""
    return A.late_arrival_report(C.timed_clean(spark, root))


def approx_lateness_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate lateness percentiles per instrument, for watermarks and state sizing."""
    return A.approx_lateness_quantiles(C.timed_clean(spark, root))


def approx_distinct_boreholes(spark: SparkSession, root: str) -> DataFrame:
    """Approximate reporting boreholes per instrument and broker day."""
    return A.approx_distinct_boreholes(C.clean(spark, root))


def approx_reading_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate reading percentiles per instrument and day."""
    return A.approx_reading_quantiles(C.timed_distinct(spark, root))


def hourly_reading_stats(spark: SparkSession, root: str) -> DataFrame:
    """Hourly count, mean, range and deviation per borehole and instrument."""
    return A.hourly_reading_stats(C.timed_distinct(spark, root))


def daily_instrument_summary(spark: SparkSession, root: str) -> DataFrame:
    """Daily readings, boreholes and reading range per instrument type."""
    return A.daily_instrument_summary(C.timed_distinct(spark, root))


def close_interval_mean(spark: SparkSession, root: str, width_seconds: int = 10) -> DataFrame:
    """Mean of a borehole-instrument's readings in each 10-second window."""
    return A.close_interval_mean(C.timed_distinct(spark, root), width_seconds)


def close_reading_sessions(spark: SparkSession, root: str, gap_seconds: int = 10) -> DataFrame:
    """Mean of bursts of readings separated by more than a 10-second gap."""
    return A.gap_sessions(C.timed_distinct_table(spark, root, "sessions"), gap_seconds)


def sliding_hour_mean(spark: SparkSession, root: str) -> DataFrame:
    """One-hour moving statistics advanced every 15 minutes."""
    return A.sliding_mean(C.timed_distinct(spark, root), "1 hour", "15 minutes")


def stale_boreholes(spark: SparkSession, root: str, silent_hours: float = 24.0) -> DataFrame:
    """Borehole-instrument pairs silent for more than a day before the log's end."""
    now = C.raw_log(spark, root).agg(F.max("timestamp")).scalar()
    return A.stale_pairs(C.timed_distinct(spark, root), now, silent_hours)
