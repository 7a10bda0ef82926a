"""Reports over clean readings: statistics, windows, sessions and data quality.

Inputs are clean or distinct readings (see ``operators.readings``); ``t`` is
the parsed reading time where a report needs one.  Everything is a grouped
aggregate with map-side partial aggregation, so a hot borehole is combined
before the shuffle; ordered steps use the bucketed operators of
``operators.ordered``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.timeparse import is_iso_zoned, seconds_between, text_shape
from strata.operators.ordered import run_numbers, time_bucket
from strata.operators.readings import rows_where
from strata.schemas import ITEM_FIELD_NAMES, KNOWN_INSTRUMENTS

PAIR = ["boreholeNumber", "instrument"]


def _finite(c: str) -> Column:
    return ~F.isnan(c) & (F.abs(F.col(c)) != F.lit(float("inf")))


def finite_readings(df: DataFrame) -> DataFrame:
    return df.where(_finite("reading"))


# Time-bucketed statistics ---------------------------------------------------

def hourly_reading_stats(timed: DataFrame) -> DataFrame:
    """Count, mean, min, max and sample deviation per pair and UTC hour of ``t``."""
    return timed.groupBy(*PAIR, F.date_trunc("hour", "t").alias("hour")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg("reading").alias("mean_reading"),
        F.min("reading").alias("min_reading"),
        F.max("reading").alias("max_reading"),
        F.stddev_samp("reading").alias("stddev_reading"),
    )


def daily_instrument_summary(timed: DataFrame) -> DataFrame:
    """Per instrument text and UTC date of ``t``: volume, boreholes and reading range."""
    return timed.groupBy("instrument", F.to_date("t").alias("day")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.countDistinct("boreholeNumber").alias("boreholes"),
        F.min("reading").alias("min_reading"),
        F.max("reading").alias("max_reading"),
        F.avg("reading").alias("mean_reading"),
    )


def _means() -> list[Column]:
    return [
        F.avg("surfaceLevel").alias("surfaceLevel"),
        F.avg(F.col("northing").cast("double")).alias("northing"),
        F.avg(F.col("easting").cast("double")).alias("easting"),
        F.avg("reading").alias("reading"),
    ]


def close_interval_mean(timed: DataFrame, width_seconds: int = 10) -> DataFrame:
    """True mean of a pair's readings within epoch-aligned windows of ``width``."""
    win = F.window("t", f"{width_seconds} seconds")
    agg = timed.groupBy(*PAIR, win.alias("w")).agg(
        F.count(F.lit(1)).alias("readings"), *_means(),
        F.min("t").alias("ts_first"), F.max("t").alias("ts_last"),
    )
    return agg.select(*PAIR, F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "readings", "surfaceLevel", "northing", "easting", "reading", "ts_first", "ts_last")


def merge_interval_means(means: DataFrame) -> DataFrame:
    """Rows of ``close_interval_mean`` from several inputs, put together by pair and window."""
    n = F.sum("readings")
    merged = [(F.sum(F.col(c) * F.col("readings")) / n).alias(c) for c in ("surfaceLevel", "northing", "easting", "reading")]
    return means.groupBy(*PAIR, "window_start", "window_end").agg(
        n.alias("readings"), *merged, F.min("ts_first").alias("ts_first"), F.max("ts_last").alias("ts_last"))


def sliding_mean(timed: DataFrame, width: str = "1 hour", slide: str = "15 minutes") -> DataFrame:
    """Moving mean, min and max per pair over sliding windows."""
    agg = timed.groupBy(*PAIR, F.window("t", width, slide).alias("w")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg("reading").alias("mean_reading"),
        F.min("reading").alias("min_reading"),
        F.max("reading").alias("max_reading"),
    )
    return agg.select(*PAIR, F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "readings", "mean_reading", "min_reading", "max_reading")


def gap_sessions(timed: DataFrame, gap_seconds: int = 10, bucket_seconds: int = 3600) -> DataFrame:
    """Gap-based sessions per pair: a reading more than ``gap`` after the previous
    one starts a new session.  Sessions may span buckets; the bucketed previous
    value and running count stitch them without sorting a pair in one task."""
    bucket = time_bucket(F.col("t"), bucket_seconds)

    def starts(cur, prev):
        return prev.isNull() | (seconds_between(cur["t"], prev["t"]) > gap_seconds)
    numbered = run_numbers(timed, PAIR, ["t"], ["t"], starts, bucket, "_session")
    agg = numbered.groupBy(*PAIR, "_session").agg(
        F.min("t").alias("session_start"),
        (F.max("t") + F.make_interval(secs=F.lit(gap_seconds))).alias("session_end"),
        F.count(F.lit(1)).alias("readings"), *_means(),
    )
    return agg.select(*PAIR, "session_start", "session_end", "readings",
                      "surfaceLevel", "northing", "easting", "reading")


def stale_pairs(timed: DataFrame, now: Column, min_silent_hours: float = 24.0) -> DataFrame:
    """Pairs whose latest reading is more than ``min_silent_hours`` before ``now``."""
    last = timed.groupBy(*PAIR).agg(F.max("t").alias("last_t"), F.count(F.lit(1)).alias("readings"))
    silent = seconds_between(now, F.col("last_t")) / F.lit(3600.0)
    return last.select(*PAIR, "last_t", silent.alias("silent_hours"), "readings").where(
        F.col("silent_hours") > F.lit(min_silent_hours))


# Lateness and approximate statistics ----------------------------------------

def with_lateness(timed: DataFrame) -> DataFrame:
    """Broker time minus reading time, in seconds; negative means ahead."""
    return timed.withColumn("lateness", seconds_between(F.col("timestamp"), F.col("t")))


def late_arrival_report(timed_clean: DataFrame) -> DataFrame:
    late = with_lateness(timed_clean)
    return late.groupBy("instrument", F.to_date("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count(F.when(F.col("lateness") > 3600, 1)).alias("late_1h"),
        F.count(F.when(F.col("lateness") < 0, 1)).alias("ahead"),
        F.max("lateness").alias("max_lateness"),
    )


# percentile_approx has rank error 1/accuracy; 10,000 keeps it at 0.0001 * n.
QUANTILE_ACCURACY = 10000


def approx_lateness_quantiles(timed_clean: DataFrame) -> DataFrame:
    late = with_lateness(timed_clean)
    agg = late.groupBy("instrument").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("lateness", [0.5, 0.95, 0.99], QUANTILE_ACCURACY).alias("_q"))
    return agg.select("instrument", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"),
                      F.col("_q")[2].alias("p99"))


def approx_distinct_boreholes(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of reporting boreholes per instrument and broker day."""
    return clean.groupBy("instrument", F.to_date("timestamp").alias("day")).agg(
        F.approx_count_distinct("boreholeNumber", rsd).cast("double").alias("boreholes"))


def approx_reading_quantiles(timed: DataFrame) -> DataFrame:
    agg = finite_readings(timed).groupBy("instrument", F.to_date("t").alias("day")).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("reading", [0.05, 0.5, 0.95], QUANTILE_ACCURACY).alias("_q"))
    return agg.select("instrument", "day", "n", F.col("_q")[0].alias("p05"),
                      F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p95"))


# Data quality ---------------------------------------------------------------

def top_boreholes(clean: DataFrame, k: int = 10) -> DataFrame:
    """Boreholes ranked by reading count, ties sharing a rank, keeping rank <= k.

    The k-th largest count comes from a distributed top-k, so only boreholes at
    or above it are ranked, in a window over at most k rows plus ties.
    """
    counts = clean.groupBy("boreholeNumber").agg(F.count(F.lit(1)).alias("readings"))
    total = clean.agg(F.count(F.lit(1))).scalar()
    kth = counts.orderBy(F.col("readings").desc()).limit(k).agg(F.min("readings")).scalar()
    top = counts.where(F.col("readings") >= kth)
    ranked = top.withColumn("rank", F.rank().over(Window.orderBy(F.col("readings").desc())).cast("int"))
    return ranked.select("rank", "boreholeNumber", "readings",
                         (F.col("readings") / total.cast("double")).alias("share"))


def unknown_instruments(clean: DataFrame, known: Sequence[str] = KNOWN_INSTRUMENTS) -> DataFrame:
    return clean.where(~F.col("instrument").isin(list(known))).groupBy("instrument").agg(
        F.count(F.lit(1)).alias("readings"),
        F.countDistinct("boreholeNumber").alias("boreholes"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    )


def unparseable_timestamps(clean: DataFrame) -> DataFrame:
    odd = clean.where(~is_iso_zoned(F.col("ts")))
    return odd.groupBy("instrument", text_shape(F.col("ts")).alias("shape")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.countDistinct("boreholeNumber").alias("boreholes"),
        F.min("ts").alias("example"),
    )


def coordinate_conflicts(clean: DataFrame) -> DataFrame:
    agg = clean.groupBy("boreholeNumber").agg(
        F.countDistinct("northing", "easting").alias("positions"),
        F.countDistinct("surfaceLevel").alias("surface_levels"),
        F.min("northing").alias("min_northing"), F.max("northing").alias("max_northing"),
        F.min("easting").alias("min_easting"), F.max("easting").alias("max_easting"),
        F.min("surfaceLevel").alias("min_surface_level"), F.max("surfaceLevel").alias("max_surface_level"),
    )
    return agg.where((F.col("positions") > 1) | (F.col("surface_levels") > 1))


def borehole_register(clean: DataFrame) -> DataFrame:
    """Usual position and surface level, instrument texts and volume per borehole.

    Modes are found by counting (borehole, value) pairs first, so no borehole's
    readings are ever gathered in one place.
    """
    pos = clean.groupBy("boreholeNumber", "northing", "easting").agg(F.count(F.lit(1)).alias("c"))
    pos = pos.groupBy("boreholeNumber").agg(
        F.max(F.struct("c", (-F.col("northing")).alias("nn"), (-F.col("easting")).alias("ne"))).alias("m"),
        F.sum("c").alias("readings"))
    pos = pos.select("boreholeNumber", (-F.col("m.nn")).alias("northing"), (-F.col("m.ne")).alias("easting"),
                     "readings")
    lvl = clean.groupBy("boreholeNumber", "surfaceLevel").agg(F.count(F.lit(1)).alias("c"))
    lvl = lvl.groupBy("boreholeNumber").agg(
        F.max(F.struct("c", (-F.col("surfaceLevel")).alias("ns"))).alias("m"))
    lvl = lvl.select("boreholeNumber", (-F.col("m.ns")).alias("surface_level"))
    ins = clean.select("boreholeNumber", "instrument").distinct().groupBy("boreholeNumber").agg(
        F.array_sort(F.collect_list("instrument")).alias("instruments"))
    return (pos.join(lvl, "boreholeNumber").join(ins, "boreholeNumber")
            .select("boreholeNumber", "northing", "easting", "surface_level", "instruments", "readings"))


def mixed_instrument_boreholes(clean: DataFrame) -> DataFrame:
    per_inst = clean.groupBy("boreholeNumber", "instrument").agg(
        F.count(F.lit(1)).alias("c"),
        F.min(F.struct("timestamp", "partition", "offset", "item_pos")).alias("first_pos"))
    agg = per_inst.groupBy("boreholeNumber").agg(
        F.array_sort(F.collect_list("instrument")).alias("instruments"),
        F.sum("c").alias("readings"),
        F.min_by("instrument", "first_pos").alias("first_instrument"))
    return agg.where(F.size("instruments") >= 2).select(
        "boreholeNumber", "instruments", F.col("readings").cast("long").alias("readings"), "first_instrument")


def envelope_count_mismatch(parsed: DataFrame) -> DataFrame:
    env = F.col("_env")
    count = F.when(env["items"].isNull(), F.lit(0)).otherwise(F.size(env["items"])).cast("int")
    cond = F.col("parsed") & env["instruments"].isNotNull() & (env["instruments"] != count)
    rows = rows_where(parsed, cond, [
        F.col("partition"), F.col("offset"), env["instruments"].alias("instruments"), count.alias("item_count"),
        env["units"].alias("units"), env["timezone"].alias("timezone")])
    return rows.select(
        "partition", "offset", "instruments", "item_count",
        (F.col("instruments") - F.col("item_count")).cast("int").alias("diff"), "units", "timezone")


def unknown_item_fields(parsed: DataFrame, known: Sequence[str] = ITEM_FIELD_NAMES) -> DataFrame:
    """Member names of item objects that the fixed schema does not know.

    Items are re-read as raw JSON text (only for parsed messages) and their
    member names listed with ``json_object_keys``.
    """
    raw = F.from_json(F.col("_text"), "struct<items:array<string>>")["items"]
    items = parsed.where(F.col("parsed")).select(
        "partition", "offset", F.explode(raw).alias("item"))
    names = items.where(F.col("item").isNotNull()).select(
        "partition", "offset", F.explode(F.array_distinct(F.json_object_keys("item"))).alias("field_name"))
    return names.where(~F.col("field_name").isin(list(known))).groupBy("field_name").agg(
        F.count(F.lit(1)).alias("items"),
        F.countDistinct("partition", "offset").alias("messages"))


def clean_item_count(env: Column) -> Column:
    """Number of items of a typed envelope that pass cleaning, without exploding."""
    def ok(i: Column) -> Column:
        cond = F.lit(True)
        for f in ITEM_FIELD_NAMES:
            cond = cond & i[f].isNotNull()
        cond = cond & ~F.isnan(i["surface_level"]) & ~F.isnan(i["reading"])
        return cond & (i["borehole_number"] != "") & (i["instrument"] != "") & (i["timestamp"] != "")
    return F.coalesce(F.size(F.filter(env["items"], lambda i: i.isNotNull() & ok(i))), F.lit(0))


def ingest_volume_hourly(parsed: DataFrame) -> DataFrame:
    """Messages, bytes, parsed envelopes and clean items per broker hour and partition."""
    per_msg = parsed.select(
        F.date_trunc("hour", "timestamp").alias("hour"), "partition",
        F.coalesce(F.octet_length("value"), F.lit(0)).cast("long").alias("bytes"),
        F.col("parsed").cast("long").alias("parsed"),
        F.when(F.col("parsed"), clean_item_count(F.col("_env"))).otherwise(F.lit(0)).cast("long").alias("items"),
    )
    return per_msg.groupBy("hour", "partition").agg(
        F.count(F.lit(1)).alias("messages"), F.sum("bytes").alias("bytes"),
        F.sum("parsed").alias("parsed"), F.sum("items").alias("clean_items"))


def duplicate_messages(log: DataFrame) -> DataFrame:
    """Messages whose bytes occur more than once, with every copy's position.

    Copies are grouped on a SHA-256 digest and the length instead of the
    payload, so the shuffle moves a few dozen bytes per message.
    """
    keyed = log.where(F.col("value").isNotNull()).select(
        F.sha2(F.col("value"), 256).alias("digest"),
        F.octet_length("value").cast("int").alias("bytes"),
        F.struct("timestamp", "partition", "offset").alias("pos"))
    agg = keyed.groupBy("digest", "bytes").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("pos").alias("first"),
        F.array_sort(F.collect_list(F.struct(F.col("pos.partition").alias("p"),
                                             F.col("pos.offset").alias("o")))).alias("all"))
    return agg.where(F.col("copies") >= 2).select(
        F.col("first.partition").alias("first_partition"), F.col("first.offset").alias("first_offset"),
        "copies",
        F.transform("all", lambda x: F.concat(x["p"].cast("string"), F.lit(":"), x["o"].cast("string")))
        .alias("positions"),
        "bytes")
