"""Per-instrument time series: latest values, gaps, rates, baselines, trends,
resampling, anomalies and limit alerts.

Series are keyed by (boreholeNumber, instrument) and ordered by the parsed
reading time ``t``.  Ordered steps go through the bucketed operators of
``operators.ordered``; per-key statistics are aggregates joined back, which
adaptive execution broadcasts when they are small and splits when a key is hot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.timeparse import days_since_trend_epoch, seconds_between
from strata.operators.analytics import PAIR, finite_readings
from strata.operators.ordered import previous_values, run_numbers, time_bucket

HOUR_US = 3_600_000_000


def latest_by_time(timed: DataFrame) -> DataFrame:
    """Reading with the greatest ``t`` per pair; ties go to the greatest reading,
    then surface level, northing and easting."""
    best = F.max(F.struct("t", "reading", "surfaceLevel", "northing", "easting", "ts")).alias("m")
    return timed.groupBy(*PAIR).agg(best).select(
        *PAIR, "m.surfaceLevel", "m.northing", "m.easting", "m.reading", "m.ts", "m.t")


def reading_gaps(timed: DataFrame, min_hours: float = 6.0, bucket_seconds: int = 3600) -> DataFrame:
    """Consecutive distinct reading times of a pair more than ``min_hours`` apart."""
    times = timed.select(*PAIR, "t").distinct()
    prev = previous_values(times, PAIR, ["t"], ["t"], time_bucket(F.col("t"), bucket_seconds))
    hours = seconds_between(F.col("t"), F.col("prev_t")) / F.lit(3600.0)
    return prev.where(F.col("prev_t").isNotNull()).select(
        *PAIR, F.col("prev_t").alias("gap_start"), F.col("t").alias("gap_end"), hours.alias("gap_hours")
    ).where(F.col("gap_hours") > F.lit(min_hours))


def rate_of_change(timed: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """Change between consecutive readings of a pair, ordered by time then reading."""
    points = timed.select(*PAIR, "t", "reading").distinct()
    prev = previous_values(points, PAIR, ["t", "reading"], ["t", "reading"],
                           time_bucket(F.col("t"), bucket_seconds))
    hours = seconds_between(F.col("t"), F.col("prev_t")) / F.lit(3600.0)
    delta = F.col("reading") - F.col("prev_reading")
    return prev.where(F.col("prev_t").isNotNull()).select(
        *PAIR, "t", "reading", "prev_t", "prev_reading", delta.alias("delta"), hours.alias("hours"),
    ).withColumn("rate_per_day", F.when(F.col("hours") != 0, F.col("delta") / F.col("hours") * F.lit(24.0)))


def baseline_deviation(timed: DataFrame) -> DataFrame:
    """Change of every reading from its pair's first reading by time (ties: least reading)."""
    points = timed.select(*PAIR, "t", "reading").distinct()
    base = points.groupBy(*PAIR).agg(F.min(F.struct("t", "reading")).alias("b")).select(
        *PAIR, F.col("b.t").alias("baseline_t"), F.col("b.reading").alias("baseline_reading"))
    return points.join(base, PAIR).select(
        *PAIR, "t", "reading", "baseline_t", "baseline_reading",
        (F.col("reading") - F.col("baseline_reading")).alias("deviation"))


def hourly_resample(timed: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """Each pair's series on whole UTC hours by linear interpolation in time.

    Readings sharing a time are averaged first.  Every grid hour lies on a
    reading or strictly inside one segment between consecutive readings, so
    segments expand into their own hours and no series is gathered in one task.
    """
    points = finite_readings(timed).groupBy(*PAIR, "t").agg(F.avg("reading").alias("v"))
    seg = previous_values(points, PAIR, ["t"], ["t", "v"], time_bucket(F.col("t"), bucket_seconds))
    us, prev_us = F.unix_micros("t"), F.unix_micros("prev_t")
    on_hour = points.where(F.unix_micros("t") % HOUR_US == 0).select(
        *PAIR, F.col("t").alias("h"), F.col("v").alias("value"))
    first_h = (F.floor(prev_us / F.lit(HOUR_US)) + 1) * HOUR_US
    last_h = (F.ceil(us / F.lit(HOUR_US)) - 1) * HOUR_US
    inner = seg.where(F.col("prev_t").isNotNull()).select(
        *PAIR, "t", "v", "prev_t", "prev_v", first_h.cast("long").alias("h0"), last_h.cast("long").alias("h1"))
    inner = inner.where(F.col("h0") <= F.col("h1")).select(
        *PAIR, "t", "v", "prev_t", "prev_v",
        F.explode(F.sequence("h0", "h1", F.lit(HOUR_US))).alias("h_us"))
    frac = (F.col("h_us") - F.unix_micros("prev_t")).cast("double") / (
        F.unix_micros("t") - F.unix_micros("prev_t")).cast("double")
    interp = inner.select(
        *PAIR, F.timestamp_micros("h_us").alias("h"),
        (F.col("prev_v") + (F.col("v") - F.col("prev_v")) * frac).alias("value"))
    return on_hour.unionByName(interp)


def trend_fit(timed: DataFrame) -> DataFrame:
    """Least-squares line of reading against days since 2025-03-01 per pair."""
    pts = finite_readings(timed).withColumn("x", days_since_trend_epoch(F.col("t")))
    agg = pts.groupBy(*PAIR).agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_slope("reading", "x").alias("slope_per_day"),
        F.regr_intercept("reading", "x").alias("intercept"),
        F.regr_r2("reading", "x").alias("_r2"),
        F.min("x").alias("_x0"), F.max("x").alias("_x1"),
        F.min("reading").alias("_y0"), F.max("reading").alias("_y1"),
    )
    return agg.where((F.col("n") >= 3) & (F.col("_x0") < F.col("_x1"))).select(
        *PAIR, "n", "slope_per_day", "intercept",
        F.when(F.col("_y0") != F.col("_y1"), F.col("_r2")).alias("r2"))


def zscore_anomalies(distinct_rows: DataFrame, threshold: float = 4.0) -> DataFrame:
    """Readings more than ``threshold`` sample deviations from their pair's mean."""
    rows = finite_readings(distinct_rows)
    stats = rows.groupBy(*PAIR).agg(
        F.avg("reading").alias("mean_reading"), F.stddev_samp("reading").alias("stddev_reading"),
        F.count(F.lit(1)).alias("_n"))
    stats = stats.where((F.col("_n") >= 3) & (F.col("stddev_reading") > 0)).drop("_n")
    joined = rows.join(stats, PAIR)
    return joined.where(
        F.abs(F.col("reading") - F.col("mean_reading")) > F.lit(threshold) * F.col("stddev_reading")
    ).select(*PAIR, "surfaceLevel", "northing", "easting", "reading", "ts", "mean_reading", "stddev_reading",
             ((F.col("reading") - F.col("mean_reading")) / F.col("stddev_reading")).alias("z"))


def drift_changepoints(timed: DataFrame, lookback_days: int = 7, threshold: float = 4.0,
                       min_readings: int = 3) -> DataFrame:
    """Level shifts: days whose mean departs from the trailing days' mean.

    Daily means per pair are compared with the mean and spread of the previous
    ``lookback_days`` days that had readings.  A day is flagged when the shift
    exceeds ``threshold`` times the trailing spread (or any shift when the
    trailing days were flat).  The window runs over one row per pair and day,
    so its size follows the time span, not the volume.
    """
    daily = finite_readings(timed).groupBy(*PAIR, F.to_date("t").alias("day")).agg(
        F.count(F.lit(1)).alias("readings"), F.avg("reading").alias("day_mean"),
        (F.var_pop("reading") * F.count(F.lit(1))).alias("_m2"))
    trailing = Window.partitionBy(*PAIR).orderBy("day").rowsBetween(-lookback_days, -1)
    days = F.collect_list(F.struct(F.col("readings").cast("double").alias("n"), F.col("day_mean").alias("mean"),
                                   F.col("_m2").alias("m2"))).over(trailing)

    def chan(acc, x):
        # Pairwise update of count, mean and sum of squared deviations (Chan et al.).
        n = acc["n"] + x["n"]
        delta = x["mean"] - acc["mean"]
        return F.struct(n.alias("n"), (acc["mean"] + delta * x["n"] / n).alias("mean"),
                        (acc["m2"] + x["m2"] + delta * delta * acc["n"] * x["n"] / n).alias("m2"))
    zero = F.struct(F.lit(0.0).alias("n"), F.lit(0.0).alias("mean"), F.lit(0.0).alias("m2"))
    base = F.aggregate(days, zero, chan)
    with_base = daily.select(*PAIR, "day", "readings", "day_mean", base.alias("_b")).select(
        *PAIR, "day", "readings", "day_mean", F.col("_b.n").cast("long").alias("baseline_readings"),
        F.col("_b.mean").alias("baseline_mean"),
        F.sqrt(F.try_divide(F.col("_b.m2"), F.col("_b.n"))).alias("baseline_sd"))
    shift = F.col("day_mean") - F.col("baseline_mean")
    flagged = with_base.where(
        (F.col("baseline_readings") >= min_readings) & (F.col("readings") >= 1)).select(
        *PAIR, "day", "readings", "day_mean", "baseline_mean", "baseline_sd", shift.alias("shift"),
        F.when(F.col("baseline_sd") > 0, shift / F.col("baseline_sd")).alias("score"))
    return flagged.where(
        (F.col("score").isNotNull() & (F.abs("score") > F.lit(threshold)))
        | (F.col("score").isNull() & (F.col("shift") != 0)))


# Limits --------------------------------------------------------------------

# Most limit rows broadcast to every task; larger limit tables are shuffle-joined.
MAX_BROADCAST_LIMITS = 100_000


def applicable_limits(readings: DataFrame, limits: DataFrame) -> DataFrame:
    """Pairs (reading, limit) where the limit's type matches and its borehole is
    unset or the reading's.  The limits table is a configuration table; it is
    broadcast after its row count is checked against ``MAX_BROADCAST_LIMITS``."""
    lim = limits.select(
        F.col("limit_id"), F.col("instrument").alias("_l_instrument"),
        F.col("boreholenumber").alias("_l_borehole"), "level", "lower_limit", "upper_limit")
    joined = readings.join(bounded_broadcast(lim, MAX_BROADCAST_LIMITS),
                           readings["instrument"] == lim["_l_instrument"])
    return joined.where(F.col("_l_borehole").isNull() | (F.col("_l_borehole") == F.col("boreholeNumber"))
                        ).drop("_l_instrument", "_l_borehole")


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df`` as is.

    The count runs on the (small) side itself, so the decision rests on its
    actual size rather than on an estimate.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def breach_side() -> Column:
    low = F.col("lower_limit").isNotNull() & (F.col("reading") < F.col("lower_limit"))
    high = F.col("upper_limit").isNotNull() & (F.col("reading") > F.col("upper_limit"))
    return F.when(low, F.lit("low")).when(high, F.lit("high"))


def limit_breaches(readings: DataFrame, limits: DataFrame) -> DataFrame:
    """One alert per (reading, breached limit); a reading may breach several levels."""
    return applicable_limits(readings, limits).withColumn("side", breach_side()).where(
        F.col("side").isNotNull())


def _numbered_breaches(timed: DataFrame, limits: DataFrame, bucket_seconds: int) -> DataFrame:
    """Readings under each applicable limit, with ``_breach``, ``_excess`` and ``_episode``: the
    number of breaching runs of the pair and limit that have begun so far."""
    rows = applicable_limits(timed, limits).withColumn("_breach", breach_side().isNotNull())
    excess = F.greatest(F.col("lower_limit") - F.col("reading"), F.col("reading") - F.col("upper_limit"))
    rows = rows.withColumn("_excess", excess)
    bucket = time_bucket(F.col("t"), bucket_seconds)

    def starts(cur, prev):
        return cur["_breach"] & (prev.isNull() | ~prev["_breach"])
    return run_numbers(rows, PAIR + ["limit_id"], ["t", "reading"], ["_breach"], starts, bucket, "_episode")


def breach_episodes(timed: DataFrame, limits: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """Maximal runs of consecutive breaching readings per pair and limit."""
    keys = PAIR + ["limit_id"]
    return _numbered_breaches(timed, limits, bucket_seconds).where(F.col("_breach")).groupBy(*keys, "_episode").agg(
        F.first("level").alias("level"),
        F.min("t").alias("start_t"), F.max("t").alias("end_t"),
        F.count(F.lit(1)).alias("readings"), F.max("_excess").alias("peak_excess"),
    ).select(*keys, "level", "start_t", "end_t", "readings", "peak_excess")


def alert_state(timed: DataFrame, limits: DataFrame, now: Column, bucket_seconds: int = 3600) -> DataFrame:
    """The last breach episode of each pair and limit: still active, or cleared and since when.

    The readings that follow an episode share its number up to the next one, so the earliest of
    them is the one that cleared it.  ``now`` is the time up to which an active state has lasted.
    """
    keys = PAIR + ["limit_id"]
    breach = F.col("_breach")
    episodes = _numbered_breaches(timed, limits, bucket_seconds).where(F.col("_episode") > 0).groupBy(
        *keys, "_episode").agg(
        F.first("level").alias("level"), F.min(F.when(breach, F.col("t"))).alias("entered"),
        F.min(F.when(~breach, F.col("t"))).alias("cleared"), F.max(F.when(breach, F.col("_excess"))).alias("peak_excess"))
    last = episodes.groupBy(*keys).agg(
        F.max_by(F.struct("level", "entered", "cleared", "peak_excess"), "_episode").alias("s"),
        F.max("_episode").alias("episodes"))
    since = F.coalesce("s.cleared", "s.entered")
    return last.select(
        *keys, "s.level", F.when(F.col("s.cleared").isNull(), F.lit("active")).otherwise(F.lit("cleared")).alias("state"),
        "s.entered", "s.cleared", (seconds_between(now, since) / F.lit(3600.0)).alias("hours_in_state"), "episodes",
        "s.peak_excess")


# Levels of limits that reports rank, the least serious first.
LEVELS = ("review", "alert", "alarm")


def weekly_report(timed: DataFrame, limits: DataFrame) -> DataFrame:
    """Each pair's weeks (from Monday): range, closing reading, changes and worst level breached.

    Readings shrink to one summary per pair and week before anything is compared.  A week breaches
    a limit exactly when its least or greatest reading does, so limits meet summaries only.
    """
    week = F.to_date(F.date_trunc("week", "t")).alias("week")
    weeks = finite_readings(timed).groupBy(*PAIR, week).agg(
        F.count(F.lit(1)).alias("readings"), F.min("reading").alias("min_reading"), F.max("reading").alias("max_reading"),
        F.max(F.struct("t", "reading")).alias("_last"), F.min(F.struct("t", "reading")).alias("_first"))
    series = Window.partitionBy(*PAIR)
    closing = F.col("_last.reading")
    weeks = weeks.select(
        *PAIR, "week", "readings", "min_reading", "max_reading", closing.alias("closing_reading"),
        (closing - F.lag(closing).over(series.orderBy("week"))).alias("change_week"),
        (closing - F.min("_first").over(series)["reading"]).alias("change_total"))
    rank = F.array_position(F.array(*map(F.lit, LEVELS)), F.col("level"))
    worst = applicable_limits(weeks, limits).where(
        (F.col("min_reading") < F.col("lower_limit")) | (F.col("max_reading") > F.col("upper_limit"))).groupBy(
        *PAIR, "week").agg(F.max(rank).alias("_rank"))
    level = F.get(F.array(*map(F.lit, LEVELS)), (F.col("_rank") - 1).cast("int"))
    return weeks.join(worst, [*PAIR, "week"], "left").withColumn("worst_level", F.when(F.col("_rank") > 0, level)).drop("_rank")


def time_to_limit(trend: DataFrame, latest: DataFrame, limits: DataFrame) -> DataFrame:
    """When each fitted trend reaches an applicable alarm limit, if ahead of the last reading."""
    alarms = limits.where(F.col("level") == "alarm")
    last = latest.select(*PAIR, days_since_trend_epoch(F.col("t")).alias("last_x"))
    fits = trend.join(last, PAIR)
    cand = applicable_limits(fits, alarms)
    high = cand.where((F.col("slope_per_day") > 0) & F.col("upper_limit").isNotNull()).select(
        *PAIR, "limit_id", F.lit("high").alias("side"),
        ((F.col("upper_limit") - F.col("intercept")) / F.col("slope_per_day")).alias("crossing_days"), "last_x")
    low = cand.where((F.col("slope_per_day") < 0) & F.col("lower_limit").isNotNull()).select(
        *PAIR, "limit_id", F.lit("low").alias("side"),
        ((F.col("lower_limit") - F.col("intercept")) / F.col("slope_per_day")).alias("crossing_days"), "last_x")
    both = high.unionByName(low)
    return both.where(F.col("crossing_days") > F.col("last_x")).select(
        *PAIR, "limit_id", "side", "crossing_days",
        (F.col("crossing_days") - F.col("last_x")).alias("days_ahead"))
