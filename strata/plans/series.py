"""Time-series, limit and spatial jobs over the readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import analytics as A
from strata.operators import readings as R
from strata.operators import series as S
from strata.operators import spatial as P
from strata.operators import surroundings as N
from strata.plans import common as C
from strata.sources import tables


def borehole_latest_reading(spark: SparkSession, root: str) -> DataFrame:
    """Current value per borehole and instrument by reading time."""
    return S.latest_by_time(C.timed_distinct(spark, root))


def reading_gaps(spark: SparkSession, root: str, min_hours: float = 6.0) -> DataFrame:
    """Reporting gaps longer than six hours per borehole and instrument."""
    return S.reading_gaps(C.timed_distinct_table(spark, root, "reading-gaps"), min_hours)


def reading_rate_of_change(spark: SparkSession, root: str) -> DataFrame:
    """Change per day between consecutive readings."""
    return S.rate_of_change(C.timed_distinct_table(spark, root, "rate-of-change"))


def baseline_deviation(spark: SparkSession, root: str) -> DataFrame:
    """Change of every reading from its series' first reading."""
    return S.baseline_deviation(C.timed_distinct_table(spark, root, "baseline"))


def hourly_resample_interpolated(spark: SparkSession, root: str) -> DataFrame:
    """Each series on whole UTC hours by linear interpolation."""
    return S.hourly_resample(C.timed_distinct_table(spark, root, "resample"))


def borehole_trend_fit(spark: SparkSession, root: str) -> DataFrame:
    """Straight-line trend (per day) of each series."""
    return S.trend_fit(C.timed_distinct(spark, root))


def zscore_anomalies(spark: SparkSession, root: str, threshold: float = 4.0) -> DataFrame:
    """Readings more than four deviations from their series' mean."""
    return S.zscore_anomalies(C.materialize(spark, C.distinct(spark, root), "zscore"), threshold)


def sensor_drift_changepoints(spark: SparkSession, root: str) -> DataFrame:
    """Days whose mean level departs from the trailing week's level."""
    return S.drift_changepoints(C.timed_distinct(spark, root))


def limit_breach_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Readings outside trigger limits, one alert per breached limit."""
    alerts = S.limit_breaches(C.distinct(spark, root), tables.trigger_limits(spark, root))
    return alerts.select("boreholeNumber", "instrument", "surfaceLevel", "northing", "easting", "reading",
                         "ts", "limit_id", "level", "side", "lower_limit", "upper_limit")


def breach_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Runs of consecutive breaching readings per series and limit."""
    return S.breach_episodes(C.timed_distinct_table(spark, root, "breach-episodes"),
                             tables.trigger_limits(spark, root))


def time_to_limit_forecast(spark: SparkSession, root: str) -> DataFrame:
    """When each trending series reaches an alarm limit."""
    timed = C.timed_distinct_table(spark, root, "time-to-limit")
    return S.time_to_limit(S.trend_fit(timed), S.latest_by_time(timed), tables.trigger_limits(spark, root))


def neighbor_boreholes(spark: SparkSession, root: str, radius: int = 100) -> DataFrame:
    """Pairs of boreholes within 100 m, both orders."""
    register = C.materialize(spark, A.borehole_register(C.clean_table(spark, root, "neighbors")), "register")
    return P.pairs_within(register, radius)


def _register_and_readings(spark: SparkSession, root: str, job: str) -> tuple[DataFrame, DataFrame]:
    """The borehole register and the distinct readings with their time, from one pass over the log."""
    clean = C.clean_table(spark, root, job)
    readings = R.timed_readings(R.distinct_readings(clean))
    return C.materialize(spark, A.borehole_register(clean), "register"), C.materialize(spark, readings, job)


def settlement_groundwater_asof(spark: SparkSession, root: str, radius: int = 100, hours: int = 24) -> DataFrame:
    """Settlement readings beside the groundwater level of their time and place."""
    register, readings = _register_and_readings(spark, root, "groundwater")
    return N.latest_beside(readings, register, radius, hours=hours)


def corroborated_alarms(spark: SparkSession, root: str, radius: int = 100, hours: int = 1) -> DataFrame:
    """Breach episodes, and whether neighbouring boreholes breached the same level around then."""
    register, readings = _register_and_readings(spark, root, "corroborated")
    episodes = C.materialize(spark, S.breach_episodes(readings, tables.trigger_limits(spark, root)), "episodes")
    return N.corroborated(episodes, P.pairs_within(register, radius), register, hours)


def neighbor_series_correlation(spark: SparkSession, root: str, radius: int = 100, min_days: int = 10) -> DataFrame:
    """How closely the daily values of neighbouring boreholes move together."""
    register, readings = _register_and_readings(spark, root, "correlation")
    return N.series_correlation(readings, P.pairs_within(register, radius), min_days)


def borehole_alert_state(spark: SparkSession, root: str) -> DataFrame:
    """Alarm board: the current state of every borehole and limit that was ever breached."""
    readings = C.timed_distinct_table(spark, root, "alert-state")
    now = tables.monitoring_log(spark, root).agg(F.max("timestamp")).scalar()
    return S.alert_state(readings, tables.trigger_limits(spark, root), now)


def weekly_monitoring_report(spark: SparkSession, root: str) -> DataFrame:
    """Weekly closing readings, changes and worst limits breached."""
    return S.weekly_report(C.timed_distinct(spark, root), tables.trigger_limits(spark, root))


def borehole_site_components(spark: SparkSession, root: str, radius: int = 250) -> DataFrame:
    """Sites: connected groups of boreholes chained within 250 m."""
    register = C.materialize(spark, A.borehole_register(C.clean_table(spark, root, "sites")), "register")
    return P.connected_sites(spark, register, radius)
