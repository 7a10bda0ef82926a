"""Shared inputs of the jobs: the raw log, clean and distinct readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.operators import readings as R
from strata.session import scratch_folder
from strata.sources import tables


def prepare(spark: SparkSession) -> None:
    """Jobs compute dates and hours in UTC, as all times of the service are."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def spread(df: DataFrame) -> DataFrame:
    """Give a scan at least as many partitions as the cluster has cores.

    JSON parsing is the heaviest per-row step; a table stored as a few large
    files would otherwise parse in a few tasks.  On large inputs the scan
    already has more partitions than cores and this does nothing.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def raw_log(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return spread(tables.monitoring_log(spark, root).select("partition", "offset", "timestamp", "value"))


def parsed_log(spark: SparkSession, root: str) -> DataFrame:
    return R.parse_messages(raw_log(spark, root))


def clean(spark: SparkSession, root: str) -> DataFrame:
    return R.clean_readings(raw_log(spark, root))


def distinct(spark: SparkSession, root: str) -> DataFrame:
    return R.distinct_readings(clean(spark, root))


def timed_distinct(spark: SparkSession, root: str) -> DataFrame:
    return R.timed_readings(distinct(spark, root))


def timed_clean(spark: SparkSession, root: str) -> DataFrame:
    return R.timed_readings(clean(spark, root))


def history(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return tables.record_history(spark, root)


def materialize(spark: SparkSession, df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once below the checkpoint folder and read it back.

    Jobs whose plan branches several times over the same input (ordered steps
    with boundary repairs, statistics joined back) would otherwise scan and
    parse the raw log once per branch.  The written table also cuts lineage,
    so a lost executor recomputes from it rather than from the log.
    """
    folder = scratch_folder(spark, job)
    df.write.mode("errorifexists").parquet(folder)
    return spark.read.parquet(folder)


def timed_distinct_table(spark: SparkSession, root: str, job: str) -> DataFrame:
    return materialize(spark, timed_distinct(spark, root), job)


def clean_table(spark: SparkSession, root: str, job: str) -> DataFrame:
    return materialize(spark, clean(spark, root), job)
