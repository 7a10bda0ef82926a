"""Writing the history table and its exports as files.

File sinks here are idempotent: a job writes into its own folder, and Spark's
commit protocol publishes a folder only when every task has succeeded, so a
retried job either finds nothing or replaces its own partial output.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_json_lines(export: DataFrame, folder: str) -> None:
    """Write ``(id, json)`` rows as JSON Lines text files, one object per line."""
    export.select("json").write.mode("overwrite").text(folder)


def read_json_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read an export back as ``(id, json)``."""
    lines = spark.read.text(folder)
    # from_json accepts the bare Infinity tokens of the export; get_json_object does not.
    return lines.select(F.from_json("value", "struct<pk:bigint>")["pk"].alias("id"),
                        F.col("value").alias("json"))


def replace_table(rows: DataFrame, folder: str) -> None:
    """Write a whole table to a new folder in one commit; readers switch to it
    once the commit marker exists."""
    rows.write.mode("errorifexists").parquet(folder)


def write_partitioned(rows: DataFrame, folder: str, by: Sequence[str], mode: str = "errorifexists") -> None:
    """Write rows partitioned by ``by`` so scans can skip partitions."""
    balanced(rows, by).write.mode(mode).partitionBy(*by).parquet(folder)


def balanced(rows: DataFrame, by: Sequence[str]) -> DataFrame:
    """Cluster rows on ``by`` before a partitioned write, into tasks of about equal size.

    Adaptive execution splits a large partition (a busy instrument's month) over as many tasks as
    its size asks for and puts small ones together, so files are neither few and huge nor tiny.
    """
    return rows.hint("rebalance", *by)


def batch_folder(table: str, writer: str, batch_id: int) -> str:
    """Where one writer's batch lies in a table that several may append to.

    ``writer`` names a stream by its query id, which stays the same when the stream
    restarts from its checkpoint and is new with a new checkpoint.
    """
    return f"{table.rstrip('/')}/query={writer}/batch={batch_id}"


def append_batch(rows: DataFrame, table: str, batch_id: int, writer: str) -> str:
    """Append one batch of history rows in its own folder, and return that.

    The batch's folder is overwritten as a whole, so a retried batch replaces its own
    earlier attempt instead of appending twice; other batches and the batches of other
    writers are never touched.
    """
    folder = batch_folder(table, writer, batch_id)
    rows.write.mode("overwrite").parquet(folder)
    return folder


def history_max_id(spark: SparkSession, table: str) -> int:
    """Largest id in a history table folder, 0 when it does not exist yet."""
    try:
        value = spark.read.parquet(table).agg(F.max("id")).first()[0]
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return 0
        raise
    return int(value or 0)
