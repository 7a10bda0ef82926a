"""Reading the service's tables from a folder of Parquet files.

Every job takes the folder as an argument.  A table ``name`` lives at
``<root>/<name>.parquet`` (a file or a folder of part files).  Parquet keeps
scans columnar: Catalyst prunes unread columns and pushes filters into the
reader, so jobs never select more than they use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

MONITORING_LOG = "monitoring_log"
LANDED_FILES = "landed_files"
FEED_ENDPOINTS = "feed_endpoints"
FEED_RESPONSES = "feed_responses"
RECORD_HISTORY = "record_history"
INSTRUMENT_MESSAGES = "instrument_messages"
TRIGGER_LIMITS = "trigger_limits"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Batch read of one table."""
    return spark.read.parquet(table_path(root, name))


def monitoring_log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, MONITORING_LOG)


def record_history(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, RECORD_HISTORY)


def trigger_limits(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, TRIGGER_LIMITS)


def landed_files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, LANDED_FILES)


def feed_endpoints(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, FEED_ENDPOINTS)


def feed_responses(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, FEED_RESPONSES)


def instrument_messages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, INSTRUMENT_MESSAGES)


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(hpath).isDirectory()


def read_table_stream(spark: SparkSession, root: str, name: str, schema,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream a table's files: new files become new micro-batches.

    A table stored as a single file is streamed from its folder with a file
    name filter, since a file stream source needs a folder.
    """
    path = table_path(root, name)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if _is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)
