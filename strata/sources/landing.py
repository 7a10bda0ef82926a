"""The landing folder read as a stream of new files.

Each file becomes one row holding its whole text (``wholetext``), its path
relative to the landing folder's parent, its feed folder and its modification
time.  The stream's checkpoint remembers which files were read, so a rerun
over the same folder reads only new ones.  With an archive folder, Spark moves
each file there after its micro-batch has committed (it does so while
committing the following batch).
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# <feed>/<yyyy>/<mm>/<file> below the landing folder; Spark writes feed=<feed>/year=<yyyy>/month=<mm>.
LANDING_PATTERN = "*/*/*/*"


def read_landing_stream(spark: SparkSession, folder: str, archive_dir: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """``path, feed, modified, size, content`` of every new landed file."""
    reader = spark.readStream.format("text").option("wholetext", "true")
    if archive_dir:
        reader = reader.option("cleanSource", "archive").option("sourceArchiveDir", archive_dir)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    files = reader.load(f"{folder.rstrip('/')}/{LANDING_PATTERN}")
    base = re.escape(folder.rstrip("/").split("/")[-1])
    full = F.col("_metadata.file_path")
    return files.select(
        F.regexp_extract(full, f"({base}/[^/]+/[^/]+/[^/]+/[^/]+)$", 1).alias("path"),
        F.regexp_extract(full, r"/(?:feed=)?([^/]+)/(?:year=)?[0-9]{4}/(?:month=)?[0-9]{2}/[^/]+$", 1).alias("feed"),
        F.col("_metadata.file_modification_time").alias("modified"),
        F.col("_metadata.file_size").alias("size"),
        F.col("value").alias("content"))
