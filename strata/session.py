"""Session helpers.

Callers normally bring their own ``SparkSession``; ``build_session`` only
collects the settings the jobs rely on: UTC session time, adaptive query
execution with skew-join splitting, and Arrow for the pandas-backed steps.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "strata",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


_caller_root: str | None = None


def use_checkpoint_root(folder: str | None) -> None:
    """Name the folder to use when a session has no ``spark.checkpoint.dir``.

    For callers that own their environment, such as test runs; on a cluster set
    ``spark.checkpoint.dir`` to shared storage instead.
    """
    global _caller_root
    _caller_root = folder


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that cut lineage or keep stream checkpoints write below it; it must be
    reachable from every executor, so the library never picks a local folder
    itself.  The Spark context's checkpoint folder is pointed at it when not
    set yet.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir() or _caller_root
    if not root:
        raise ValueError("spark.checkpoint.dir is not set; point it at shared storage")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the checkpoint root."""
    import uuid
    return f"{checkpoint_root(spark)}/strata/{job}/{uuid.uuid4().hex}"


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Remove the shuffle files of each write within as soon as it ends.

    Otherwise they stay on the executors' disks until the driver happens to collect garbage, so
    a job of many written steps holds the shuffles of all of them.
    """
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, None)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)
