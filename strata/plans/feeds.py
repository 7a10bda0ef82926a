"""Feed jobs: land every page of the enabled feeds, or publish polled pages to the raw topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import fold as FO
from strata.operators import history as H
from strata.plans import common as C
from strata.schemas import READING_COLUMNS
from strata.session import scratch_folder
from strata.sources import feeds, history_store, tables, topics
from strata.sources.history_store import history_max_id

LOG_COLUMNS = ["feed", "round", "page", "url", "status", "fetched_at", "error"]


def _pages(spark: SparkSession, root: str, folder: str, fetch: feeds.Fetch | None, **how) -> DataFrame:
    """Pages of the feeds, from the recorded responses or, with ``fetch``, from the endpoints themselves.

    Fetching is not repeatable, so the pages are written once and read back.
    """
    endpoints = tables.feed_endpoints(spark, root)
    if fetch is None:
        return feeds.recorded_feed_pages(endpoints, tables.feed_responses(spark, root), folder, how["only_enabled"])
    feeds.fetch_feed_pages(endpoints, fetch, **how).write.mode("errorifexists").parquet(folder)
    return spark.read.parquet(folder)


def feed_fetch_landing(spark: SparkSession, root: str, fetch: feeds.Fetch | None = None,
                       timeout: float = 100.0) -> DataFrame:
    """Follow each enabled feed page by page and land the responses as JSON Lines per feed.

    Pages come from the recorded responses of all polls, or from one request round with
    ``fetch`` (such as ``feeds.http_fetch``) if it is given.
    Returns the fetch log: one row per request with its status or error and
    whether its body was landed.
    """
    C.prepare(spark)
    work = scratch_folder(spark, "feed-landing")
    pages = _pages(spark, root, f"{work}/pages", fetch, only_enabled=True, timeout=timeout)
    feeds.land_pages(pages, f"{work}/landing")
    landed = F.col("body").isNotNull() & (F.col("status") < 300)
    return pages.select(*LOG_COLUMNS, F.coalesce(landed, F.lit(False)).alias("landed"))


def feed_producer_publish(spark: SparkSession, root: str, fetch: feeds.Fetch | None = None,
                          rounds: int = 3, timeout: float = 100.0) -> DataFrame:
    """Publish each response of every feed endpoint, unkeyed, as UTF-8 JSON to the raw topic.

    Responses are the recorded ones of all polls, or those of ``rounds`` polls with ``fetch``
    if it is given.  Returns the poll log with a published flag.
    """
    C.prepare(spark)
    work = scratch_folder(spark, "feed-producer")
    pages = _pages(spark, root, f"{work}/pages", fetch, only_enabled=False, timeout=timeout, rounds=rounds)
    topics.write_by_topic(feeds.as_raw_messages(pages), f"{work}/topic")
    published = F.col("body").isNotNull() & (F.col("status") < 300)
    return pages.select(*LOG_COLUMNS, F.coalesce(published, F.lit(False)).alias("published"))


def process_polls(spark: SparkSession, pages: DataFrame, work: str) -> DataFrame:
    """Land the pages of one or more polls, and merge those that are ready into the history table.

    A run takes all waiting polls up to a complete one, merges their readings per borehole and
    appends the result to ``work``/history; no merged state passes from run to run.  The pages
    of a poll in which a feed failed stay in ``work``/landing until a later poll is complete.  Pages move to
    ``work``/archive only after their rows are written.  Returns the appended rows with their run.
    """
    landing, history = f"{work}/landing", f"{work}/history"
    feeds.land_polls(pages, landing)
    landed = feeds.landed_polls(spark, landing)
    released = C.materialize(spark, feeds.released_polls(pages, landed), "released-polls")
    readings = feeds.page_readings(landed.join(released, "poll"))
    merged = FO.midpoint_fold(readings, ["run", "boreholeNumber"], ["poll", "feed", "page", "item_pos"], F.col("poll"))
    merged = C.materialize(spark, merged, "merged-polls")
    rows = H.index_rows(merged.sort("run", "boreholeNumber"), history_max_id(spark, history))
    last = released.agg(F.max("run")).first()[0]
    if last is None:
        return merged.withColumn("id", F.lit(None).cast("long"))
    appended = history_store.append_batch(rows, history, last, "feeds")
    feeds.retire_polls(spark, last, landing, f"{work}/archive")
    return spark.read.schema(rows.schema).parquet(appended)


def cloud_feed_job(spark: SparkSession, root: str) -> DataFrame:
    """All recorded polls fetched, landed, merged per borehole into history and retired, run by run."""
    C.prepare(spark)
    work = scratch_folder(spark, "cloud-feeds")
    pages = _pages(spark, root, f"{work}/pages", None, only_enabled=True)
    return process_polls(spark, pages, work).select(F.col("run").alias("poll"), *READING_COLUMNS)
