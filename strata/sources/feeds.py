"""Feed endpoints: following their pages over HTTP on the executors, or in recorded responses.

Each endpoint is one row of the feed register; ``mapInPandas`` spreads the
endpoints over tasks, so feeds are fetched in parallel and no response passes
through the driver.  A feed is followed page by page through RFC 5988
``Link: <...>; rel="next"`` headers until a page has none (a link seen before
also ends the feed).  Failures become rows with an error instead of failing
the job, so one unreachable feed does not stop the others.

The fetch function is injectable: ``fetch(url, timeout) -> (status, headers,
body)``.  The default uses ``urllib`` with the register's timeout.

Recorded responses are followed with joins, one for each further page, so their
number is not bounded by what one task can hold.
"""

from __future__ import annotations

import re
import time
from collections.abc import Callable, Iterator
from datetime import datetime, timezone
from urllib.parse import urljoin

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from strata.operators.readings import clean_items, flatten_items, parse_messages
from strata.operators.series import bounded_broadcast
from strata.schemas import RAW_TOPIC
from strata.sources.history_store import balanced

Fetch = Callable[[str, float], tuple[int, dict, str]]

# Most feeds broadcast to the polls; a larger register is joined without.
MAX_BROADCAST_FEEDS = 100_000

PAGE_SCHEMA = ("feed string, round long, page int, url string, status int, fetched_at timestamp, "
               "body string, error string")
_PARAMETER = r'\s*;\s*([^\s=;,]+)\s*(?:=\s*("[^"]*"|[^\s";,]*))?'
_LINK = re.compile(rf"<([^>]*)>((?:{_PARAMETER})*)")


def http_fetch(url: str, timeout: float) -> tuple[int, dict, str]:
    """GET ``url``; returns status, headers and the body decoded as UTF-8."""
    import urllib.request
    with urllib.request.urlopen(url, timeout=timeout) as resp:
        return resp.status, dict(resp.headers.items()), resp.read().decode("utf-8", "replace")


def next_link(headers: dict) -> str | None:
    """Target of the ``rel="next"`` link of a response, if any."""
    for name, value in headers.items():
        if name.lower() == "link":
            for link in _LINK.finditer(value):
                relations = [v for k, v in re.findall(_PARAMETER, link.group(2)) if k.lower() == "rel"]
                if relations and "next" in relations[0].strip('"').lower().split():
                    return link.group(1)
    return None


def next_page(url: str, headers: dict) -> str | None:
    """Address of the page after ``url``; a link may be relative to it."""
    link = next_link(headers)
    return urljoin(url, link) if link else None


def _pages(fetch: Fetch, timeout: float, interval: float, rounds: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for feed, url in zip(pdf["feed"].tolist(), pdf["url"].tolist()):
                for rnd in range(rounds):
                    seen, page, current = set(), 0, url
                    while current and current not in seen:
                        seen.add(current)
                        now = datetime.now(timezone.utc)
                        try:
                            status, headers, body = fetch(current, timeout)
                            out.append((feed, rnd, page, current, status, now, body, None))
                            current = next_page(current, headers)
                        except Exception as exc:
                            out.append((feed, rnd, page, current, None, now, None, f"{type(exc).__name__}: {exc}"))
                            current = None
                        page += 1
                        if interval:
                            time.sleep(interval)
            yield pd.DataFrame(out, columns=[c.split()[0] for c in PAGE_SCHEMA.split(", ")])
    return run


def fetch_feed_pages(endpoints: DataFrame, fetch: Fetch = http_fetch, only_enabled: bool = True,
                     timeout: float = 100.0, interval: float = 0.01, rounds: int = 1) -> DataFrame:
    """One row per fetched page (or failed request) of every endpoint, ``rounds`` times.

    Endpoints are spread one per partition so slow feeds do not queue behind
    each other.
    """
    feeds = endpoints.where(F.col("enabled")) if only_enabled else endpoints
    feeds = feeds.select("feed", "url")
    feeds = feeds.repartition(F.col("feed"))
    return feeds.mapInPandas(_pages(fetch, timeout, interval, rounds), PAGE_SCHEMA)


@F.pandas_udf(StringType())
def _next_pages(url: pd.Series, link: pd.Series) -> pd.Series:
    return pd.Series([next_page(u, {"Link": v}) if v else None for u, v in zip(url, link)], dtype=object)


def recorded_feed_pages(endpoints: DataFrame, responses: DataFrame, folder: str,
                        only_enabled: bool = True) -> DataFrame:
    """One row per page (or unanswered request) of every endpoint in every recorded poll.

    ``responses`` has poll, url, requested, status, link and body.  Each round looks up the
    pages that the last one linked to, until no link leads to a page the feed has not had in
    that poll.  Only addresses and links take part in this; the bodies join once at the end.
    The pages are written below ``folder``, which must be new, and read back.
    """
    spark = responses.sparkSession
    feeds = endpoints.where(F.col("enabled")) if only_enabled else endpoints
    register = bounded_broadcast(feeds.select("feed", "url"), MAX_BROADCAST_FEEDS)
    asked = responses.select(F.col("poll").alias("round")).distinct().crossJoin(register)
    links = responses.select(F.col("poll").alias("round"), "url", "link")
    page, seen = 0, None
    while True:
        got = asked.join(links, ["round", "url"], "left").select("feed", "round", F.lit(page).alias("page"), "url", "link")
        got.write.parquet(f"{folder}/links/{page}")
        new = spark.read.schema("feed string, round long, page int, url string, link string").parquet(f"{folder}/links/{page}")
        had = new.select("feed", "round", "page", "url")
        seen = had if seen is None else seen.union(had)
        asked = new.where("link is not null").select("feed", "round", _next_pages("url", "link").alias("url")).where(
            "url is not null").join(seen, ["feed", "round", "url"], "left_anti")
        page += 1
        if asked.isEmpty():
            break
    answers = responses.select(F.col("poll").alias("round"), "url", "status", F.col("requested").alias("fetched_at"), "body")
    seen.join(answers, ["round", "url"], "left").select(
        "feed", "round", "page", "url", "status", "fetched_at", "body",
        F.when(F.col("status").isNull(), "no response").alias("error")).write.parquet(f"{folder}/pages")
    return spark.read.schema(PAGE_SCHEMA).parquet(f"{folder}/pages")


def answered(pages: DataFrame) -> DataFrame:
    """Pages with a successful response."""
    return pages.where(F.col("body").isNotNull() & (F.col("status") < 300))


def land_pages(pages: DataFrame, folder: str) -> None:
    """Write each successful response as one JSON line, in folders by feed and month of the request.

    Line breaks within a response stand between JSON tokens and become spaces.
    ``landing.read_landing_stream`` reads these folders.
    """
    lines = answered(pages).select(
        "feed", F.date_format("fetched_at", "yyyy").alias("year"), F.date_format("fetched_at", "MM").alias("month"),
        F.regexp_replace("body", r"[\r\n]+", " ").alias("body"))
    balanced(lines, ["feed", "year", "month"]).write.mode("append").partitionBy("feed", "year", "month").text(folder)


# Polls processed as a whole --------------------------------------------------

LANDED_SCHEMA = "feed string, page int, body string, round long, poll long"


def complete_polls(pages: DataFrame) -> DataFrame:
    """``poll, ok`` of each poll: whether the last request of each of its feeds was answered with status 200."""
    ends = pages.groupBy(F.col("round").alias("poll"), "feed").agg(
        F.max(F.struct("page", F.coalesce(F.col("status") == 200, F.lit(False)).alias("ok")))["ok"].alias("ok"))
    return ends.groupBy("poll").agg(F.min("ok").alias("ok"))


def land_polls(pages: DataFrame, folder: str) -> None:
    """Write the successful responses of each poll below ``poll=<number>``, with their place in it.

    All polls up to the last complete one are processed and retired together, so they share the
    folder of the first of them.  Only a poll that has to wait gets a folder of its own.
    """
    last = complete_polls(pages).where("ok").agg(F.max("poll")).first()[0]
    rows = answered(pages).select("feed", "page", "body", "round")
    first = None if last is None else rows.where(F.col("round") <= last).agg(F.min("round")).first()[0]
    if first is not None:
        rows = rows.withColumn("poll", F.when(F.col("round") <= last, first).otherwise(F.col("round")))
    else:
        rows = rows.withColumn("poll", F.col("round"))
    balanced(rows, ["poll"]).write.mode("append").partitionBy("poll").json(folder)


def landed_polls(spark: SparkSession, folder: str) -> DataFrame:
    """``feed, page, body, poll`` of all landed pages."""
    pages = spark.read.schema(LANDED_SCHEMA).json(folder)
    return pages.select("feed", "page", "body", F.coalesce("round", "poll").alias("poll"))


def released_polls(pages: DataFrame, landed: DataFrame) -> DataFrame:
    """``poll, run`` of the polls that can be processed: each waits for the first complete one from it on.

    Polls that are only ``landed`` were left waiting by earlier runs.  There is one row per poll,
    however many pages it has.
    """
    polls = complete_polls(pages).unionByName(
        landed.select("poll").distinct().withColumn("ok", F.lit(False))).groupBy("poll").agg(F.max("ok").alias("ok"))
    later = Window.orderBy("poll").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    return polls.withColumn("run", F.min(F.when(F.col("ok"), F.col("poll"))).over(later)).where(
        "run is not null").select("poll", "run")


def page_readings(landed: DataFrame) -> DataFrame:
    """Clean readings of landed pages, with (poll, feed, page, item_pos) to order them."""
    keep = ["run", "poll", "feed", "page"]
    return clean_items(flatten_items(parse_messages(landed.withColumnRenamed("body", "value"), keep), keep))


def retire_polls(spark: SparkSession, last: int, folder: str, archive: str) -> None:
    """Move the folders of all polls up to ``last``, the last complete one, from the landing folder to the archive."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    files = path(folder).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files.mkdirs(path(archive))
    for name in [f.getPath().getName() for f in files.listStatus(path(folder))]:
        if name.startswith("poll=") and int(name.removeprefix("poll=")) <= last:
            files.rename(path(f"{folder}/{name}"), path(f"{archive}/{name}"))


def as_raw_messages(pages: DataFrame) -> DataFrame:
    """Successful responses as unkeyed UTF-8 messages of the raw topic, all feeds in one."""
    return answered(pages).select(F.lit(RAW_TOPIC).alias("topic"), F.lit(None).cast("binary").alias("key"),
                     F.encode("body", "UTF-8").alias("value"), F.col("fetched_at").alias("timestamp"))
