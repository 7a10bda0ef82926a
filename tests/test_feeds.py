"""Feed fetching with an injected fetch function; the endpoints and pages are made up for the test."""

from __future__ import annotations

import json

from strata.sources import feeds

PAGES = {
    "https://feed.test/a?page=1": (200, {"Link": '<https://feed.test/a?page=2>; rel="next"'}, '{"items": [1]}'),
    "https://feed.test/a?page=2": (200, {"link": '<https://feed.test/a?page=3>; rel=next'}, '{"items": [2]}'),
    "https://feed.test/a?page=3": (200, {}, '{"items": [3]}'),
    "https://feed.test/b?page=1": (200, {"Link": '<https://feed.test/b?page=1>; rel="next"'}, '{"items": []}'),
}


def fake_fetch(url, timeout):
    if url not in PAGES:
        raise OSError("unreachable")
    return PAGES[url]


def endpoints(spark):
    return spark.createDataFrame(
        [("a", "https://feed.test/a?page=1", True), ("b", "https://feed.test/b?page=1", True),
         ("c", "https://feed.test/c", True), ("d", "https://feed.test/d", False)],
        "feed string, url string, enabled boolean")


def test_next_links_are_followed_until_none(spark):
    rows = feeds.fetch_feed_pages(endpoints(spark), fake_fetch, interval=0).collect()
    by_feed = {}
    for r in rows:
        by_feed.setdefault(r.feed, []).append(r)
    assert [json.loads(r.body)["items"] for r in sorted(by_feed["a"], key=lambda r: r.page)] == [[1], [2], [3]]
    assert len(by_feed["b"]) == 1
    assert by_feed["c"][0].error.startswith("OSError") and by_feed["c"][0].body is None
    assert "d" not in by_feed


def test_landing_and_publishing(spark, tmp_path):
    pages = feeds.fetch_feed_pages(endpoints(spark), fake_fetch, interval=0, rounds=2).cache()
    feeds.land_pages(pages, str(tmp_path / "landing"))
    landed = spark.read.text(str(tmp_path / "landing")).collect()
    assert len(landed) == 8
    msgs = feeds.as_raw_messages(pages).collect()
    assert len(msgs) == 8 and {m.topic for m in msgs} == {"monitoring"} and all(m.key is None for m in msgs)


def test_next_links_may_be_relative():
    from strata.sources.feeds import next_page
    page = "https://feeds.example/wells?page=1"
    for link in ("?page=2", "/wells?page=2", "https://feeds.example/wells?page=2"):
        assert next_page(page, {"Link": f'<{link}>; rel="next"'}) == "https://feeds.example/wells?page=2"
    assert next_page(page, {}) is None


def test_next_links_among_other_relations():
    from strata.sources.feeds import next_link
    for header in ('<a>; rel="prev", <b>; title="older, by page"; rel="next"', '<a>; rel="last", <b>; rel=next',
                   '<b>;REL="Next"', '<a>; title="; rel=next"; rel="prev", <b>; rel="last next"'):
        assert next_link({"Link": header}) == "b"
    assert next_link({"Link": '<a>; title="next"; rel="prev"'}) is None


def test_recorded_pages_are_followed_in_every_poll(spark, sf001, tmp_path):
    from strata.plans.feeds import feed_fetch_landing, feed_producer_publish
    from strata.sources import tables
    answers = {(r.poll, r.url): r for r in tables.feed_responses(spark, sf001).collect()}
    endpoints = tables.feed_endpoints(spark, sf001).collect()

    def followed(only_enabled):
        for poll in {p for p, _ in answers}:
            for e in endpoints:
                url, seen = e.url if e.enabled or not only_enabled else None, set()
                while url and url not in seen:
                    seen.add(url)
                    r = answers.get((poll, url))
                    yield e.feed, poll, len(seen) - 1, url, r is not None and r.status < 300
                    url = feeds.next_page(url, {"Link": r.link}) if r and r.link else None

    for job, only_enabled in ((feed_fetch_landing, True), (feed_producer_publish, False)):
        got = [(r[0], r[1], r[2], r[3], r[-1]) for r in job(spark, sf001).collect()]
        assert sorted(got) == sorted(followed(only_enabled))
        assert sum(r[-1] for r in got) > 200

    pages = feeds.recorded_feed_pages(tables.feed_endpoints(spark, sf001), tables.feed_responses(spark, sf001),
                                      str(tmp_path / "pages"))
    feeds.land_pages(pages, str(tmp_path / "landing"))
    assert spark.read.text(str(tmp_path / "landing")).count() == pages.where("status < 300").count()


def test_landed_pages_are_found_by_the_landing_stream(spark, tmp_path):
    from strata.sources.landing import read_landing_stream
    pages = feeds.fetch_feed_pages(endpoints(spark), fake_fetch, interval=0)
    feeds.land_pages(pages, str(tmp_path / "landing"))
    query = read_landing_stream(spark, str(tmp_path / "landing")).writeStream.format("memory").queryName(
        "landed").trigger(availableNow=True).start()
    query.awaitTermination()
    got = [line for r in spark.table("landed").collect() for line in [(r.feed, v) for v in r.content.split("\n") if v]]
    assert sorted(got) == [("a", f'{{"items": [{i}]}}') for i in (1, 2, 3)] + [("b", '{"items": []}')]


def test_pages_of_a_failed_poll_wait_for_a_complete_one(spark, tmp_path):
    from helpers import BASE, envelope, item
    from strata.plans.feeds import process_polls
    work = str(tmp_path / "work")

    def poll(number, second_status):
        rows = [("a", number, 0, "u", 200, BASE, envelope([item(rd=10.0 * number)]), None),
                ("b", number, 0, "v", second_status, BASE, envelope([item(bh="BH-2", rd=float(number))]), None)]
        return process_polls(spark, spark.createDataFrame(rows, feeds.PAGE_SCHEMA), work).collect()

    assert poll(1, 503) == []
    assert sorted((r.run, r.boreholeNumber, r.reading) for r in poll(2, 200)) == [(2, "BH-2", 2.0), (2, "BH-4493", 15.0)]
    assert poll(3, 429) == []
    poll(4, 200)
    history = spark.read.parquet(f"{work}/history").collect()
    assert sorted((r.id, r.run, r.reading) for r in history) == [(1, 2, 2.0), (2, 2, 15.0), (3, 4, 4.0), (4, 4, 35.0)]
    assert sorted(p.name for p in (tmp_path / "work" / "archive").iterdir()) == [f"poll={i}" for i in (1, 2, 3, 4)]


def test_polls_that_are_processed_together_share_a_folder(spark, tmp_path):
    from helpers import BASE, envelope, item
    from strata.plans.feeds import process_polls
    rows = [("a", i, 0, "u", 503 if i in (2, 5, 6) else 200, BASE, envelope([item(rd=float(i))]), None) for i in range(1, 7)]
    rows += [("b", i, 0, "v", 200, BASE, envelope([item(bh="BH-2", rd=float(i))]), None) for i in range(1, 7)]
    got = process_polls(spark, spark.createDataFrame(rows, feeds.PAGE_SCHEMA), str(tmp_path)).collect()
    assert sorted((r.run, r.boreholeNumber, r.reading) for r in got) == [
        (1, "BH-2", 1.0), (1, "BH-4493", 1.0), (3, "BH-2", 2.5), (3, "BH-4493", 3.0), (4, "BH-2", 4.0), (4, "BH-4493", 4.0)]
    assert [p.name for p in (tmp_path / "archive").iterdir()] == ["poll=1"]
    assert sorted(p.name for p in (tmp_path / "landing").glob("poll=*")) == ["poll=5", "poll=6"]
