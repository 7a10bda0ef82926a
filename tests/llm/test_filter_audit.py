"""The filter audit against a plain count over all orders; texts are made up for the test."""

import random
import re
from itertools import permutations

import pytest

from strata.llm import filter_audit


def failed(text: str) -> set[str]:
    words = re.findall("[^\x20\x09-\x0D]+", text)
    out = {"A"} if len(words) < 100 else set()
    out |= {"B"} if 100 * len(set(words)) < 80 * len(words) else set()
    out |= {"C"} if 100 * len(re.findall("[A-Z]", text)) > 10 * len(text) else set()
    return out | ({"D"} if re.search("[#$%&*|]", text) else set())


def by_hand(docs: list, labels: dict) -> dict:
    """Counts of every part, order and step, document by document."""
    fails = [failed(t or "") | ({"E"} if i is not None and any(j is not None and j < i and (u or "") == (t or "")
                                                             for j, u, _ in docs) else set()) for i, t, _ in docs]
    removed_by: dict = {}
    out = {}
    for part in {lang or "" for _, _, lang in docs}:
        own = [(f, labels.get(i, (None, None))) for (i, _, lang), f in zip(docs, fails) if (lang or "") == part]
        for order in permutations("ABCDE"):
            left = own
            for step, name in enumerate(order, 1):
                here = [d for d in left if name in d[0]]
                left = [d for d in left if name not in d[0]]
                removed_by[part, name] = removed_by.get((part, name), 0) + len(here)
                out[part, "".join(order), step] = [
                    len(left), len(here), sum(name in f for f, _ in own) - len(here),
                    sum(f == {name} for f, _ in own), sum(m[0] == 1 for _, m in here), sum(m[1] == 1 for _, m in here)]
    return {k: (*v, removed_by[k[0], k[1][k[2] - 1]]) for k, v in out.items()}


@pytest.fixture(scope="module")
def documents() -> list:
    rnd = random.Random(5)
    texts = [None, "", " \n\t", "SHOUT", "a#b", "é" * 9 + "A", " ".join(f"w{i}" for i in range(100)),
             " ".join(f"w{i % 79}" for i in range(100)), " ".join(f"W{i}Q" for i in range(300)), "x " * 20_000]
    docs = [(i, rnd.choice(texts), rnd.choice(["en", "de", None, ""])) for i in range(80)]
    return docs + docs[:3] + [(None, "a#b", "en"), (None, "a#b", "en")]  # repeated rows, and some without a key


def test_audit_equals_a_count_by_hand(spark, documents):
    rnd = random.Random(6)
    labels = {i: (rnd.choice([0, 1, None]), rnd.choice([0, 1, None])) for i in range(0, 80, 2)}
    docs = spark.createDataFrame([(*d, 1) for d in documents], "doc_id long, text string, lang string, part int")
    marks = spark.createDataFrame([(i, *m) for i, m in labels.items()] * 2, "doc_id long, quality int, toxic int")
    got = filter_audit.interactions(filter_audit.failure_counts(docs, marks), "ABCDE").collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in got} == by_hand(documents, labels)
    assert len(got) == 3 * 600


def test_no_documents_give_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.interactions(filter_audit.failure_counts(docs, labels), "ABCDE").count() == 0


def test_large_counts_do_not_overflow(spark):
    counts = spark.createDataFrame([("en", 3, True, False, 2 ** 40)] * 4, "part string, mask int, good boolean, toxic boolean, n long")
    rows = {(r["filter_order"], r["step"]): r for r in filter_audit.interactions(counts, "AB").collect()}
    assert [rows["AB", 1][c] for c in ("kept", "removed", "good_lost", "shapley")] == [0, 2 ** 42, 2 ** 42, 2 ** 42]
    assert [rows["AB", 2][c] for c in ("removed", "redundant", "toxic_lost")] == [0, 2 ** 42, 0]
