"""Groups of near-duplicates against a comparison of all pairs, on texts made up for the tests."""

import random

import pytest

from strata.llm import line_dedup, near_duplicates


def changed(words: list[str], share: float, rnd: random.Random) -> str:
    return " ".join(f"w{rnd.randrange(10**6)}" if rnd.random() < share else w for w in words)


@pytest.fixture(scope="module")
def texts():
    """Families whose members lie on both sides of the similarity limit, one of them large with a large branch."""
    rnd = random.Random(3)
    out = []
    for family, size in enumerate([150, 8, 8, 5, 5, 3]):
        base = [f"{family}x{rnd.randrange(500)}" for _ in range(120)]
        branch = base[:90] + [f"b{rnd.randrange(10**6)}" for _ in range(30)]
        out += [changed(branch if rnd.random() < 0.4 else base, rnd.choice([0, 0.01, 0.02, 0.03, 0.05]), rnd)
                for _ in range(size)]
    rnd.shuffle(out)
    return out


def groups(sets: list[set]) -> list[int]:
    """Least member of each item's component, links being pairs that share 80 of a hundred members."""
    least = list(range(len(sets)))
    for b in range(len(sets)):
        for a in range(b):
            common = len(sets[a] & sets[b])
            if sets[a] and 100 * common >= 80 * (len(sets[a]) + len(sets[b]) - common) and least[a] != least[b]:
                low, high = sorted((least[a], least[b]))
                least = [low if x == high else x for x in least]
    return least


def test_near_duplicate_groups_are_those_of_all_pairs(spark, texts):
    words = [t.split() for t in texts]
    expected = groups([{tuple(w[i:i + 4]) for i in range(len(w) - 3)} for w in words])
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = near_duplicates.near_duplicates(rows, width=4).orderBy("doc_id").collect()
    assert [r["component_id"] for r in got] == expected
    assert 10 < len(set(expected)) < len(texts) - 50


def test_line_groups_are_those_of_all_pairs(spark, texts):
    n = line_dedup.SHINGLE
    expected = groups([{t[i:i + n] for i in range(len(t) - n + 1)} for t in texts])
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = line_dedup.without_repeated_lines(rows).where("n_removed = 0").orderBy("doc_id").collect()
    assert [r["doc_id"] for r in got] == sorted(set(expected))


def test_lines_that_share_a_third_of_their_text_are_seldom_candidates(spark):
    rnd = random.Random(4)

    def made_up(n: int) -> str:
        return "".join(rnd.choices("abcdefghij klmnop", k=n))
    start = made_up(80)
    lines = [start + made_up(120) for _ in range(100)]
    near = lines[0][:-8] + made_up(8)
    rows = spark.createDataFrame([(line,) for line in [*lines, near]], "line string").coalesce(1)
    keys = [set(r[0]) for r in rows.select(line_dedup.band_keys(rows["line"])).collect()]
    shared = sum(bool(keys[a] & keys[b]) for b in range(100) for a in range(b))
    assert shared < 0.1 * 100 * 99 / 2
    assert keys[0] & keys[100]
