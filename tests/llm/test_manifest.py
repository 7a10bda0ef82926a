"""The Merkle manifest against a tree built in plain Python; rows are made up for the test."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from strata.llm import manifest


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def climb(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """Top hash of ``nodes``, and for each the hashes before and after it at every level."""
    paths, at, level = [[] for _ in nodes], list(range(len(nodes))), nodes
    while len(level) > 1:
        for path, i in zip(paths, at):
            path.append((level[i - 1] if i % 2 else "", "" if i % 2 else "".join(level[i + 1:i + 2])))
        at = [i // 2 for i in at]
        level = [sha("".join(level[i:i + 2])) for i in range(0, len(level), 2)]
    return level[0], paths


def by_hand(rows: list[tuple]) -> dict:
    groups: dict = {}
    for i, group, leaf in rows:
        groups.setdefault(group, []).append((i is not None, i or 0, leaf))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    tops = {g: climb([leaf for *_, leaf in sorted(groups[g])]) for g in names}
    root, above = climb([tops[g][0] for g in names])
    out: dict = {}
    for g, upper in zip(names, above):
        for (_, _, leaf), path in zip(sorted(groups[g]), tops[g][1]):
            out.setdefault((g, leaf), []).append((path + upper, tops[g][0], root))
    return out


@pytest.mark.parametrize("sizes", [
    {"en": 1}, {"en": 2, None: 1}, {"en": 700, "de": 256, "é": 257, "": 3, None: 5, "a:b": 1, "f": 4},
])
def test_proofs_equal_those_of_a_plain_tree(spark, sizes):
    rnd = random.Random(7)
    rows = [(rnd.randint(-99, 999) if rnd.random() < 0.98 else None, group) for group, n in sizes.items() for _ in range(n)]
    rows = [(i, g, sha(f"{i} {g}")) for i, g in rows]  # repeated rows, and some without a key
    table = spark.createDataFrame([(*r, "x", 0) for r in rows], "id long, kind string, leaf string, root string, node int")
    got = manifest.manifest(table, "kind", ["id"]).withColumn("again", manifest.folded(F.col("leaf"), F.col("path"))).collect()
    found: dict = {}
    for r in got:
        assert r["again"] == r["root"] and r["node"] == 0
        found.setdefault((r["kind"], r["leaf"]), []).append(([tuple(s) for s in r["path"]], r["subroot"], r["root"]))
    assert {k: sorted(v) for k, v in found.items()} == {k: sorted(v) for k, v in by_hand(rows).items()}


def test_an_empty_table_has_an_empty_manifest(spark):
    assert manifest.manifest(spark.createDataFrame([], "id long, kind string, leaf string"), "kind", ["id"]).count() == 0


def test_fields_tell_rows_apart(spark):
    row = spark.createDataFrame([("é", None, "", 12)], "a string, b string, c string, d int")
    assert row.select(F.concat(*[manifest.field(F.col(c)) for c in "abcd"])).first()[0] == "2:é-0:2:12"


def test_documents_are_verified_unless_tampered_with(spark, sf001):
    rows = manifest.document_manifest(spark, sf001)
    changed = (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0).alias("changed")
    counts = {tuple(r) for r in rows.groupBy(changed, "verified").agg(F.count("leaf") > 0).collect()}
    assert counts == {(True, False, True), (False, True, True)}
    assert rows.count() == spark.read.parquet(f"{sf001}/documents.parquet").count()
