"""Merkle manifest of a table: a root hash, and for each row the proof that it belongs.

Rows of a group become leaves in order.  Every two neighbours are hashed into one node, level
by level, until the group has one node left, its subroot; the subroots of all groups are hashed
into the root in the same way.

A row's place in its group, written in binary digits, says which nodes it is hashed into.  The
tree is built by grouping away one digit after the other, from the lowest, and each node nests
the nodes it was made of.  Only the digits of a block of 256 rows are grouped away like this,
so a nested row stays small and one exchange serves all its levels; the blocks' nodes then go
through the same steps.  On the way back each block meets the path above it, and a transform
over its nested nodes writes out the path of every leaf.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm import words as W

#: Binary digits of a place that are grouped away within one block.
DIGITS = 8
PATH = "array<struct<before:string,after:string>>"


def digest(*parts: Column) -> Column:
    """SHA-256 of the parts' UTF-8 text, one after the other, in lower-case hex."""
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def field(value: Column) -> Column:
    """A value so that no two rows read alike: its byte count, a colon and its text; null is ``-``."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def _placed(nodes: DataFrame, order: list[str]) -> DataFrame:
    """``nodes`` with ``rank`` from 0 in the ``order`` of their ``group``, and the group's ``total``.

    Rows are dealt by ranges of group and order, so a large group is spread over many tasks.
    """
    rows = nodes.repartitionByRange("group", *order).sortWithinPartitions("group", *order)
    rows = W.saved(rows.select("*", F.spark_partition_id().alias("slice"), F.monotonically_increasing_id().alias("at")))
    group = Window.partitionBy("group")
    earlier = group.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = rows.groupBy("group", "slice").agg(F.count(F.lit(1)).alias("n"), F.min("at").alias("start")).select(
        "group", "slice", F.sum("n").over(group).alias("total"),
        (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("start")).alias("shift"))
    return rows.join(slices, ["group", "slice"]).withColumn("rank", F.col("at") + F.col("shift"))


def _nested(nodes: DataFrame) -> DataFrame:
    """Blocks of 256 ``nodes`` of a group (group, rank, total, node) as one nested ``node`` each."""
    digits = [f"digit{i}" for i in range(DIGITS)]
    tree = nodes.select("group", F.shiftright("rank", DIGITS).alias("rank"), "total", "node", *[
        F.shiftright("rank", i).bitwiseAND(1).alias(d) for i, d in enumerate(digits)]).repartition("group", "rank")
    for i, digit in enumerate(digits):
        keys = ["group", "rank", "total", *digits[i + 1:]]
        tree = tree.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct(digit, "node"))).alias("run"))
        hashes = F.col("run.node.hash")
        merged = F.when(F.col("total") > 1 << i, digest(F.array_join(hashes, ""))).otherwise(hashes[0])
        tree = tree.select(*keys, F.struct(merged.alias("hash"), F.col("run.node").alias("children")).alias("node"))
    return tree


def _paths(node: Column, above: Column, total: Column, level: int = DIGITS) -> Column:
    """What a nested ``node`` was built from, as an array of (node, path)."""
    if not level:
        return F.array(F.struct(node.alias("node"), above.alias("path")))
    run = node["children"]
    hashes = run["hash"]

    def step(i: Column) -> Column:
        beside = F.struct(F.array_join(F.slice(hashes, F.lit(1), i), "").alias("before"),
                          F.array_join(F.slice(hashes, i + 2, F.size(run)), "").alias("after"))
        return F.when(total > 1 << level - 1, F.array(beside)).otherwise(F.array().cast(PATH))

    return F.flatten(F.transform(run, lambda n, i: _paths(n, F.concat(step(i), above), total, level - 1)))


def _climbed(nodes: DataFrame, largest: int, top) -> DataFrame:
    """``nodes`` (group, rank, total, node) as node, path, subroot and root.

    ``largest`` is the greatest total.  ``top`` takes the last node of each group as (group, hash)
    and gives its path, subroot and root.
    """
    blocks = W.saved(_nested(nodes))
    if largest > 1 << DIGITS:
        upper = blocks.select("group", "rank", F.ceil(F.col("total") / (1 << DIGITS)).alias("total"),
                              F.struct("node.hash", "group", "rank").alias("node"))
        above = _climbed(upper, -(-largest >> DIGITS), top).select("node.group", "node.rank", "path", "subroot", "root")
    else:
        above = top(blocks.select("group", "node.hash")).withColumn("rank", F.lit(0).cast("long"))
    both = blocks.unionByName(above, allowMissingColumns=True).groupBy("group", "rank").agg(*[
        F.first(c, ignorenulls=True).alias(c) for c in ("total", "node", "path", "subroot", "root")])
    return both.select(F.explode(_paths(F.col("node"), F.col("path"), F.col("total"))).alias("leaf"),
                       "subroot", "root").select("leaf.*", "subroot", "root")


def _proved(nodes: DataFrame, order: list[str], top) -> DataFrame:
    placed = _placed(nodes, order)
    largest = placed.agg(F.max("total")).first()[0] or 0
    return _climbed(placed.select("group", "rank", "total", "node"), largest, top)


def manifest(leaves: DataFrame, group: str, order: list[str]) -> DataFrame:
    """Proofs of ``leaves``: all columns of the input, with ``path``, ``subroot`` and ``root``.

    ``leaves`` needs ``leaf``, a hash in hex; columns named path, subroot or root are replaced.
    Leaves of equal ``group`` are hashed together in the ``order`` given, nulls first, and ties
    by their hash.  Groups follow each other by the UTF-8 bytes of their name, null first.
    ``path`` lists, from leaf to root, the hashes before and after the node at each level.
    """
    kept = [c for c in leaves.columns if c not in ("path", "subroot", "root")]
    nodes = leaves.select(field(F.col(group)).alias("group"), *[F.col(c).alias(f"order{i}") for i, c in enumerate(order)],
                          F.struct(F.col("leaf").alias("hash"), F.struct(*kept).alias("row")).alias("node"))

    def last(tops: DataFrame) -> DataFrame:
        return tops.select("group", F.array().cast(PATH).alias("path"), F.col("hash").alias("root"),
                           F.lit(None).cast("string").alias("subroot"))

    def joined(tops: DataFrame) -> DataFrame:
        name = F.when(F.col("group") != "-", F.expr("substring(group, locate(':', group) + 1)"))
        subroots = tops.select(F.lit("").alias("group"), name.alias("name"), F.struct("hash", F.col("group").alias("of")).alias("node"))
        return _proved(subroots, ["name"], last).select(
            F.col("node.of").alias("group"), "path", F.col("node.hash").alias("subroot"), "root")

    ties = [f"order{i}" for i in range(len(order))]
    return _proved(nodes.withColumn("tie", F.col("node.hash")), [*ties, "tie"], joined).select(
        "node.row.*", "path", "subroot", "root")


def proof_digest(path: Column) -> Column:
    """Hash of a path's hashes, from leaf to root."""
    return digest(F.array_join(F.transform(path, lambda s: F.concat(s["before"], s["after"])), ""))


def folded(leaf: Column, path: Column) -> Column:
    """The root that ``leaf`` leads to along ``path``; another leaf leads to another root."""
    return F.aggregate(path, leaf, lambda h, s: digest(s["before"], h, s["after"]))


def document_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Manifest of the documents by language, with a drill that finds tampered rows.

    For every seventh document or so, by the checksum of its identifier, the proof is checked
    against a row whose n_chars is one higher.
    """
    def leaf(n_chars: Column) -> Column:
        return digest(*map(field, (F.col("doc_id"), F.col("source"), F.col("lang"), n_chars, F.col("text"))))

    tampered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    leaves = W.saved(W.documents(spark, root).select(
        "doc_id", "lang", leaf(F.col("n_chars")).alias("leaf"),
        F.when(tampered & F.col("n_chars").isNotNull(), leaf(F.col("n_chars") + 1)).alias("seen")))
    found = folded(F.coalesce("seen", "leaf"), F.col("path"))
    return manifest(leaves, "lang", ["doc_id"]).select(
        "doc_id", "leaf", "subroot", "root", proof_digest(F.col("path")).alias("proof_sha256"),
        found.alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))
