"""Groups of similar items from candidate buckets, without listing a bucket's pairs.

Items that share a bucket may be similar.  All pairs of a small bucket are compared.
In a large one that would grow with the square of its size, and a bucket can hold a
large part of all items.  So a few hubs of it are compared with the rest first.  Items found similar join
one component, and a bucket whose remaining items all lie in one component is
finished: more links could not change the result.

What is left are items that resemble many others a little.  They are described by how
they differ from their bucket's hub.  Items that are not both similar to the hub can only
be similar to each other if they differ from it in the same way, so the last candidates
are looked up by their rarest differences.  The outcome is that of comparing every pair.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.words import saved

#: Most items of a bucket whose pairs are all compared.
SMALL = 16
#: Hubs of a larger bucket in each round.
HUBS = 1, 4


def components(edges: DataFrame) -> DataFrame:
    """Connected components of (a, b) links as (id, component): the least id that can be reached.

    Every round, each vertex takes the least label around it and then that label's own
    label, until nothing changes.  Only vertices with links are returned.
    """
    both = edges.union(edges.select("b", "a")).distinct().toDF("id", "next").transform(saved)
    labels = both.groupBy("id").agg(F.least("id", F.min("next")).alias("component")).transform(saved)
    while True:
        near = both.join(labels.toDF("next", "component"), "next").groupBy("id").agg(F.min("component").alias("near"))
        stepped = labels.join(near, "id").select(
            "id", F.col("component").alias("old"), F.least("component", "near").alias("component"))
        up = labels.select(F.col("id").alias("component"), F.col("component").alias("up"))
        jumped = stepped.join(up, "component", "left").select(
            "id", "old", F.least("component", F.coalesce("up", "component")).alias("component")).transform(saved)
        labels = jumped.select("id", "component")
        if jumped.where("component <> old").isEmpty():
            return labels


def contested(buckets: DataFrame) -> DataFrame:
    """The rows of ``buckets`` (key, id) whose bucket holds more than one item."""
    shared = buckets.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("key")
    return buckets.join(shared, "key").select("key", "id")


def differences(left: DataFrame, sets: Callable[[DataFrame], DataFrame], percent: int) -> DataFrame:
    """How each item of ``left`` (id, hub) differs from its hub: the members that only one of the two sets has.

    Returns (id, hub, n, d, member, at): set size, number of differences, and the differences that
    others share, with their place from rare to common.  Two sets that are not both similar to
    their hub can only be similar to each other if they share a difference, and the rarest shared
    one has few others before it: each of these also parts the two.  Later places are left out.
    """
    spots = left.select("id", "hub").distinct().transform(saved)
    known = sets(spots.select("id").union(spots.select("hub")).distinct())
    members = spots.join(known.toDF("id", "x"), "id").join(known.toDF("hub", "y"), "hub").select(
        "id", "hub", F.size("x").alias("n"),
        F.concat(F.array_except("x", "y"), F.array_except("y", "x")).alias("apart")).select(
        "id", "hub", "n", F.size("apart").alias("d"), F.explode("apart").alias("member")).transform(saved)
    counts = members.groupBy("hub", "member").agg(F.count(F.lit(1)).alias("held")).where("held > 1")
    # Differences that no other item has come first; their number is all that matters.
    ordered = members.join(counts, ["hub", "member"]).groupBy("id", "hub", "n", "d").agg(
        F.sort_array(F.collect_list(F.struct("held", "member"))).alias("shared"))
    return ordered.select("id", "hub", "n", "d", (F.col("d") - F.size("shared")).alias("alone"),
                          F.posexplode("shared").alias("at", "m")).select(
        "id", "hub", "n", "d", "m.member", (F.col("alone") + F.col("at")).alias("at")).where(
        f"{percent} * at <= {100 - percent} * n").transform(saved)


def possible_pairs(some: DataFrame, others: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b), a < b, of different components whose places and sizes still allow them to be similar."""
    most = f"{100 - percent} * (nx + ny) div {100 + percent}"
    names = ["id", "hub", "n", "d", "member", "at", "component"]
    x = some.select(*names).toDF("x", "hub", "nx", "dx", "member", "px", "cx")
    y = others.select(*names).toDF("y", "hub", "ny", "dy", "member", "py", "cy")
    return x.join(y, ["hub", "member"]).where(
        f"cx <> cy and px + py <= {most} and 2 * least(dx - px, dy - py) >= dx + dy - {most}").select(
        F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct()


def similar_groups(buckets: DataFrame, linked: Callable[[DataFrame], DataFrame],
                   sets: Callable[[DataFrame], DataFrame], percent: int) -> DataFrame:
    """Components of the items in ``buckets`` (key, id), as (id, component).

    ``linked`` keeps those of its pairs (a, b), a < b, that share ``percent`` of their
    union; ``sets`` gives the sets (id, set) of the items in its column id.  Items with no
    similar one are left out.
    """
    sized = buckets.select("key", "id", F.count(F.lit(1)).over(Window.partitionBy("key")).alias("held"))
    small = sized.where(F.col("held") <= SMALL).select("key", "id")
    pairs = small.toDF("key", "a").join(small.toDF("key", "b"), "key").where("a < b").select("a", "b").distinct()
    left = sized.where(F.col("held") > SMALL).select(
        "key", "id", F.col("id").alias("component"), F.lit(None).cast("long").alias("hub")).transform(saved)
    found = buckets.select("id", F.col("id").alias("component")).limit(0)

    def joined(pairs: DataFrame) -> DataFrame:
        links = linked(pairs).select("a", "b").transform(saved)
        return found if links.isEmpty() else components(links.union(found.select("component", "id")))

    def labelled(rows: DataFrame) -> DataFrame:
        return rows.drop("component").join(found, "id", "left").withColumn("component", F.coalesce("component", "id"))

    def unfinished(rows: DataFrame, *key: str) -> DataFrame:
        """Rows of buckets that hold different components: only there can a link change the result."""
        return rows.join(rows.groupBy(*key).agg(F.min("component").alias("x"), F.max("component").alias("y")).where(
            "x <> y").select(*key), list(key))

    found = joined(pairs)
    left = unfinished(labelled(left), "key").select("key", "id", "component", "hub").transform(saved)
    if left.isEmpty():
        return found
    for hubs_now in HUBS:
        left = left.withColumn("slot", F.pmod(F.xxhash64("id"), F.lit(hubs_now)))
        hubs = left.groupBy("key", "slot").agg(F.min(F.struct("id", "component")).alias("h")).select(
            "key", "slot", F.col("h.id").alias("next"), F.col("h.component").alias("next_component")).transform(saved)
        found = joined(left.join(hubs.drop("slot"), "key").where("id <> next and component <> next_component").select(
            F.least("id", "next").alias("a"), F.greatest("id", "next").alias("b")).distinct())
        # A hub has met its whole bucket.  The first one stays the measure of the bucket's other items.
        left = left.join(hubs, ["key", "slot"]).where("id > next").select(
            "key", "id", "component", F.coalesce("hub", "next").alias("hub"))
        left = unfinished(labelled(left), "key").select("key", "id", "component", "hub").transform(saved)
        if left.isEmpty():
            return found
    # The items that share a difference from their hub form smaller buckets, with hubs of their own.
    apart = differences(left, sets, percent)
    smaller = unfinished(labelled(apart), "hub", "member").transform(saved)
    least = smaller.groupBy("hub", "member").agg(F.min(F.struct("id", "n", "d", "at", "component")).alias("h")).select(
        "hub", "member", "h.*")
    found = joined(possible_pairs(smaller, least, percent))
    smaller = unfinished(labelled(smaller), "hub", "member").transform(saved)
    # Of the places of a rarest shared difference, one lies in the first half.
    return joined(possible_pairs(smaller.where(f"2 * {percent} * at <= {100 - percent} * n"), smaller, percent))
