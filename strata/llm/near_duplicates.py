"""Near-duplicate documents by MinHash with odd sketches.

A document is the set of its word shingles.  MinHash samples of the set serve two
ends.  Bands of samples find candidates.  All samples together are folded into a
small bitmap in which each sample flips one bit (an odd sketch): the number of ones
in the XOR of two bitmaps tells high similarities apart precisely, so few candidates
are left whose full sets must be compared.  Every link is confirmed on full sets.

Documents with equal sets form one class first, and only its representative takes
part in the search.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import words as W
from strata.llm.components import contested, similar_groups
from strata.llm.words import saved

#: 32 bands of 5 samples miss a pair of similarity 0.8 with a chance of 3 in a million.
BANDS, ROWS = 32, 5
#: 64-bit words of an odd sketch, and the most ones in the XOR of two sketches at similarity 0.8
#: (57 on average, with a standard deviation of 11).
SKETCH, MOST_ONES = 8, 112
PERCENT = 80


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text in ascending order, and n + 1 offsets into them.

    A shingle is ``width`` words in a row; a shorter text has its whole sequence as
    one, and a text without words none.
    """
    words, ends = W.word_hashes(texts)
    sizes = np.diff(ends)
    runs, length = words.copy(), np.minimum(sizes, width)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    place = np.arange(len(words)) - ends[owner]
    for k in range(1, width):
        inside = np.flatnonzero(place + k < sizes[owner])
        runs[inside] = W.mixed(runs[inside] * np.uint64(0x9E3779B97F4A7C15) + words[inside + k])
    full = place + length[owner] <= sizes[owner]
    runs, owner = runs[full], owner[full]
    order = np.lexsort((runs, owner))
    runs, owner = runs[order], owner[order]
    new = np.ones(len(runs), bool)
    new[1:] = (runs[1:] != runs[:-1]) | (owner[1:] != owner[:-1])
    runs, owner = runs[new], owner[new]
    return runs, np.searchsorted(owner, np.arange(len(sizes) + 1))


def signatures(runs: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Band keys and odd sketches of non-empty sets, a row each."""
    rng = np.random.default_rng(11)
    factors = rng.integers(0, 1 << 63, BANDS * ROWS, np.uint64) * np.uint64(2) + np.uint64(1)
    samples = np.empty((BANDS * ROWS, len(ends) - 1), np.uint64)
    for k, factor in enumerate(factors):
        x = runs * factor
        x ^= x >> np.uint64(31)
        samples[k] = np.minimum.reduceat(x * factor, ends[:-1])
    number = np.arange(BANDS * ROWS, dtype=np.uint64)[:, None]
    spread = W.mixed(samples + number * np.uint64(0xA24BAED4963EE407))
    keys = spread.reshape(BANDS, ROWS, -1)[:, 0]
    for r in range(1, ROWS):
        keys = W.mixed(keys * np.uint64(0x9E3779B97F4A7C15) + spread.reshape(BANDS, ROWS, -1)[:, r])
    bits = np.zeros((samples.shape[1], SKETCH), np.uint64)
    rows = np.arange(samples.shape[1])
    for sample in spread:
        bits[rows, (sample >> np.uint64(6)) % np.uint64(SKETCH)] ^= np.uint64(1) << (sample & np.uint64(63))
    return keys.T, bits


def _lists(values: np.ndarray) -> pa.Array:
    flat = pa.array(np.ascontiguousarray(values).view(np.int64).ravel())
    return pa.ListArray.from_arrays(np.arange(len(values) + 1, dtype=np.int32) * values.shape[1], flat)


def sketched(text: Column, width: int) -> Column:
    """Set size, a 128-bit mark of the set, band keys and odd sketch of each text."""
    @F.arrow_udf("n long, mark array<long>, bands array<long>, sketch array<long>")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            parts = []
            for _, part in W.slices(texts):
                runs, ends = shingle_sets(part, width)
                n = np.diff(ends)
                full = np.flatnonzero(n)
                mark = np.zeros((len(n), 2), np.uint64)
                bands, bits = np.zeros((len(n), BANDS), np.uint64), np.zeros((len(n), SKETCH), np.uint64)
                if len(full):
                    own = np.append(ends[full], len(runs))
                    mark[full, 0] = np.add.reduceat(W.mixed(runs), own[:-1])
                    mark[full, 1] = np.add.reduceat(W.mixed(runs + np.uint64(77)), own[:-1])
                    bands[full], bits[full] = signatures(runs, own)
                parts.append(pa.StructArray.from_arrays(
                    [pa.array(n), _lists(mark), _lists(bands), _lists(bits)], ["n", "mark", "bands", "sketch"]))
            yield pa.concat_arrays(parts)

    return run(text)


def shingle_hashes(text: Column, width: int) -> Column:
    """The full set of a text as an array of hashes."""
    @F.arrow_udf("array<long>")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            parts = []
            for _, part in W.slices(texts):
                runs, ends = shingle_sets(part, width)
                parts.append(pa.ListArray.from_arrays(ends.astype(np.int32), pa.array(runs.view(np.int64))))
            yield pa.concat_arrays(parts)

    return run(text)


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 5,
                    percent: int = PERCENT) -> DataFrame:
    """Each row's key with ``n_shingles``, ``component_id`` and ``kept``.

    Two texts are linked if their shingle sets share at least ``percent`` of a hundred
    of their union.  ``component_id`` is the least key that links lead to, and only that
    row is kept.  Null texts and texts without words are linked with nothing and kept.
    Keys should be distinct; repeated rows are classed alike.
    """
    slim = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    marked = slim.select("id", sketched(F.col("text"), width).alias("s")).select("id", "s.*").transform(saved)
    classes = marked.where("n > 0").groupBy("n", "mark").agg(F.min("id").alias("first")).transform(saved)
    leaders = marked.join(classes.select(F.col("first").alias("id")).distinct(), "id", "left_semi").where("n > 0")
    buckets = leaders.select("id", F.posexplode("bands").alias("band", "k")).select(
        F.xxhash64("band", "k").alias("key"), "id")
    buckets = contested(buckets).transform(saved)
    members = buckets.select("id").distinct()
    sketches = leaders.select("id", "n", "sketch").join(members, "id", "left_semi").transform(saved)

    def close(pairs: DataFrame) -> DataFrame:
        a, b = (sketches.toDF(x, f"n{x}", f"s{x}") for x in "ab")
        ones = reduce(add, [F.bit_count(F.col("sa")[i].bitwiseXOR(F.col("sb")[i])) for i in range(SKETCH)])
        return pairs.join(a, "a").join(b, "b").where(
            (100 * F.least("na", "nb") >= percent * F.greatest("na", "nb")) & (ones <= MOST_ONES)).select("a", "b")

    def full_sets(ids: DataFrame) -> DataFrame:
        return slim.join(ids, "id", "left_semi").dropDuplicates(["id"]).select(
            "id", shingle_hashes(F.col("text"), width).alias("set")).transform(saved)

    def linked(pairs: DataFrame) -> DataFrame:
        pairs = close(pairs).transform(saved)
        sets = full_sets(pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct())
        both = F.size(F.array_intersect("x", "y"))
        return pairs.join(sets.toDF("a", "x"), "a").join(sets.toDF("b", "y"), "b").where(
            100 * both >= percent * (F.size("x") + F.size("y") - both)).select("a", "b")

    groups = similar_groups(buckets, linked, full_sets, percent)
    found = classes.join(groups.withColumnRenamed("id", "first"), "first", "left").select(
        "n", "mark", F.coalesce("component", "first").alias("component"))
    return marked.select("id", "n", "mark").join(found, ["n", "mark"], "left").select(
        F.col("id").alias(key), F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id"),
        F.coalesce(F.col("component") == F.col("id"), F.lit(True)).alias("kept"))


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate components of all documents over shingles of four words."""
    return near_duplicates(W.documents(spark, root), width=4)
