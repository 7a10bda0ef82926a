"""Removal of lines that repeat, exactly or nearly, anywhere in a collection.

A line is the set of its character shingles.  MinHash samples of the set form bands.
Lines that share a band are candidates, and candidates are confirmed by the Jaccard
similarity of their full sets.  Of each group of linked lines only the first
occurrence stays.

Equal lines are counted as one before the search, so a line that most documents
share costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm import words as W
from strata.llm.components import similar_groups
from strata.llm.words import bound, documents, saved

SHINGLE = 10
#: Least characters of a line that may be removed; shorter ones repeat by chance.
SHORTEST = 2 * SHINGLE
#: 14 bands of 4 samples miss a pair of similarity 0.8 less than once in a thousand times.
BANDS, ROWS = 14, 4
PERCENT = 80


def run_hashes(lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """32-bit hashes of all runs of SHINGLE characters, and the place of each line's first.

    Every line has at least SHINGLE characters.
    """
    lines = lines.cast(pa.large_binary())
    ends = np.frombuffer(lines.buffers()[1], np.int64)[lines.offset:lines.offset + len(lines) + 1]
    data = np.frombuffer(lines.buffers()[2], np.uint8)[ends[0]:ends[-1]]
    starts = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
    first = np.searchsorted(starts, ends - ends[0])
    whole = np.ones(len(starts) - 1, bool)
    for k in range(1, SHINGLE):
        whole[first[1:] - k] = False
    at = np.flatnonzero(whole)
    keys = W.mixed(W.span_keys(W.byte_sums(data), starts[at], starts[at + SHINGLE]))
    return (keys >> np.uint64(32)).astype(np.uint32), first[:-1] - (SHINGLE - 1) * np.arange(len(lines))


def band_keys(line: Column) -> Column:
    """A key for each band of a line's MinHash samples."""
    @F.arrow_udf("array<long>")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        factors = np.random.default_rng(5).integers(0, 1 << 31, (BANDS, ROWS, 2), np.uint32) * np.uint32(2) + np.uint32(1)
        for lines in batches:
            parts = [np.zeros((0, BANDS), np.uint64)]
            for _, part in W.slices(lines, 1 << 18):
                runs, first = run_hashes(part)
                keys = np.zeros((len(part), BANDS), np.uint64)
                for band in range(BANDS):
                    for one, two in factors[band]:
                        x = runs * one
                        x ^= x >> np.uint32(15)
                        x *= two
                        least = np.minimum.reduceat(x, first).astype(np.uint64)
                        keys[:, band] = W.mixed(keys[:, band] * np.uint64(0x9E3779B97F4A7C15) + least + np.uint64(band + 1))
                parts.append(keys)
            flat = np.concatenate(parts)
            yield pa.ListArray.from_arrays(np.arange(len(flat) + 1, dtype=np.int32) * BANDS, flat.view(np.int64).ravel())

    return run(line)


def shingles(line: Column) -> Column:
    """Hashes of all distinct runs of SHINGLE characters; a shorter line is one run."""
    def runs(wide: Column) -> Column:
        # Four bytes for each character, so that a run is cut out without counting from the line's start.
        last = F.greatest(F.octet_length(wide) / 4 - SHINGLE, F.lit(0)).cast("int")
        return F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(F.substring(wide, 4 * i + 1, 4 * SHINGLE)))

    return F.array_distinct(bound(F.encode(line, "UTF-32"), runs))


def _lines(docs: DataFrame, key: str, text: str) -> DataFrame:
    """All lines long enough to judge: document, place and lower-cased text, with a hash of that."""
    lines = docs.select(F.col(key).alias("doc"), F.posexplode(F.split(text, "\n")).alias("place", "line"))
    line = F.lower(F.btrim("line"))
    return lines.select("doc", "place", line.alias("line")).where(F.length("line") >= SHORTEST).select(
        F.xxhash64("line").alias("id"), "doc", "place", "line")


def repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Lines to remove: document and place (from 0) of all but the first of each group.

    First means the least key, then the least place.  A document without a key never
    loses a line.  Rows with the same key count as one document.
    """
    lines = _lines(docs, key, text)
    distinct = lines.groupBy("id").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("doc", "place")).alias("first"),
                                       F.min("line").alias("line")).transform(saved)
    bands = distinct.select("id", F.explode(band_keys(F.col("line"))).alias("key"))
    # One shuffle both counts a band's lines and keeps them.
    buckets = bands.withColumn("held", F.count(F.lit(1)).over(Window.partitionBy("key"))).where(
        "held > 1").select("key", "id").transform(saved)
    # Texts are kept, not their sets: those take eight bytes for each character.
    texts = distinct.select("id", "line").join(buckets.select("id").distinct(), "id", "left_semi").transform(saved)
    sizes = texts.select("id", F.size(shingles(F.col("line"))).alias("size")).transform(saved)

    def sets(ids: DataFrame) -> DataFrame:
        return texts.join(ids, "id", "left_semi").select("id", shingles(F.col("line")).alias("set"))

    def linked(pairs: DataFrame) -> DataFrame:
        near = pairs.join(sizes.toDF("a", "m"), "a").join(sizes.toDF("b", "n"), "b").where(
            100 * F.least("m", "n") >= PERCENT * F.greatest("m", "n"))
        common = near.join(texts.toDF("a", "x"), "a").join(texts.toDF("b", "y"), "b").withColumn(
            "common", F.size(F.array_intersect(shingles(F.col("x")), shingles(F.col("y")))))
        return common.where(100 * F.col("common") >= PERCENT * (F.col("m") + F.col("n") - F.col("common"))).select("a", "b")

    groups = similar_groups(buckets, linked, sets, PERCENT)
    grouped = distinct.select("id", "n", "first").join(groups, "id", "left")
    leaders = grouped.where("component is not null").groupBy("component").agg(F.min("first").alias("leader"))
    doubled = grouped.where("n > 1 or component is not null").join(leaders, "component", "left").select(
        "id", F.coalesce("leader", "first").alias("leader"))
    return lines.select("id", "doc", "place").join(doubled, "id").where(
        (F.col("doc") != F.coalesce(F.col("leader.doc"), F.col("doc") - 1)) | (F.col("place") != F.col("leader.place"))
    ).select(F.col("doc").alias(key), "place")


def without_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with repeated lines taken out of the texts, and ``n_removed``, how many each lost.

    All rows stay; a text of which no line is left becomes empty.  Null texts stay null.
    """
    drops = repeated_lines(docs, key, text).distinct().groupBy(key).agg(F.collect_list("place").alias("__places"))

    def left(lines: Column) -> Column:
        places = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "__places")
        return F.array_join(F.transform(places, lambda i: F.get(lines, i)), "\n")

    # A text is split once, not once for each of its lines.
    return docs.drop("n_removed").join(drops, key, "left").withColumns({
        text: F.when(F.col("__places").isNull(), F.col(text)).otherwise(bound(F.split(text, "\n"), left)),
        "n_removed": F.coalesce(F.array_size("__places"), F.lit(0))}).drop("__places")


def document_lines(spark: SparkSession, root: str) -> DataFrame:
    """Texts of all documents without the lines that repeat in the collection."""
    return without_repeated_lines(documents(spark, root).select("doc_id", "text"))
