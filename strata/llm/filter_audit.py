"""How filters interact: what each one removes at every place of every order.

A document that fails several filters is removed by whichever comes first, so what a filter
is worth depends on the order.  Each document comes down to a mask of the filters it fails.
A mask decides the document's outcome at all steps of all orders at once, and these outcomes
are written as one big integer with a 64-bit field for each: 1 where the document is removed,
or where it fails but is gone already.  Adding such integers adds all fields, so one sum per
part of the collection holds the whole audit.  A field would overflow at 2^64 documents.

Copies are recognised by the digest of their text.  Equal documents are counted together
before they are shuffled, so a text with very many copies is no more work than others.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, StructField, StructType

from strata.llm import words as W
from strata.sources.tables import read_table

FIELD_BYTES = 8
UPPER = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SYMBOLS = b"#$%&*|"
#: Bytes of a character after its first one.
LATER_BYTES = bytes(range(128, 192))
SUMS = "part string, every binary, good binary, toxic binary"
JUDGED = StructType([StructField("mask", IntegerType()), StructField("digest", BinaryType())])
REPORT = ("part string, filter_order string, step int, kept long, removed long, redundant long, "
          "unique_fails long, good_lost long, toxic_lost long, shapley long")


def text_failures(text: bytes) -> int:
    """Bits of the filters A to D (1, 2, 4, 8) that a text in UTF-8 fails.

    A: under 100 words.  B: distinct words under 80 % of the words.  C: over 10 % of the
    characters are A to Z.  D: holds one of ``#$%&*|``.
    """
    words = text.split()
    upper, characters = len(text) - len(text.translate(None, UPPER)), len(text.translate(None, LATER_BYTES))
    return ((len(words) < 100) + 2 * (100 * len(set(words)) < 80 * len(words))
            + 4 * (100 * upper > 10 * characters) + 8 * (len(text.translate(None, SYMBOLS)) < len(text)))


@F.arrow_udf(JUDGED)
def judged(texts: pa.Array) -> pa.Array:
    """The filters that each text fails on its own, and its SHA-256 digest; null counts as empty."""
    masks, digests = [], []
    for _, part in W.slices(texts, 1 << 22):
        for text in W.raw_texts(part):
            masks.append(text_failures(text))
            digests.append(hashlib.sha256(text).digest())
    return pa.StructArray.from_arrays([pa.array(masks, pa.int32()), pa.array(digests, pa.binary())], ["mask", "digest"])


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents by ``part``, ``mask`` of failed filters, ``good`` and ``toxic``, in column ``n``.

    ``docs`` needs doc_id, text and lang; ``labels`` doc_id, quality and toxic.  The mask's bit
    16 marks a text equal to that of any smaller doc_id.  Rows may repeat in both tables; a row
    without doc_id has no label and is neither a copy nor an original.  The same mask may come
    in several rows.
    """
    known = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"),
                                         F.max(F.col("toxic") == 1).alias("toxic"))
    rows = docs.select("doc_id", F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("part"),
                       judged("text").alias("own")).select(
        "doc_id", "part", "own.mask", F.when(F.col("doc_id").isNotNull(), F.col("own.digest")).alias("digest"))
    kind = ["digest", "part", "mask", "good", "toxic"]
    rows = rows.join(known, "doc_id", "left").select(
        "doc_id", "digest", "part", "mask", *[F.coalesce(c, F.lit(False)).alias(c) for c in ("good", "toxic")])
    alike = (rows.groupBy("doc_id", *kind).agg(F.count(F.lit(1)).alias("n"))
             .groupBy(*kind).agg(F.min(F.struct("doc_id", "n")).alias("first"), F.sum("n").alias("n")))
    least = F.min("first.doc_id").over(Window.partitionBy("digest"))
    alike = alike.withColumn("originals", F.when(F.col("digest").isNull(), F.col("n"))
                             .when(F.col("first.doc_id") == least, F.col("first.n")).otherwise(F.lit(0)))
    both = F.array(F.struct("mask", F.col("originals").alias("n")),
                   F.struct((F.col("mask") + 16).alias("mask"), (F.col("n") - F.col("originals")).alias("n")))
    return alike.select("part", "good", "toxic", F.inline(both)).where("n > 0")


def outcomes(n_filters: int) -> list[int]:
    """For each mask the big integer of its outcomes.

    Fields, lowest first: the document itself; for each filter, whether it alone fails; then
    for each order and step, whether the document is removed there; then, likewise, whether it
    fails there but was removed before.
    """
    orders, packed = list(permutations(range(n_filters))), []
    for mask in range(1 << n_filters):
        fails = np.array([[mask >> f & 1 for f in order] for order in orders])
        removed = fails * (np.cumsum(fails, 1) == 1)
        alone = [int(mask == 1 << f) for f in range(n_filters)]
        fields = np.concatenate([[1], alone, removed.ravel(), (fails - removed).ravel()])
        packed.append(int.from_bytes(fields.astype(f"<u{FIELD_BYTES}").tobytes(), "little"))
    return packed


def _sums(sums: dict[str, list[int]], size: int) -> pa.RecordBatch:
    """Big integers per part as a batch of the ``SUMS`` columns."""
    columns = [[s[i].to_bytes(size, "little") for s in sums.values()] for i in range(3)]
    return pa.RecordBatch.from_arrays([pa.array(list(sums), pa.string()), *[pa.array(c, pa.binary()) for c in columns]],
                                      ["part", "every", "good", "toxic"])


def interactions(counts: DataFrame, filters: str) -> DataFrame:
    """The audit of ``counts`` (part, mask, good, toxic, n) for filters named by single letters.

    One row per part, order and step, zeros included; a part without documents has none.
    ``kept`` counts documents left after the step, ``removed`` those it removes, ``redundant``
    those that fail its filter but were removed before, ``unique_fails`` those that fail its
    filter alone, ``good_lost`` and ``toxic_lost`` the removed ones so marked, and ``shapley``
    what its filter removes over all orders.
    """
    k = len(filters)
    orders = list(permutations(range(k)))
    steps = len(orders) * k
    size = (1 + k + 2 * steps) * FIELD_BYTES

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packed, sums = outcomes(k), {}
        for batch in batches:
            alike = pa.Table.from_batches([batch]).group_by(["part", "mask", "good", "toxic"]).aggregate([("n", "sum")])
            for row in alike.to_pylist():
                value, own = row["n_sum"] * packed[row["mask"]], sums.setdefault(row["part"], [0, 0, 0])
                own[0] += value
                own[1] += value * row["good"]
                own[2] += value * row["toxic"]
        yield _sums(sums, size)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, list[int]] = {}
        for batch in batches:
            for part, *values in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                own = sums.setdefault(part, [0, 0, 0])
                for i, value in enumerate(values):
                    own[i] += int.from_bytes(value, "little")
        yield _sums(sums, size)

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["".join(filters[f] for f in order) for order in orders]
        at = np.array(orders).ravel()
        for batch in merge(batches):
            for part, *values in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                every, good, toxic = (np.frombuffer(v, f"<u{FIELD_BYTES}").astype(np.int64) for v in values)
                removed, redundant = every[1 + k:1 + k + steps], every[1 + k + steps:]
                kept = every[0] - np.cumsum(removed.reshape(-1, k), 1).ravel()
                shapley = np.array([removed[at == f].sum() for f in range(k)])
                yield pa.RecordBatch.from_arrays([
                    pa.array([part] * steps, pa.string()), pa.array(np.repeat(names, k).tolist(), pa.string()),
                    pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(orders))), pa.array(kept),
                    pa.array(removed), pa.array(redundant), pa.array(every[1:1 + k][at]),
                    pa.array(good[1 + k:1 + k + steps]), pa.array(toxic[1 + k:1 + k + steps]), pa.array(shapley[at]),
                ], [c.split()[0] for c in REPORT.split(", ")])

    sums = counts.select("part", "mask", "good", "toxic", "n").mapInArrow(add, SUMS)
    # Many tasks' sums of one part meet in a few tasks first, and in one only then.
    sums = sums.withColumn("salt", F.spark_partition_id() % 32).repartition("part", "salt").drop("salt")
    return sums.mapInArrow(merge, SUMS).repartition("part").mapInArrow(unpack, REPORT)


def document_filter_audit(spark: SparkSession, root: str) -> DataFrame:
    """Five filters over the documents, in all 120 orders, for each language.

    The filters are those of ``text_failures`` and E: equal to the text of a smaller doc_id.
    """
    labels = read_table(spark, root, "labels").select("doc_id", "quality", "toxic")
    return interactions(failure_counts(W.documents(spark, root).select("doc_id", "text", "lang"), labels), "ABCDE")
