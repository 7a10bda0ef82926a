"""Benchmark passages in training documents, found by latent semantic retrieval.

Passages are vectors of weighted terms.  A randomised singular value decomposition,
summed up over the cluster, projects them into a small latent space.  All windows of
all documents are compared there with the benchmark's items by cosine, which finds
reworded passages too.  A window only resembles a passage of about its own length, so
long items are searched in pieces and short ones with windows as short as they are.  A candidate is confirmed by the longest common subsequence of
words and by the item's last words, which hold its answer.

Term weights, the decomposition and the search all cover every document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import words as W
from strata.sources.tables import read_table

TERMS, LATENT = 1 << 14, 96
#: Words of a block; a window is four blocks and windows start at every block.
BLOCK, BLOCKS = 8, 4
COSINE = 0.5
#: Items of fewer words are searched with windows of their own length, which start at every word.
SHORT = 15
#: Most cosines that a task holds at once.
COSINES = 1 << 24
#: Leading latent directions that are left out: they tell languages apart, not passages.
LEADING = 8
#: Shares of an item's words, and of its last ANSWER words, that a document must have in order.
COMMON, ANSWER, ANSWERED = 0.7, 6, 0.5
#: Items that are broadcast at once.
ITEMS = 2000


def term(words: np.ndarray) -> np.ndarray:
    return (words >> np.uint64(64 - TERMS.bit_length() + 1)).astype(np.int64)


def term_weights(texts: DataFrame, text: str = "text") -> np.ndarray:
    """Weight of each hashed term: the log of how rare it is among all words."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(TERMS, np.int64)
        for batch in batches:
            for _, part in W.slices(batch.column(0)):
                total += np.bincount(term(W.word_hashes(part)[0]), minlength=TERMS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(TERMS)), pa.array(total)], ["term", "n"])

    found = texts.select(text).mapInArrow(count, "term long, n long").groupBy("term").sum("n").toPandas()
    counts = np.ones(TERMS)
    counts[found.iloc[:, 0]] += found.iloc[:, 1]
    return np.log(counts.sum() / counts).astype(np.float32)


def block_sums(words: np.ndarray, ends: np.ndarray, rows: np.ndarray, block: int = BLOCK,
               blocks_each: int = BLOCKS) -> tuple[np.ndarray, np.ndarray]:
    """Vectors of all windows, and the number of the text and of the first word of each."""
    sizes = np.diff(ends)
    blocks = -(-sizes // block)
    owner = np.repeat(np.arange(len(sizes)), blocks)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
    starts = ends[owner] + place * block
    sums = np.add.reduceat(rows[term(words)], starts) if len(starts) else np.zeros((0, rows.shape[1]), np.float32)
    out = sums.copy()
    for k in range(1, blocks_each):
        same = np.flatnonzero(owner[k:] == owner[:-k])
        out[same] += sums[same + k]
    use = (place == 0) | (place + blocks_each <= blocks[owner])
    return out[use], np.stack([owner[use], starts[use] - ends[owner[use]]])


def _summed(texts: DataFrame, rows: np.ndarray, back: bool) -> np.ndarray:
    """Sum over all passages x of x (x rows) or, if not ``back``, of (x rows) (x rows).

    A passage is the next BLOCK * BLOCKS words of a text.
    """
    shared, wide = texts.sparkSession.sparkContext.broadcast(rows), rows.shape[1]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = shared.value
        total = np.zeros((TERMS if back else wide, wide), np.float32)
        for batch in batches:
            for _, part in W.slices(batch.column(0), 1 << 17):
                words, ends = W.word_hashes(part)
                if not len(words):
                    continue
                place = np.arange(len(words)) - np.repeat(ends[:-1], np.diff(ends))
                new = place % (BLOCK * BLOCKS) == 0
                terms = term(words)
                sums = np.add.reduceat(rows[terms], np.flatnonzero(new))
                if back:
                    order = np.argsort(terms, kind="stable")
                    first = np.flatnonzero(np.diff(terms[order], prepend=-1))
                    total[terms[order][first]] += np.add.reduceat(sums[np.cumsum(new)[order] - 1], first)
                else:
                    total += sums.T @ sums
        parts = np.array_split(total, 32)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(32)), pa.array([p.tobytes() for p in parts], pa.binary())], ["part", "sums"])

    def merge(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(x, np.float32) for x in table["sums"].to_pylist())
        return pa.table({"part": table["part"][:1], "sums": pa.array([total.tobytes()], pa.binary())})

    kind = "part long, sums binary"
    # Sums of many tasks are merged in two steps, so that no group holds those of all.
    some = texts.mapInArrow(add, kind).groupBy("part", F.spark_partition_id() % 32).applyInArrow(merge, kind)
    found = some.groupBy("part").applyInArrow(merge, kind).orderBy("part").collect()
    return np.frombuffer(b"".join(r["sums"] for r in found), np.float32).reshape(-1, wide)


def latent_space(texts: DataFrame, weights: np.ndarray) -> np.ndarray:
    """Latent vector of each term, scaled so that all latent directions count alike.

    A randomised range finder passes over the texts' passages once, and once more to
    decompose their products within that range.
    """
    rng = np.random.default_rng(5)
    start = rng.standard_normal((TERMS, LATENT)).astype(np.float32) * weights[:, None]
    basis, _ = np.linalg.qr(_summed(texts, start, back=True) * weights[:, None])
    inner = _summed(texts, (basis * weights[:, None]).astype(np.float32), back=False)
    values, vectors = np.linalg.eigh(inner.astype(float))
    scale = 1 / np.sqrt(np.maximum(values, values.max() * 1e-6 + 1e-12))
    scale[-LEADING:] = 0
    return (weights[:, None] * (basis @ (vectors * scale))).astype(np.float32)


def unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def pieces(item: np.ndarray) -> list[np.ndarray]:
    """The parts of an item to search for: itself, or runs of a window's length that cover it if it is over two long."""
    size = BLOCK * BLOCKS
    if len(item) <= 2 * size:
        return [item]
    return [item[at:at + size] for at in [*range(0, len(item) - size, size), len(item) - size]]


def _searches(items: list[np.ndarray], rows: np.ndarray) -> list[tuple[int, int, np.ndarray, np.ndarray]]:
    """For each kind of window its block and number of blocks, and the items' numbers and vectors to compare with it."""
    kinds: dict[tuple[int, int], list[tuple[int, np.ndarray]]] = {}
    for i, item in enumerate(items):
        kind = (1, len(item)) if len(item) < SHORT else (BLOCK, BLOCKS)
        kinds.setdefault(kind, []).extend((i, rows[term(part)].sum(axis=0)) for part in pieces(item))
    return [(*kind, np.array([i for i, _ in parts]), unit(np.array([v for _, v in parts], np.float32)))
            for kind, parts in kinds.items()]


def common_words(item: list[int], text: list[int]) -> int:
    """Length of the longest common subsequence, with a bit for each word of the item."""
    places: dict[int, int] = {}
    for i, w in enumerate(item):
        places[w] = places.get(w, 0) | 1 << i
    full = left = (1 << len(item)) - 1
    for w in text:
        if hit := left & places.get(w, 0):
            left = (left + hit | left - hit) & full
    return len(item) - left.bit_count()


def leaks(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
          item: str = "item_id", passage: str = "text") -> DataFrame:
    """Documents that hold an item of the benchmark: key, item, cosine and share of common words.

    One row for each document and item.  Null and empty texts on either side match
    nothing.  Items are searched in blocks of about ITEMS, each in a pass of its own.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col(item).alias("item"), F.col(passage).alias("text")).where("text is not null")
    texts = docs.select(F.col(key).alias("doc"), F.col(text).alias("text"))
    rows = latent_space(texts.select("text").union(items.select("text")), term_weights(texts))
    types = {f.name: f.dataType.simpleString() for f in [*texts.schema, *items.schema]}
    kind, found = f"doc {types['doc']}, item {types['item']}, cosine double, common double", []
    blocks = max(1, -(-items.count() // ITEMS))
    for block in range(blocks):
        some = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()
        words = [W.word_hashes(pa.array([r["text"]]))[0] for r in some]
        known = [(r["item"], w) for r, w in zip(some, words, strict=True) if len(w)]
        searches = _searches([w for _, w in known], rows)
        shared = spark.sparkContext.broadcast((rows, searches, [(i, w.tolist()) for i, w in known]))
        found.append(texts.mapInArrow(_search(shared), kind))
    out = found[0]
    for more in found[1:]:
        out = out.union(more)
    return out.select(F.col("doc").alias(key), F.col("item").alias(item), "cosine", "common")


def _search(shared: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Finds the items of one block in batches of documents."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, searches, items = shared.value
        holds = np.zeros((len(items), TERMS), bool)
        for i, (_, item) in enumerate(items):
            holds[i, term(np.array(item, np.uint64))] = True
        lengths = np.array([len(item) for _, item in items])

        def candidates(words: np.ndarray, ends: np.ndarray) -> Iterator[np.ndarray]:
            """Strength, text, item, first word and length of the windows that resemble an item and share its words."""
            terms = term(words)
            for block, blocks, numbers, vectors in searches:
                found, (owner, first) = block_sums(words, ends, rows, block, blocks)
                found, start, size = unit(found), ends[owner] + first, block * blocks
                # A short window may miss words of a reworded item that stand beside it.
                beside = size if block == 1 else 0
                around = np.arange(-beside, size + beside)
                for some in np.array_split(np.arange(len(numbers)), len(found) * len(numbers) // COSINES + 1):
                    cosines = found @ vectors[some].T
                    hits = np.argwhere(cosines >= COSINE)
                    # Most candidates lack the item's words altogether; the rest are compared in order.
                    for h in np.array_split(hits, len(hits) // 100_000 + 1):
                        window, item = h[:, 0], numbers[some[h[:, 1]]]
                        at = start[window, None] + around
                        inside = (at >= ends[owner[window], None]) & (at < ends[owner[window] + 1, None])
                        shared_words = (holds[item[:, None], terms[np.where(inside, at, 0)]] & inside).sum(axis=1)
                        use = shared_words >= COMMON * np.minimum(lengths[item], size)
                        yield np.stack([cosines[h[:, 0], h[:, 1]], owner[window], item, start[window],
                                        np.full(len(h), size)], axis=1)[use]

        for batch in batches:
            keys, out = batch.column(0), []
            for at, part in W.slices(batch.column(1), 1 << 18) if items else ():
                words, ends = W.word_hashes(part)
                if not len(words):
                    continue
                hits = np.concatenate(list(candidates(words, ends)))
                best: set[tuple[int, int]] = set()
                for n in np.argsort(-hits[:, 0], kind="stable"):
                    doc, i, at_word, size = hits[n, 1:].astype(int).tolist()
                    if (doc, i) in best:
                        continue
                    name, item = items[i]
                    near = words[max(at_word - len(item), int(ends[doc])):
                                 min(at_word + size + len(item), int(ends[doc + 1]))].tolist()
                    share = common_words(item, near) / len(item)
                    answer = item[-ANSWER:]
                    if share >= COMMON and common_words(answer, near) >= ANSWERED * len(answer):
                        best.add((doc, i))
                        out.append((keys[at + doc].as_py(), name, float(hits[n, 0]), share))
            if out:
                names = ["doc", "item", "cosine", "common"]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*out, strict=True)], names)

    return search


def document_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold a passage of the benchmark."""
    return leaks(W.documents(spark, root), read_table(spark, root, "benchmark"))
