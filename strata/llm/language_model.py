"""Language-model scores from a log-frequency Bloom filter of n-gram counts.

The counts of all words and word pairs of the training texts are quantised to levels
that grow geometrically.  An n-gram of level l enters a Bloom filter l times, once for
each level up to its own; asking for level 1, 2 and so on until the filter says no
reads the level back.  The filter takes about two bytes for an n-gram, however long,
and is broadcast to the workers that score texts.

The filter is built in parts, one for each range of n-gram hashes, and grows with the
corpus.  Parts are broadcast in slices of bounded size; with more than one slice the
texts are read once for each, and their tokens' levels are filled in step by step.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import words as W
from strata.session import checkpoint_root

END = np.uint64(0x5BD1E9955BD1E995)
PROBES, BITS = 6, 12
#: Bytes of text for each part of the filter, and of filter for each broadcast.
PART_BYTES, SLICE_BYTES = 16 << 20, 256 << 20


def _levels() -> np.ndarray:
    out = [1]
    while out[-1] < 1 << 50:
        out.append(max(out[-1] + 1, out[-1] * 3 // 2))
    return np.array(out, np.int64)


#: Least count of each level (1, 2, 3, 4, 6, 9, ...), and the count that a level stands for.
LEAST = _levels()
MEANT = np.concatenate([[0.0], (LEAST + np.append(LEAST[1:], LEAST[-1] * 2) - 1) / 2])


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes with an end after each text, hashes of their pairs, and n + 1 offsets.

    The first word of a text is paired with the end of the text before.
    """
    words, ends = W.word_hashes(texts)
    words = np.insert(words, ends[1:], END)
    before = np.concatenate([[END], words[:-1]])
    return words, W.mixed(before * np.uint64(0x9E3779B97F4A7C15) + words), ends + np.arange(len(ends))


def _totals(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else []
    return keys[first], np.add.reduceat(counts, first) if len(keys) else counts


def _places(keys: np.ndarray, level: int, bits: np.ndarray | np.uint64) -> Iterator[np.ndarray]:
    """Bit numbers at which a level of each key is stored."""
    x = W.mixed(keys ^ np.uint64(level * 0xA24BAED4963EE407 & (1 << 64) - 1))
    low, high = x & np.uint64(0xFFFFFFFF), x >> np.uint64(32) | np.uint64(1)
    for k in range(PROBES):
        yield ((low + np.uint64(k) * high) % bits).astype(np.int64)


def build_filter(texts: DataFrame, text: str = "text") -> DataFrame:
    """The filter's parts, with exact word counts beside them: one row for each range of hashes.

    Each task counts its own texts first, so a frequent n-gram leaves a task once.
    """
    size = texts.agg(F.sum(F.octet_length(text))).first()[0] or 0
    power = max(4, int(size // PART_BYTES).bit_length())
    shift = np.uint64(64 - power)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def sent() -> Iterator[pa.RecordBatch]:
            for kind in (0, 1):
                keys, counts = np.unique(np.concatenate([h[kind] for h in held]), return_counts=True)
                part = (keys >> shift).astype(np.int32)
                first = np.flatnonzero(np.diff(part, prepend=-1))
                ends = np.append(first[1:], len(keys))
                yield pa.RecordBatch.from_arrays([
                    pa.array(part[first]), pa.array(np.full(len(first), kind, np.int32)),
                    pa.array([keys[a:b].tobytes() for a, b in zip(first, ends, strict=True)], pa.binary()),
                    pa.array([counts[a:b].astype(np.uint32).tobytes() for a, b in zip(first, ends, strict=True)],
                             pa.binary())], ["part", "kind", "keys", "counts"])
            held.clear()

        for batch in batches:
            for _, part in W.slices(batch.column(0)):
                held.append(tokens(part)[:2])
                if sum(len(h[0]) for h in held) > 3_000_000:
                    yield from sent()
        if held:
            yield from sent()

    def merge(table: pa.Table) -> pa.Table:
        by_kind = []
        for kind in (0, 1):
            rows = [(k, c) for t, k, c in zip(*(table[n].to_pylist() for n in ("kind", "keys", "counts")), strict=True)
                    if t == kind]
            by_kind.append(_totals(np.frombuffer(b"".join(k for k, _ in rows), np.uint64),
                                   np.frombuffer(b"".join(c for _, c in rows), np.uint32).astype(np.int64)))
        (words, n), (pairs, m) = by_kind
        keys = np.concatenate([words, pairs ^ np.uint64(1)])
        level = np.searchsorted(LEAST, np.concatenate([n, m]), side="right")
        bits = max(64, int(level.sum()) * BITS + 7 & ~7)
        flags = np.zeros(bits, bool)
        for at in range(1, int(level.max(initial=0)) + 1):
            for place in _places(keys[level >= at], at, np.uint64(bits)):
                flags[place] = True
        return pa.table({
            "part": table["part"][:1], "filter": pa.array([np.packbits(flags).tobytes()], pa.binary()),
            "words": pa.array([words.tobytes()], pa.binary()), "counts": pa.array([n.tobytes()], pa.binary()),
            "n_tokens": pa.array([int(n.sum())]), "n_distinct": pa.array([len(words)])})

    counted = texts.select(text).mapInArrow(count, "part int, kind int, keys binary, counts binary")
    return counted.groupBy("part").applyInArrow(
        merge, "part int, filter binary, words binary, counts binary, n_tokens long, n_distinct long").withColumn(
        "power", F.lit(power))


class Slice:
    """Some parts of the filter, ready for look-ups."""

    def __init__(self, rows: list, power: int) -> None:
        rows = sorted(rows, key=lambda r: r["part"])
        self.shift = np.uint64(64 - power)
        self.bits, self.start = np.zeros(1 << power, np.uint64), np.zeros(1 << power, np.int64)
        at = 0
        for r in rows:
            self.bits[r["part"]], self.start[r["part"]] = len(r["filter"]) * 8, at
            at += len(r["filter"])
        self.flags = np.frombuffer(b"".join([r.pop("filter") for r in rows]), np.uint8)
        self.words = np.frombuffer(b"".join([r.pop("words") for r in rows]), np.uint64)
        self.counts = np.frombuffer(b"".join([r.pop("counts") for r in rows]), np.int64)

    def level(self, keys: np.ndarray, pair: int) -> np.ndarray:
        """Level of each n-gram; 0 if it was not seen or lies in another slice."""
        keys, back = np.unique(keys, return_inverse=True)
        part = (keys >> self.shift).astype(np.int64)
        found = np.zeros(len(keys), np.uint8)
        left, at = np.flatnonzero(self.bits[part]), 0
        while len(left):
            at += 1
            start, hit = self.start[part[left]], np.ones(len(left), np.uint8)
            for place in _places(keys[left] ^ np.uint64(pair), at, self.bits[part[left]]):
                hit &= self.flags[start + (place >> 3)] >> (7 - (place & 7)).astype(np.uint8)
            left = left[hit & 1 == 1]
            found[left] = at
        return found[back]

    def count(self, keys: np.ndarray) -> np.ndarray:
        """Exact count of each word."""
        if not len(self.words):
            return np.zeros(len(keys), np.int64)
        keys, back = np.unique(keys, return_inverse=True)
        at = np.minimum(np.searchsorted(self.words, keys), len(self.words) - 1)
        return np.where(self.words[at] == keys, self.counts[at], 0)[back]


def look_up(shared: Broadcast, power: int, scale: float, first: bool) -> Callable[..., Column]:
    """A function of a text and what earlier slices found for it, that adds what one slice finds."""
    @F.arrow_udf("levels binary, n_tokens long, n_known long, base double")
    def look(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        held = shared.value
        if "slice" not in held:  # a worker keeps the slice for its later tasks, and its parts only once
            held["slice"] = Slice(held.pop("rows"), power)
        part = held["slice"]
        for column, seen in batches:
            out = []
            for at, some in W.slices(column):
                words, pairs, ends = tokens(some)
                levels = np.stack([part.level(words, 0), part.level(pairs, 1)], axis=1)
                counts = part.count(words)
                known = np.add.reduceat((counts > 0).astype(np.int64), ends[:-1])
                base = np.add.reduceat(np.log10((counts + 0.1) / 0.1), ends[:-1])
                for i in range(len(some)):
                    own, n = levels[ends[i]:ends[i + 1]], int(ends[i + 1] - ends[i])
                    old = None if first else seen[at + i].as_py()
                    if old:
                        own = np.maximum(own, np.frombuffer(old["levels"], np.uint8).reshape(-1, 2))
                    out.append({
                        "levels": own.tobytes(), "n_tokens": n,
                        "n_known": int(known[i]) + (old["n_known"] if old else 0),
                        "base": float(base[i]) + (old["base"] if old else n * np.log10(0.1 / scale))})
            yield pa.array(out, pa.struct([("levels", pa.binary()), ("n_tokens", pa.int64()),
                                           ("n_known", pa.int64()), ("base", pa.float64())]))

    return look


def token_levels(levels: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Levels of each token of a text, of its pair and of the word before it; before the first is the end."""
    own, pair = np.frombuffer(levels, np.uint8).reshape(-1, 2).T
    return own, pair, np.concatenate([own[-1:], own[:-1]])


class Model:
    """A filter table written to shared storage, with the totals of its training texts."""

    def __init__(self, texts: DataFrame, text: str = "text") -> None:
        checkpoint_root(texts.sparkSession)
        self.table = build_filter(texts, text).checkpoint()
        size = F.length("filter") + F.length("words") + F.length("counts")
        parts = self.table.select("part", "power", "n_tokens", "n_distinct", size.alias("size")).orderBy("part").collect()
        self.tokens, self.distinct = sum(r["n_tokens"] for r in parts), sum(r["n_distinct"] for r in parts)
        self.power = parts[0]["power"] if parts else 0
        self.slices: list[list[int]] = [[]]
        held = 0
        for r in parts:
            if held and held + r["size"] > SLICE_BYTES:
                self.slices.append([])
                held = 0
            self.slices[-1].append(r["part"])
            held += r["size"]
        self.weights = np.zeros(len(MEANT))
        #: The slice that was broadcast last; with a single slice it is sent once for all uses.
        self.sent: tuple[int, Broadcast | None] = (-1, None)

    def annotated(self, texts: DataFrame, text: str = "text") -> DataFrame:
        """``texts`` with ``__seen``: each token's levels, alone and in its pair, and exact base figures."""
        spark = texts.sparkSession
        texts = texts.withColumn("__seen", F.lit(None).cast("struct<levels:binary,n_tokens:long,n_known:long,base:double>"))
        for k, parts in enumerate(self.slices):
            if k != self.sent[0]:
                rows = self.table.where(F.col("part").isin(parts)).select("part", "filter", "words", "counts")
                # One partition at a time, so that Spark's driver never holds a slice twice.
                self.sent = k, spark.sparkContext.broadcast({"rows": [r.asDict() for r in rows.toLocalIterator()]})
            shared = self.sent[1]
            look = look_up(shared, self.power, self.tokens + 0.1 * (self.distinct + 1), first=k == 0)
            texts = texts.withColumn("__seen", look(F.col(text), F.col("__seen")))
            if k + 1 < len(self.slices):
                texts = texts.checkpoint()
        return texts

    def chances(self, own: np.ndarray, pair: np.ndarray, before: np.ndarray,
                less: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """Chance of each token by its pair and by itself, from the levels of both and of the word before it.

        ``less`` is taken off all counts, to leave out the text itself when it was trained on.
        """
        def count(x: np.ndarray) -> np.ndarray:
            return np.maximum(MEANT[x] - less, 0)
        alone = (count(own) + max(self.distinct, 1) / (self.distinct + 1)) / (self.tokens + self.distinct or 1)
        return np.minimum(count(pair) / np.maximum(count(before), 1), 1), alone

    def fit_weights(self, texts: DataFrame, text: str = "text") -> None:
        """Fit how far to trust pairs, by the level of their first word, on all training texts.

        Tokens with the same levels count alike, so the cluster adds up how many there are of each kind.
        """
        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = Counter()
            for batch in batches:
                kinds = [np.zeros(0, np.int64)]
                for levels in batch.column(0):
                    own, pair, before = (x.astype(np.int64) for x in token_levels(levels.as_py()))
                    kinds.append(own << 16 | pair << 8 | before)
                found, n = np.unique(np.concatenate(kinds), return_counts=True)
                total.update(dict(zip(found.tolist(), n.tolist(), strict=True)))
            yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.int64()), pa.array(list(total.values()), pa.int64())],
                                             ["kind", "n"])

        levels = self.annotated(texts, text).select("__seen.levels")
        rows = levels.mapInArrow(count, "kind long, n long").groupBy("kind").agg(F.sum("n")).orderBy("kind").collect()
        if not rows:
            return
        kind, n = np.array(rows, np.int64).T
        before = kind & 255
        pair, alone = self.chances(kind >> 16, kind >> 8 & 255, before, 1)
        weights = np.full(len(MEANT), 0.5)
        total = np.bincount(before, n, len(MEANT)) + 2
        for _ in range(20):
            w = weights[before]
            weights = (np.bincount(before, n * w * pair / (w * pair + (1 - w) * alone), len(MEANT)) + 0.02) / total
        self.weights = weights

    def score(self, levels: Column) -> Column:
        """The model's log10 probability of a text from its tokens' levels."""
        spark = SparkSession.getActiveSession()
        known = {"tokens": self.tokens, "distinct": self.distinct, "weights": self.weights}
        shared, chances = spark.sparkContext.broadcast(known), Model.chances

        @F.arrow_udf("double")
        def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            model = SimpleNamespace(**shared.value)
            for column in batches:
                out = []
                for x in column:
                    own, pair, before = token_levels(x.as_py())
                    pair, alone = chances(model, own, pair, before)
                    w = model.weights[before]
                    out.append(float(np.log10(w * pair + (1 - w) * alone).sum()))
                yield pa.array(out, pa.float64())

        return run(levels)


def scored(texts: DataFrame, training: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``texts`` with the score of each whole text under a model of the ``training`` texts.

    Adds n_tokens, n_known, train_tokens, base_score (word counts alone, smoothed by a
    tenth) and score.  A null or empty text is a single end.  Without training texts all
    words are unknown and the scores still are finite.
    """
    model = Model(training, text)
    model.fit_weights(training, text)
    seen = model.annotated(texts, text)
    return seen.withColumns({
        "n_tokens": F.col("__seen.n_tokens"), "n_known": F.col("__seen.n_known"),
        "train_tokens": F.lit(model.tokens).cast("long"), "base_score": F.col("__seen.base"),
        "score": model.score(F.col("__seen.levels"))}).drop("__seen")


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score of every document; a tenth of the documents is held out from training."""
    docs = W.documents(spark, root).select("doc_id", "text")
    held_out = W.remainder(F.col("doc_id"), 10) == 0
    return scored(docs.withColumn("held_out", held_out), docs.where(~held_out)).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
