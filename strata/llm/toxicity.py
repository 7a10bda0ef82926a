"""Toxicity scores from a bidirectional gated recurrent network.

The network reads a window of words.  Each word enters as an embedding of its own
(if it is in the vocabulary) and the mean of embeddings of its characters, so that
unknown spellings still say something.  One recurrent pass runs forward, one
backward; attention pools their states into the window's score.  Windows overlap
by half and cover the whole text; the text's score is that of its worst window.

Only texts are labelled, not windows.  Training first takes every window of a toxic
text as toxic; later rounds keep those that the network itself finds toxic, and at
least the worst one of each text.  Of clean texts, each round takes the worst window
and a random choice of others.

All labelled texts are learnt from.  A first block of them trains a network from
scratch in one task.  If there are more, every task goes on from it over its own
texts, the mean of the tasks' networks is taken, and this is repeated.  The scores of
all labelled texts then decide where the border between clean and toxic lies.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import words as W
from strata.sources.tables import read_table

WINDOW, STRIDE = 32, 16
STATE, WORD, CHARACTER = 12, 12, 8
PLACES = 8
EDGES = ".,;:!?\"'()[]{}*#$%&|<>-_"
#: Words with an embedding of their own: the most frequent ones that stand in so many texts or more.
VOCABULARY, FEWEST_TEXTS = 20_000, 4
#: Rounds over the first block of texts, and further ones over all texts if one block does not hold them.
EPOCHS, PASSES = 6, 2
#: Bytes of text in the first block; later a task learns from half as many at once.
BLOCK = 8 << 20
#: Rows that a network is cut into, so that the means of many networks are taken by several tasks.
PIECES = 16


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def new_network(rng: np.random.Generator, words: int) -> dict[str, np.ndarray]:
    def normal(*shape: int, scale: float) -> np.ndarray:
        return (rng.standard_normal(shape) * scale).astype(np.float32)

    net = {"word": normal(words + 1, WORD, scale=0.3), "char": normal(256 * PLACES, CHARACTER, scale=0.3),
           "attend": normal(2 * STATE, scale=0.3), "out": normal(2 * STATE, scale=0.3),
           "bias": np.zeros(1, np.float32)}
    for way in ("ahead", "back"):
        net[f"{way}_in"] = normal(WORD + CHARACTER, 3 * STATE, scale=0.3)
        net[f"{way}_state"] = normal(STATE, 3 * STATE, scale=0.3)
        net[f"{way}_bias"] = np.zeros(3 * STATE, np.float32)
    return net


class Spellings:
    """Vocabulary numbers and characters of a list of distinct words."""

    def __init__(self, words: list[bytes], vocabulary: dict[str, int]) -> None:
        plain = [w.decode(errors="replace").strip(EDGES).lower() for w in words]
        self.ids = np.array([vocabulary.get(w, 0) for w in plain], np.int64)
        raw = [w.encode() or b" " for w in plain]
        self.sizes = np.array([len(r) for r in raw], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        places = np.arange(self.sizes.sum()) - np.repeat(self.starts, self.sizes)
        self.chars = np.frombuffer(b"".join(raw), np.uint8).astype(np.int64) * PLACES + np.minimum(places, PLACES - 1)

    def take(self, at: np.ndarray) -> Spellings:
        """Those of the words numbered ``at``."""
        out = object.__new__(Spellings)
        out.ids, out.sizes = self.ids[at], self.sizes[at]
        out.starts = np.cumsum(out.sizes) - out.sizes
        out.chars = self.chars[np.arange(out.sizes.sum()) + np.repeat(self.starts[at] - out.starts, out.sizes)]
        return out

    def inputs(self, net: dict[str, np.ndarray]) -> np.ndarray:
        chars = np.add.reduceat(net["char"][self.chars], self.starts) / self.sizes[:, None]
        return np.hstack([net["word"][self.ids], chars]).astype(np.float32)


def windows(n: int) -> np.ndarray:
    """Word positions of the windows over a text of ``n`` words; -1 where the text is over."""
    starts = np.arange(0, max(n - WINDOW + STRIDE, 1), STRIDE)
    at = starts[:, None] + np.arange(WINDOW)
    return np.where(at < n, at, -1)


def run_states(gates: np.ndarray, weights: np.ndarray, trace: list | None = None) -> np.ndarray:
    """States of both recurrent passes; ``gates``: time x direction x 3 STATE x window, the inputs' part.

    The second direction runs from the last word to the first.  States are returned at their words.
    """
    h = np.zeros((2, STATE, gates.shape[3]), np.float32)
    out = np.empty((len(gates), *h.shape), np.float32)
    x = np.empty(gates.shape[1:], np.float32)
    for t in range(len(gates)):
        x[0], x[1] = gates[t, 0], gates[-1 - t, 1]
        s = weights @ h
        zr = _sigmoid(x[:, :2 * STATE] + s[:, :2 * STATE])
        z, r = zr[:, :STATE], zr[:, STATE:]
        c = np.tanh(x[:, 2 * STATE:] + r * s[:, 2 * STATE:])
        if trace is not None:
            trace.append((h, z, r, c, s[:, 2 * STATE:]))
        h = c + z * (h - c)
        out[t, 0], out[-1 - t, 1] = h
    return out


def pool(net: dict[str, np.ndarray], states: np.ndarray, there: np.ndarray) -> tuple[np.ndarray, ...]:
    """Attention weights, pooled states and window scores; ``there``: time x window."""
    a = np.where(there, net["attend"] @ states, np.float32(-1e9))
    a = np.exp(a - a.max(axis=0))
    a /= a.sum(axis=0)
    pooled = np.einsum("tb,thb->hb", a, states)
    return a, pooled, _sigmoid(net["out"] @ pooled + net["bias"])


def gates_at(gates: np.ndarray, at: np.ndarray, there: np.ndarray) -> np.ndarray:
    """Rows ``at`` (time x window) of ``gates`` in the order of ``run_states``; zero where no word is there."""
    x = gates[at]
    if not there.all():
        x *= there[..., None]
    return np.ascontiguousarray(x.transpose(0, 2, 1)).reshape(len(at), 2, 3 * STATE, -1)


def state_weights(net: dict[str, np.ndarray]) -> np.ndarray:
    return np.stack([net["ahead_state"].T, net["back_state"].T])


def window_scores(net: dict[str, np.ndarray], gates: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Scores of windows of rows of ``gates`` (both directions side by side); -1: no word."""
    out, weights = np.empty(len(rows), np.float32), state_weights(net)
    for k in range(0, len(rows), 256):  # few enough for the processor's cache
        at = rows[k:k + 256].T
        there = at >= 0
        states = run_states(gates_at(gates, at, there), weights).reshape(len(at), 2 * STATE, -1)
        out[k:k + 256] = pool(net, states, there)[2]
    return out


def input_gates(net: dict[str, np.ndarray], x: np.ndarray) -> np.ndarray:
    return np.hstack([x @ net["ahead_in"] + net["ahead_bias"], x @ net["back_in"] + net["back_bias"]])


def gradients(net: dict[str, np.ndarray], words: Spellings, at: np.ndarray, labels: np.ndarray) -> dict:
    """Gradients of the mean log loss over a batch of windows; each row of ``words`` stands in one of them."""
    there = at >= 0
    x, weights = words.inputs(net), state_weights(net)
    trace: list = []
    states = run_states(gates_at(input_gates(net, x), at, there), weights, trace).reshape(len(at), 2 * STATE, -1)
    a, pooled, p = pool(net, states, there)
    d = ((p - labels) / len(labels)).astype(np.float32)
    grads = {"out": pooled @ d, "bias": d.sum(keepdims=True)}
    dpooled = net["out"][:, None] * d
    da = np.einsum("hb,thb->tb", dpooled, states)
    da = a * (da - (a * da).sum(axis=0))
    grads["attend"] = np.einsum("tb,thb->h", da, states)
    part = (a[:, None] * dpooled + da[:, None] * net["attend"][:, None]).reshape(len(at), 2, STATE, -1)
    dgates, dweights = np.empty((len(at), 2, 3 * STATE, at.shape[1]), np.float32), np.zeros_like(weights)
    dh = np.zeros_like(part[0])
    for t in reversed(range(len(at))):
        h, z, r, c, s = trace[t]
        dh = dh + np.stack([part[t, 0], part[-1 - t, 1]])
        dc = dh * (1 - z) * (1 - c * c)
        dz, dr = dh * (h - c) * z * (1 - z), dc * s * r * (1 - r)
        ds = np.concatenate([dz, dr, dc * r], axis=1)
        dgates[t, 0], dgates[-1 - t, 1] = np.concatenate([dz, dr, dc], axis=1)
        dweights += ds @ h.transpose(0, 2, 1)
        dh = dh * z + weights.transpose(0, 2, 1) @ ds
    flat = at[there]
    order = np.argsort(flat, kind="stable")
    firsts = np.searchsorted(flat[order], np.arange(len(x)))
    by_word = np.add.reduceat(dgates.reshape(len(at), 6 * STATE, -1).transpose(0, 2, 1)[there][order], firsts)
    dx = np.zeros_like(x)
    for k, way in enumerate(("ahead", "back")):
        own = by_word[:, 3 * STATE * k:3 * STATE * (k + 1)]
        grads |= {f"{way}_state": dweights[k].T, f"{way}_in": x.T @ own, f"{way}_bias": own.sum(axis=0)}
        dx += own @ net[f"{way}_in"].T
    chars = np.repeat(dx[:, WORD:] / words.sizes[:, None], words.sizes, axis=0)
    return grads | {"word": sums_at(words.ids, dx[:, :WORD], len(net["word"])),
                    "char": sums_at(words.chars, chars, len(net["char"]))}


def sums_at(at: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """``size`` rows: sums of the rows of ``values`` with the same number in ``at``."""
    return np.stack([np.bincount(at, column, size) for column in values.T], axis=1).astype(np.float32)


def balance(scores: np.ndarray, toxic: np.ndarray, clean: np.ndarray) -> np.float32:
    """Log odds of the score that parts toxic from clean texts with the fewest errors.

    ``toxic`` and ``clean`` count the texts of each score.
    """
    order = np.argsort(-scores, kind="stable")
    errors = np.cumsum((clean - toxic)[order])
    k = int(errors.argmin())
    cut = np.clip((scores[order][k] + scores[order][min(k + 1, len(order) - 1)]) / 2, 0.01, 0.99)
    return np.float32(np.log(cut / (1 - cut)))


def text_counts(texts: Iterable[bytes]) -> Counter:
    """In how many texts each word stands, without case and punctuation around it."""
    class Plain(dict):
        def __missing__(self, word: bytes) -> str:
            self[word] = plain = word.decode(errors="replace").strip(EDGES).lower()
            return plain

    plain, seen = Plain(), Counter()
    for text in texts:
        seen.update({plain[w] for w in set(text.split())})
    del seen[""]
    return seen


class Examples:
    """The windows of labelled texts: ``rows`` of distinct ``words``, with the text that owns each."""

    def __init__(self, texts: list[bytes], labels: Iterable[int], vocabulary: dict[str, int]) -> None:
        split = [t.split() for t in texts]
        distinct = sorted({w for ws in split for w in ws})
        self.words = Spellings(distinct, vocabulary)
        number = {w: i for i, w in enumerate(distinct)}
        rows = [np.zeros((0, WINDOW), np.int32)]
        for ws in split:
            if ws:
                rows.append(np.array([number[w] for w in ws] + [-1], np.int32)[windows(len(ws))])
        self.labels = np.array([label for label, ws in zip(labels, split, strict=True) if ws], np.float32)
        self.owner = np.repeat(np.arange(len(self.labels)), np.array([len(r) for r in rows[1:]], np.int64))
        self.rows = np.vstack(rows)

    def worst(self, scores: np.ndarray) -> np.ndarray:
        """The highest of the windows' ``scores`` in each text."""
        out = np.zeros(len(self.labels), np.float32)
        np.maximum.at(out, self.owner, scores)
        return out


class Training:
    """Goes on training ``net`` (with Adam), one block of texts after the other."""

    def __init__(self, net: dict[str, np.ndarray], seed: int) -> None:
        self.net, self.rng, self.steps = net, np.random.default_rng(seed), 0
        self.moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in net.items()}

    def scores(self, examples: Examples) -> np.ndarray:
        return window_scores(self.net, input_gates(self.net, examples.words.inputs(self.net)), examples.rows)

    def learn(self, examples: Examples, epoch: int) -> None:
        """One round over the windows of ``examples``; later epochs take smaller steps."""
        if not len(examples.rows):
            return
        rng, owner, rows = self.rng, examples.owner, examples.rows
        truth = examples.labels[owner]
        p = self.scores(examples) if epoch else rng.random(len(rows)).astype(np.float32)
        telling = p == examples.worst(p)[owner]
        toxic = np.flatnonzero((truth == 1) & (telling | (epoch < 2) | (p >= 0.5)))
        clean = np.flatnonzero((truth == 0) & ~telling)
        use = rng.permutation(np.concatenate([
            toxic, np.flatnonzero((truth == 0) & telling), rng.permutation(clean)[:len(toxic)]]))
        for k in range(0, len(use), 256):
            batch = rows[use[k:k + 256]].T
            own, at = np.unique(batch, return_inverse=True)
            gap = int(own[0] < 0)
            words = examples.words.take(own[gap:])
            words.ids[rng.random(len(words.ids)) < 0.1] = 0  # so that the characters are learnt too
            self.step(gradients(self.net, words, at.reshape(batch.shape) - gap, truth[use[k:k + 256]]), 0.01 / (1 + epoch))

    def step(self, grads: dict[str, np.ndarray], rate: float) -> None:
        self.steps += 1
        for name, g in grads.items():
            m, v = self.moments[name]
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            self.net[name] -= rate * (m / (1 - 0.9 ** self.steps)) / (np.sqrt(v / (1 - 0.99 ** self.steps)) + 1e-8)


def train(texts: list[bytes], labels: list[int], epochs: int = EPOCHS, seed: int = 7,
          vocabulary: dict[str, int] | None = None) -> dict:
    """Fit a network on whole texts with labels 0 and 1; the vocabulary is theirs unless given."""
    if vocabulary is None:
        seen = text_counts(texts)
        # Equally frequent words are put in order, so that equal texts give an equal model in every process.
        known = sorted((w for w, n in seen.items() if n >= FEWEST_TEXTS), key=lambda w: (-seen[w], w))[:VOCABULARY]
        vocabulary = {w: i + 1 for i, w in enumerate(known)}
    training = Training(new_network(np.random.default_rng(seed), len(vocabulary)), seed)
    examples = Examples(texts, labels, vocabulary)
    for epoch in range(epochs):
        training.learn(examples, epoch)
    if len(examples.rows):
        worst = examples.worst(training.scores(examples))
        training.net["bias"] -= balance(worst, examples.labels, 1 - examples.labels)
    return {"net": training.net, "vocabulary": vocabulary}


def _packed(net: dict[str, np.ndarray]) -> np.ndarray:
    return np.concatenate([net[k].ravel() for k in sorted(net)])


def _unpacked(values: np.ndarray, like: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    names = sorted(like)
    parts = np.split(values, np.cumsum([like[k].size for k in names])[:-1])
    return {k: part.reshape(like[k].shape).copy() for k, part in zip(names, parts, strict=True)}


def known_words(texts: DataFrame) -> dict[str, int]:
    """Numbers from 1 for the most frequent words of the column ``text``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, part in W.slices(batch.column(0), BLOCK):
                seen = text_counts(W.raw_texts(part))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())], ["word", "n"])

    found = (texts.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
             .where(F.col("n") >= FEWEST_TEXTS).orderBy(F.desc("n"), "word").limit(VOCABULARY).collect())
    return {r["word"]: i + 1 for i, r in enumerate(found)}


def first_network(texts: DataFrame, vocabulary: dict[str, int]) -> dict:
    """A model trained from scratch, in one task, on ``texts`` (text, label) of about one block."""
    shared = texts.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = pa.Table.from_batches(batches, pa.schema([("text", pa.string()), ("label", pa.int32())]))
        raw = [t for column in block["text"].chunks for t in W.raw_texts(column)]
        net = train(raw, block["label"].to_pylist(), vocabulary=shared.value)["net"]
        yield pa.RecordBatch.from_arrays([pa.array([_packed(net).tobytes()])], ["net"])

    one = texts.repartition(1).sortWithinPartitions(F.xxhash64("text"), "text", "label").select("text", "label")
    found = one.mapInArrow(run, "net binary").collect()
    net = new_network(np.random.default_rng(7), len(vocabulary))
    if found:  # none if a few very long texts leave the first block empty
        net = _unpacked(np.frombuffer(found[0]["net"], np.float32), net)
    return {"net": net, "vocabulary": vocabulary}


def improved(texts: DataFrame, model: dict, epoch: int) -> dict:
    """``model`` after a round over all ``texts`` (text, label): the mean of what each task makes of it."""
    shared = texts.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext
        task = TaskContext.get().partitionId()
        net = {k: v.copy() for k, v in shared.value["net"].items()}
        vocabulary, training = shared.value["vocabulary"], Training(net, task)
        for batch in batches:
            for at, part in W.slices(batch.column(0), BLOCK // 2):
                labels = batch.column(1).slice(at, len(part)).to_pylist()
                training.learn(Examples(W.raw_texts(part), labels, vocabulary), epoch)
        if training.steps:
            pieces = [p.tobytes() for p in np.array_split(_packed(net), PIECES)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(PIECES), pa.int32()), pa.array([task] * PIECES, pa.int32()),
                 pa.array([training.steps] * PIECES, pa.int64()), pa.array(pieces)], ["piece", "task", "steps", "net"])

    def mean(table: pa.Table) -> pa.Table:
        table = table.sort_by("task")
        nets = np.array([np.frombuffer(v, np.float32) for v in table["net"].to_pylist()])
        values = np.average(nets, axis=0, weights=table["steps"].to_numpy()).astype(np.float32)
        return pa.table({"piece": table["piece"][:1], "net": pa.array([values.tobytes()])})

    nets = texts.select("text", "label").mapInArrow(run, "piece int, task int, steps long, net binary")
    pieces = nets.groupBy("piece").applyInArrow(mean, "piece int, net binary").collect()
    values = np.frombuffer(b"".join(r["net"] for r in sorted(pieces, key=lambda r: r["piece"])), np.float32)
    return {**model, "net": _unpacked(values, model["net"])}


def fit(docs: DataFrame, labels: DataFrame, text: str = "text", label: str = "toxic", key: str = "doc_id",
        block: int = BLOCK) -> dict:
    """Train on all labelled texts; the first ``block`` bytes or so of them from scratch.

    Rows without a label or a key are left out; without texts of both labels the model is empty.
    """
    labels = labels.where(F.col(label).isin(0, 1)).select(key, F.col(label).cast("int").alias("label"))
    found = docs.select(key, F.col(text).alias("text")).join(labels, key).where(F.col("text").rlike(r"[^ \t-\r]"))
    place = F.xxhash64(key)
    # Tasks learn from texts in a random order that is the same in every run.
    texts = W.saved(found.select(place.alias("place"), "text", "label").repartition("place")
                    .sortWithinPartitions("place", "text", "label"))
    sizes = texts.groupBy("label").agg(F.sum(F.octet_length("text")).alias("size")).collect()
    if len(sizes) < 2:
        return {}
    blocks = -(-sum(r["size"] for r in sizes) // block)
    model = first_network(texts.where(F.pmod("place", F.lit(blocks)) == 0), known_words(texts))
    if blocks == 1:
        return model
    for k in range(PASSES):
        model = improved(texts, model, 2 + 2 * k)
    scores = texts.select(F.round(toxicity(F.col("text"), model), 4).alias("score"), "label")
    counts = scores.groupBy("score").agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean")).toArrow()
    model["net"]["bias"] -= balance(*(counts[c].to_numpy() for c in ("score", "toxic", "clean")))
    return model


def toxicity(text: Column, model: dict) -> Column:
    """Score from 0 to 1 of each whole text: that of its most toxic window.

    Null texts, texts without a word, and all texts if the model is empty score 0.
    """
    shared = SparkSession.getActiveSession().sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = shared.value
        if model:
            net = model["net"]
            table = model.get("rows") or W.WordRows(
                lambda words: input_gates(net, Spellings(words, model["vocabulary"]).inputs(net)), 6 * STATE, 250_000)
            model["rows"] = table
        for texts in batches:
            scores = np.zeros(len(texts))
            for at, part in W.slices(texts, 1 << 20) if model else ():
                split = [t.split() for t in W.raw_texts(part)]
                ids = np.append(table.find([w for ws in split for w in ws]), -1)
                base, rows, owner = 0, [], []
                for k, ws in enumerate(split):
                    if ws:
                        own = windows(len(ws))
                        rows.append(np.where(own < 0, -1, own + base))
                        owner += [at + k] * len(own)
                        base += len(ws)
                if rows:
                    np.maximum.at(scores, owner, window_scores(net, table.rows, ids[np.vstack(rows)]))
            yield pa.array(scores, pa.float64())

    return run(text)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document; a fifth of the documents is held out from training."""
    docs = W.documents(spark, root).select("doc_id", "text")
    held_out = W.remainder(F.col("doc_id"), 5) == 0
    model = fit(docs, read_table(spark, root, "labels").where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), toxicity(F.col("text"), model).alias("score")).select(
        "*", (F.col("score") >= 0.5).cast("int").alias("predicted"))
