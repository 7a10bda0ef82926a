"""Language identification with unigram pieces, summed over all segmentations.

Each language gives every piece of a fixed public vocabulary a probability.  The
probability of a word is the sum over all ways to cut it into pieces, which a
forward pass over the word's bytes adds up; expectation-maximisation fits the
piece probabilities with the same sums.  A text's probability is the product over
its words, so each distinct word is worked out once per worker.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import words as W

#: Longer words are cut into parts of so many bytes, which count as separate words.
LONGEST = 40
ROUNDS = 4
#: Bounds of the sample that the model is fitted on: texts of each language, and distinct words.
SAMPLE_TEXTS, SAMPLE_WORDS = 1500, 60_000
RESULT = "lang string, score double"


def read_pieces(file: bytes) -> dict[str, np.ndarray]:
    """Pieces of a rank file (a base64 piece and its number on each line), in order of their hash."""
    lines = [(base64.b64decode(a), int(b)) for a, b in map(bytes.split, file.splitlines())]
    sizes = np.array([len(piece) for piece, _ in lines])
    ends = np.cumsum(sizes)
    sums = W.byte_sums(b"".join(piece for piece, _ in lines))
    keys = W.span_keys(sums, ends - sizes, ends)
    order = np.argsort(keys)
    return {"keys": keys[order], "ids": np.array([i for _, i in lines])[order], "longest": sizes.max()}


def _parts(word: bytes) -> list[bytes]:
    """A word as the vocabulary writes it, lower-case after a space, in parts of bounded length."""
    word = b" " + word.decode(errors="replace").lower().encode()
    return [word[i:i + LONGEST] for i in range(0, len(word), LONGEST)]


def lattice(parts: list[bytes], pieces: dict[str, np.ndarray]) -> list[tuple[np.ndarray, ...]]:
    """For each end position: the part, start and piece of every piece that ends there.

    Substrings are looked up by hash, all of one length at a time.
    """
    sizes = np.array([len(p) for p in parts])
    first = np.cumsum(sizes) - sizes
    sums = W.byte_sums(b"".join(parts))
    found = []
    for length in range(1, min(LONGEST, int(pieces["longest"])) + 1):
        fit = np.flatnonzero(sizes >= length)
        starts = sizes[fit] - length + 1
        part = np.repeat(fit, starts)
        i = np.arange(starts.sum()) - np.repeat(np.cumsum(starts) - starts, starts)
        at = first[part] + i
        key = W.span_keys(sums, at, at + length)
        where = np.minimum(np.searchsorted(pieces["keys"], key), len(pieces["keys"]) - 1)
        hit = pieces["keys"][where] == key
        found.append(np.stack([i[hit] + length, part[hit], i[hit], pieces["ids"][where[hit]]]))
    j, part, i, piece = np.concatenate(found, axis=1)
    order = np.argsort(j * len(parts) + part, kind="stable")
    cuts = np.searchsorted(j[order], np.arange(LONGEST + 2))
    return [tuple(x[order[a:b]] for x in (part, i, piece)) for a, b in zip(cuts, cuts[1:], strict=False)]


def forward(n: int, edges: list[tuple[np.ndarray, ...]], chances: np.ndarray) -> np.ndarray:
    """Sums over all segmentations of each part's first bytes: part x position x language."""
    sums = np.zeros((n, LONGEST + 1, chances.shape[1]))
    sums[:, 0] = 1
    for j, (part, i, piece) in enumerate(edges):
        if len(part):
            first = np.flatnonzero(np.diff(part, prepend=-1))
            sums[part[first], j] = np.add.reduceat(sums[part, i] * chances[piece], first)
    return sums


def fit_pieces(words: list[bytes], counts: np.ndarray, pieces: dict[str, np.ndarray],
               rounds: int = ROUNDS) -> np.ndarray:
    """Piece probabilities of each language from words and how often each language has them."""
    split = [(p, k) for k, w in enumerate(words) for p in _parts(w)]
    parts, counts = [p for p, _ in split], counts[[k for _, k in split]]
    size, edges = int(pieces["ids"].max()) + 1, lattice(parts, pieces)
    rows, lengths = np.arange(len(parts)), np.array([len(p) for p in parts])
    chances = np.full((size, counts.shape[1]), 1 / size)
    for _ in range(rounds):
        ahead = forward(len(parts), edges, chances)
        behind = np.zeros_like(ahead)
        behind[rows, lengths] = counts / np.maximum(ahead[rows, lengths], 1e-300)
        used = np.full_like(chances, 0.01)
        for j in range(LONGEST, 0, -1):
            part, i, piece = edges[j]
            if len(part):
                onward = chances[piece] * behind[part, j]
                behind[part, i] += onward
                onward *= ahead[part, i]
                for k in range(used.shape[1]):
                    used[:, k] += np.bincount(piece, onward[:, k], size)
        chances = used / used.sum(axis=0)
    return chances


def fit(labelled: DataFrame, vocabulary: bytes, text: str = "text", lang: str = "lang",
        key: str = "doc_id") -> dict:
    """Fit the model on a bounded sample of texts with a known language.

    Up to about SAMPLE_TEXTS texts of each language, chosen by a hash of their key,
    and their SAMPLE_WORDS most frequent words.  Rows without a language are left out.
    """
    labelled = labelled.where(F.col(lang).isNotNull())
    sizes = {r[0]: r[1] for r in labelled.groupBy(lang).count().collect()}
    languages = sorted(sizes)
    if not languages:
        return {"languages": []}
    share = F.lit(0.0)
    for name, n in sizes.items():
        share = F.when(F.col(lang) == name, min(1.0, SAMPLE_TEXTS / n)).otherwise(share)
    chosen = labelled.where(F.pmod(F.xxhash64(key), F.lit(1 << 20)) < share * (1 << 20))
    found = (chosen.select(F.col(lang).alias("lang"), F.explode(W.words_of(F.col(text))).alias("word"))
             .groupBy("lang", "word").count().orderBy(F.desc("count"), "word", "lang").limit(SAMPLE_WORDS).toPandas())
    table = found.pivot(index="word", columns="lang", values="count").reindex(columns=languages).fillna(0)
    pieces = read_pieces(vocabulary)
    chances = fit_pieces([w.encode() for w in table.index], table.to_numpy(float), pieces)
    return {"languages": languages, "chances": chances, "pieces": pieces}


def identified(text: Column, model: dict) -> Column:
    """The likeliest language of each whole text and its posterior probability.

    ``und`` with score 0 for a text that is null or has no letter, or if the model
    knows no language.  Of equally likely languages the first by name is taken.
    """
    shared = SparkSession.getActiveSession().sparkContext.broadcast(model)

    @F.arrow_udf(RESULT)
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = shared.value
        languages = model["languages"]

        def logs(words: list[bytes]) -> np.ndarray:
            split = [(p, k) for k, w in enumerate(words) for p in _parts(w)]
            out, step = np.zeros((len(words), len(languages))), max(100, 40_000 // len(languages))
            for at in range(0, len(split), step):
                some = split[at:at + step]
                parts = [p for p, _ in some]
                sums = forward(len(parts), lattice(parts, model["pieces"]), model["chances"])
                last = sums[np.arange(len(parts)), [len(p) for p in parts]]
                np.add.at(out, [k for _, k in some], np.log(np.maximum(last, 1e-300)))
            return out

        if languages:
            table = model.get("rows") or W.WordRows(logs, len(languages))
            model["rows"] = table
        for texts in batches:
            best, score = [], []
            for t in W.raw_texts(texts):
                words = t.split()
                if not languages or not words:
                    best.append(0), score.append(0.0)
                    continue
                at = table.find(words)
                total = table.rows[at].sum(axis=0, dtype=np.float64)
                k = int(total.argmax())
                best.append(k), score.append(float(1 / np.exp(total - total[k]).sum()))
            names = pd.Series(languages or ["und"]).take(best)
            yield pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(score, pa.float64())],
                                             ["lang", "score"])

    unknown = F.struct(F.lit("und").alias("lang"), F.lit(0.0).alias("score"))
    return F.when(F.coalesce(text, F.lit("")).rlike(r"\p{L}"), run(text)).otherwise(unknown)


def document_languages(spark: SparkSession, root: str, vocabulary: str = "byte_bpe_multi_50k.tiktoken",
                       folder: str | None = None) -> DataFrame:
    """Predicted language of every document; a quarter of the documents is held out from fitting."""
    docs = W.documents(spark, root).select("doc_id", "text", "lang")
    held_out = W.remainder(F.col("doc_id"), 4) == 2
    model = fit(docs.where(~held_out), W.tokenizer_file(vocabulary, folder))
    return docs.select("doc_id", held_out.alias("held_out"), identified(F.col("text"), model).alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")
