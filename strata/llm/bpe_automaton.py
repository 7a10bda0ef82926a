"""Byte-pair encoding and decoding with a token automaton.

The automaton reads tokens and accepts exactly the sequences that byte-pair
merging produces.  It starts as one state that every single symbol leads back
to.  Each merge (a, b) then applies one gadget: the state that ``a`` leads to is
copied without its arc for ``b``, arcs for ``a`` lead to the copy from then on,
and a new arc for the merged token ``ab`` skips over both.  After all merges a
token's arcs all lead to one state, so the automaton is deterministic.

Most entries of the transition table are never used, so an entry is filled in where a
word first needs it: a state has an arc for a label unless one of the gadgets removed
it, which shows when the two tokens are taken apart again, the later merge first.  A word
is encoded in one pass: from each position that is reached, the
arcs whose label comes next in the word are followed.  Exactly one sequence of
arcs reaches the end, and its labels are the tokens.
"""

from __future__ import annotations

import hashlib
import json
import re
import struct
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex, normalizers, pre_tokenizers

from strata.llm import words as W
from strata.llm.token_count import SPACE, byte_symbols

END = "</w>"
#: Chunks between spaces, and words, that a task remembers.
MOST_KEPT, MOST_WORDS = 600_000, 400_000
RESULT = "n_tokens long, ids binary, decoded string"


def word_pattern() -> str:
    """Where the vocabulary's tokenizer cuts normalised text into words.

    The tokenizer's own library is asked for its letters and digits, as its Unicode version decides.
    """
    def characters(kind: str) -> str:
        cut = pre_tokenizers.Split(Regex(kind + "+"), "removed", invert=True)
        return W.character_ranges("".join(run for run, _ in cut.pre_tokenize_str(W.every_character())))

    letter, digit = characters(r"\p{L}"), characters(r"\p{N}")
    return f"'s|'t|'re|'ve|'m|'ll|'d|[{letter}]+|[{digit}]|[^{SPACE}{letter}{digit}]+"


def lower_cases() -> dict[int, str]:
    """Characters that the library lower-cases otherwise than Python does on its own."""
    every = [c for c in W.every_character() if c != "\n"]
    lowered = normalizers.Lowercase().normalize_str("\n".join(every)).split("\n")
    return {ord(c): low for c, low in zip(every, lowered, strict=True) if low != c.lower()}


def compile_merges(file: bytes) -> dict:
    """The automaton of a tokenizer's JSON file, as plain values.

    ``target`` gives the state a label leads to; ``left``, ``right`` and ``born`` the parts
    of a merged label and its merge's number; ``merges`` that number by the pair of parts.
    """
    parsed = json.loads(file)
    ids: dict[str, int] = parsed["model"]["vocab"]
    merges = [m.split(" ") if isinstance(m, str) else m for m in parsed["model"]["merges"]]
    size = max(ids.values()) + 1
    states = 1
    target, left, right, born = [-1] * size, [-1] * size, [-1] * size, [-1] * size
    for symbol in byte_symbols():
        target[ids[symbol]] = target[ids[symbol + END]] = 0
    pairs: dict[int, int] = {}
    automaton = {"target": target, "left": left, "right": right, "born": born, "merges": pairs, "moves": {}}
    for k, (a, b) in enumerate(merges):
        first, second, both = ids[a], ids[b], ids[a + b]
        if target[first] < 0 or target[second] < 0 or target[both] >= 0 or not has_arc(automaton, first, second):
            continue  # this merge can never apply
        left[both], right[both], born[both], target[both] = first, second, k, target[second]
        pairs[first << 32 | second] = k
        target[first] = states
        states += 1
    automaton["moves"] = {}
    labels: dict[str, int] = {}
    for token, i in ids.items():
        if target[i] >= 0:
            for n in range(1, len(token)):
                labels.setdefault(token[:n], -1)
            labels[token] = i
    names = {i: t for t, i in ids.items()} | {t["id"]: t["content"] for t in parsed["added_tokens"]}
    return automaton | {"labels": labels, "longest": max(map(len, labels)), "names": names, "kept": {}, "words": {},
                        "pattern": word_pattern(), "lower": lower_cases(),
                        "special": {t["content"]: t["id"] for t in parsed["added_tokens"]}}


def has_arc(automaton: dict, token: int, label: int) -> bool:
    """Whether the state that ``token`` leads to has an arc for ``label``.

    It has none if a merge over the boundary came before the merges that made the two tokens.  Of
    equal merges the one further left comes first.
    """
    left, right, born, merges = automaton["left"], automaton["right"], automaton["born"], automaton["merges"]
    before = len(merges) + len(born)
    while True:
        if merges.get(token << 32 | label, before) < before:
            return False
        a, b = born[token], born[label]
        if a > b:
            token, before = right[token], a
        elif b >= 0:
            label, before = left[label], b + 1
        else:
            return True


def encode_word(automaton: dict, word: str) -> list[int]:
    """Tokens of one word, written in the vocabulary's byte symbols.

    From each position the longest arc is followed first, which seldom has to be taken back.  Each
    beginning of the word has one encoding, so no position is entered twice, and the time grows at
    most with the word's length times that of the longest token.
    """
    if not word:
        return []
    labels, target, moves, n = automaton["labels"], automaton["target"], automaton["moves"], len(word)
    tokens: list[int] = []
    untried: list[list[tuple[int, int]]] = []
    entered = set()

    def follows(label: int) -> bool:
        if not tokens:
            return True
        key = target[tokens[-1]] << 32 | label
        if (arc := moves.get(key)) is None:
            arc = moves[key] = has_arc(automaton, tokens[-1], label)
        return arc

    i = 0
    while True:
        if n - i <= automaton["longest"] and (label := labels.get(word[i:] + END, -1)) >= 0 and follows(label):
            return [*tokens, label]
        arcs = []
        for j in range(i + 1, n):
            if (label := labels.get(word[i:j])) is None:
                break
            if label >= 0:
                arcs.append((j, label))
        untried.append(arcs)
        while True:
            while not untried[-1]:
                untried.pop()
                tokens.pop()
            i, label = untried[-1].pop()
            if i not in entered and follows(label):
                break
        entered.add(i)
        tokens.append(label)


def _coder(automaton: dict):
    """A function from raw text to its tokens' identifiers and its decoded text."""
    kept, known, names, special = (automaton[k] for k in ("kept", "words", "names", "special"))
    words, marks = re.compile(automaton["pattern"]), re.compile("(" + "|".join(map(re.escape, special)) + ")")
    symbols, lower = str.maketrans({b: s for b, s in enumerate(byte_symbols())}), automaton["lower"]

    def coded(word: str) -> tuple[bytes, bytes]:
        ids = encode_word(automaton, word.encode().decode("latin-1").translate(symbols))
        pair = struct.pack(f"<{len(ids)}I", *ids), "".join([names[i] + " " for i in ids]).encode()
        if len(known) >= MOST_WORDS:
            known.clear()
        if len(word) < 100:
            known[word] = pair
        return pair

    def of(chunk: bytes) -> tuple[bytes, bytes]:
        text = chunk.decode()
        if not text.isascii():
            # One character at a time, as the library does; Python has a rule of its own for a last sigma.
            text = unicodedata.normalize("NFC", text).translate(lower).replace("Σ", "σ")
        pairs = [known.get(w) or coded(w) for w in words.findall(text.lower())]
        pair = b"".join([p[0] for p in pairs]), b"".join([p[1] for p in pairs])
        if len(kept) >= MOST_KEPT:
            kept.clear()
        if len(chunk) < 100:
            kept[chunk] = pair
        return pair

    def plain(text: bytes) -> list[tuple[bytes, bytes]]:
        chunks = text.split()
        return [pair or of(c) for c, pair in zip(chunks, map(kept.get, chunks), strict=True)]

    def code(text: bytes) -> tuple[bytes, bytes]:
        if special and any(s.encode() in text for s in special):
            pairs = []
            for part in marks.split(text.decode()):
                pairs += ([(np.array([special[part]], "<u4").tobytes(), part.encode() + b" ")]
                          if part in special else plain(part.encode()))
        else:
            pairs = plain(text)
        return b"".join([p[0] for p in pairs]), b"".join([p[1] for p in pairs])[:-1]

    return code


def encoded(text: Column, tokenizer: bytes, digests: bool = False) -> Column:
    """``text`` encoded and decoded: a struct of ``n_tokens``, ``ids`` and ``decoded``.

    ``ids`` holds little-endian unsigned 32-bit integers; ``decoded`` the labels of
    the arcs that the text takes, joined by spaces, as the tokenizer's own library
    decodes.  With ``digests`` both are SHA-256 digests in lower-case hex, so that
    the whole output need not leave the task.  A null text counts as empty.
    """
    shared = SparkSession.getActiveSession().sparkContext.broadcast(compile_merges(tokenizer))
    kind = pa.struct([("n_tokens", pa.int64()), ("ids", pa.string() if digests else pa.binary()),
                      ("decoded", pa.string())])

    @F.arrow_udf(RESULT.replace("ids binary", "ids string") if digests else RESULT)
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        code = _coder(shared.value)
        for texts in batches:
            out = []
            for _, part in W.slices(texts, 1 << 22):
                for ids, decoded in map(code, W.raw_texts(part)):
                    n = len(ids) // 4
                    if digests:
                        ids, decoded = hashlib.sha256(ids).hexdigest(), hashlib.sha256(decoded).hexdigest()
                    else:
                        decoded = decoded.decode()
                    out.append({"n_tokens": n, "ids": ids, "decoded": decoded})
            yield pa.array(out, kind)

    return run(text)


def encode_documents(docs: DataFrame, tokenizer: bytes, text: str = "text") -> DataFrame:
    """``docs`` with ``encoding``: tokens, identifiers and decoded text of each whole text."""
    return docs.withColumn("encoding", encoded(F.col(text), tokenizer))


def document_encodings(spark: SparkSession, root: str, vocabulary: str = "word_bpe_49k.json",
                       folder: str | None = None) -> DataFrame:
    """Number of tokens of every document, with digests of its identifiers and its decoded text."""
    docs = W.documents(spark, root).select("doc_id", "text")
    e = encoded(F.col("text"), W.tokenizer_file(vocabulary, folder), digests=True)
    return docs.select("doc_id", e.alias("e")).select(
        "doc_id", "e.n_tokens", F.col("e.ids").alias("ids_sha256"), F.col("e.decoded").alias("decoded_sha256"))
