"""Byte-level BPE from a list of ranks, merged by recursive queries within each partition.

Each task cuts its texts into words and loads the distinct new ones into an in-memory DuckDB
database of its own, as rows of (word, position, token), one for each byte.  A recursive query
joins neighbouring tokens to the merge table, contracts the leftmost pair of the lowest rank
in every word, and repeats this with the words that changed until no pair is left.  Ordered
aggregation then gives each word's identifiers and the bytes that they decode to.

The query's rows grow with the square of a word's length, so words over 64 bytes are encoded in
parts.  A sequence of tokens is the one that merging gives if and only if this holds for each two
neighbours, so the tokens at every cut are merged again on their own.  Where they come out
differently the two parts are joined and encoded as one.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterable, Iterator

import duckdb
import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import words as W

LONGEST = 64
MOST_KEPT = 300_000
#: Most rows that one recursive query may make.
MOST_ROWS = 1 << 22

#: A row's ``place`` holds its word in the upper 32 bits and the position in it in the lower.
MERGE = """
WITH RECURSIVE step(place, id, n) AS (
  SELECT place, id, 0 FROM symbols
  UNION ALL (
    WITH pairs AS (
      SELECT s.place, s.id, s.n, s.next_place, (m.made << 32) | (s.place & 4294967295) AS rank
      FROM (SELECT *, lead(id) OVER w AS next_id, lead(place) OVER w AS next_place
            FROM step WINDOW w AS (ORDER BY place)) s
      LEFT JOIN merges m
      ON m.pair = CASE WHEN s.next_place >> 32 = s.place >> 32 THEN (s.id << 32) | s.next_id END),
    lowest AS (
      SELECT place >> 32 AS word, min(rank) AS rank, arg_min(next_place, rank) AS gone
      FROM pairs WHERE rank IS NOT NULL GROUP BY word)
    SELECT p.place, CASE WHEN p.rank = l.rank THEN l.rank >> 32 ELSE p.id END, p.n + 1
    FROM pairs p JOIN lowest l ON l.word = p.place >> 32 WHERE p.place <> l.gone)),
ends AS (SELECT place >> 32 AS word, max(n) AS n FROM step GROUP BY word)
SELECT word, list(id ORDER BY place) AS ids, unhex(string_agg(hex, '' ORDER BY place)) AS decoded
FROM step s JOIN ends e ON e.word = s.place >> 32 AND e.n = s.n JOIN vocabulary USING (id)
GROUP BY word ORDER BY word
"""
DECODE = """
SELECT text, unhex(string_agg(hex, '' ORDER BY pos)) AS decoded
FROM ids JOIN vocabulary USING (id) GROUP BY text ORDER BY text
"""


def characters(kind: str) -> str:
    """The characters of a class such as ``\\p{L}``, as ranges to put between brackets.

    They are asked of the tokenizer's own library, whose Unicode version decides.
    """
    single = tiktoken.Encoding("bytes", pat_str=kind, mergeable_ranks={bytes([b]): b for b in range(256)},
                               special_tokens={})
    return W.character_ranges(bytes(single.encode_ordinary(W.every_character())).decode())


def word_pattern() -> str:
    """Where texts are cut into words before merging."""
    letter, digit, space = map(characters, (r"\p{L}", r"\p{N}", r"\s"))
    return (f"'s|'t|'re|'ve|'m|'ll|'d| ?[{letter}]+| ?[{digit}]+| ?[^{space}{letter}{digit}]+"
            f"|[{space}]+(?![^{space}])|[{space}]+")


def last_merge(token: bytes, ranks: dict[bytes, int]) -> list[bytes]:
    """The two tokens that merging joins last to make ``token``; more or fewer if it never does."""
    parts = [token[i:i + 1] for i in range(len(token))]
    while len(parts) > 2:
        rank, i = min((ranks.get(a + b, len(ranks) * 2), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
        if rank >= ranks[token]:
            break
        parts[i:i + 2] = [parts[i] + parts[i + 1]]
    return parts


def merge_table(file: bytes) -> dict:
    """What encoding needs of a file of ranks, as plain values."""
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file.splitlines())}
    merges, alone = [], {}
    for token, rank in ranks.items():
        parts = last_merge(token, ranks)
        if len(parts) == 2:
            merges.append((*map(ranks.get, parts), rank))
        elif len(parts) > 2:
            alone[token] = rank
    return {"ranks": ranks, "merges": merges, "alone": alone, "pattern": word_pattern(), "kept": {}}


class Merger:
    """Encodes words with a database in memory that holds the merges and the vocabulary."""

    def __init__(self, table: dict) -> None:
        self.ranks, self.alone = table["ranks"], table["alone"]
        self.names = {i: t for t, i in self.ranks.items()}
        self.first = np.array([self.ranks[bytes([b])] for b in range(256)])
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "512MB", "temp_directory": ""})
        first, second, made = np.array(table["merges"], np.int64).reshape(-1, 3).T
        self._load("merges", {"pair": first << 32 | second, "made": made.copy()})
        self._load("vocabulary", {"id": pa.array(self.ranks.values(), pa.int64()),
                                  "hex": pa.array([t.hex() for t in self.ranks])})

    def _load(self, name: str, columns: dict) -> None:
        self.db.register("given", pa.table(columns))
        self.db.execute(f"CREATE OR REPLACE TABLE {name} AS SELECT * FROM given")
        self.db.unregister("given")

    def _merged(self, words: list[bytes]) -> Iterator[tuple[bytes, bytes]]:
        """Identifiers and decoded bytes of each word, by one recursive query."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        starts = np.repeat((np.arange(len(words)) << 32) - np.cumsum(sizes) + sizes, sizes)
        self._load("symbols", {"place": starts + np.arange(len(starts)),
                               "id": self.first[np.frombuffer(b"".join(words), np.uint8)]})
        found = self.db.sql(MERGE).to_arrow_table().combine_chunks()
        ids, decoded = found["ids"].combine_chunks(), found["decoded"].to_pylist()
        data, at = ids.flatten().to_numpy().astype("<u4").tobytes(), (ids.offsets.to_numpy() * 4).tolist()
        return zip(map(data.__getitem__, map(slice, at, at[1:])), decoded, strict=True)

    def encode(self, words: Iterable[bytes]) -> dict[bytes, tuple[bytes, bytes]]:
        """Identifiers (little-endian, 32 bits each) and decoded bytes of distinct words."""
        out, block, rows = {}, [], 0
        for word in words:
            if word in self.alone:  # a token that merging never makes counts only as a whole word
                out[word] = np.array([self.alone[word]], "<u4").tobytes(), word
            elif len(word) > LONGEST:
                out[word] = self._long(word)
            else:
                block.append(word)
                rows += len(word) ** 2 // 2 + 1
                if rows > MOST_ROWS:
                    out.update(zip(block, self._merged(block), strict=True))
                    block, rows = [], 0
        if block:
            out.update(zip(block, self._merged(block), strict=True))
        return out

    def _long(self, word: bytes) -> tuple[bytes, bytes]:
        parts = [word[i:i + LONGEST] for i in range(0, len(word), LONGEST)]
        known: dict[bytes, tuple[bytes, bytes]] = {}

        def find(new: list[bytes]) -> list[bytes]:
            todo = sorted({p for p in new if p not in known}, key=len)
            while todo:
                n = max(1, int(np.searchsorted(np.cumsum([len(p) ** 2 // 2 for p in todo]), MOST_ROWS)))
                known.update(zip(todo[:n], self._merged(todo[:n]), strict=True))
                todo = todo[n:]
            return [known[p][0] for p in new]

        while True:
            ids = find(parts)
            seams = [a[-4:] + b[:4] for a, b in zip(ids, ids[1:])]
            again = find([b"".join(self.names[i] for i in np.frombuffer(s, "<u4").tolist()) for s in seams])
            wrong = [a != s for a, s in zip(again, seams)]
            if not any(wrong):
                return b"".join(ids), b"".join(known[p][1] for p in parts)
            joined, i = [], 0
            while i < len(parts):
                two = i < len(wrong) and wrong[i]
                joined.append(b"".join(parts[i:i + 1 + two]))
                i += 1 + two
            parts = joined

    def decode(self, ids: list[bytes]) -> list[bytes]:
        """The bytes that sequences of identifiers stand for."""
        sizes = [len(i) // 4 for i in ids]
        self._load("ids", {"text": np.repeat(np.arange(len(ids)), sizes), "pos": np.arange(sum(sizes)),
                           "id": np.frombuffer(b"".join(ids), "<i4")})
        out = [b""] * len(ids)
        for text, decoded in self.db.sql(DECODE).fetchall():
            out[text] = decoded
        return out


def encoded(text: Column, ranks: bytes, digests: bool = False) -> Column:
    """``text`` encoded and decoded: a struct of ``n_tokens``, ``ids`` and ``decoded``.

    ``ranks`` is the content of the file of ranks.  ``ids`` holds little-endian unsigned 32-bit
    integers, ``decoded`` the bytes that they decode to.  With ``digests`` both are SHA-256
    digests in lower-case hex, so that the whole output need not leave the task.  Null counts as
    empty, and names of special tokens in a text are text.
    """
    shared = SparkSession.getActiveSession().sparkContext.broadcast(merge_table(ranks))
    kind, sql = (pa.string(), "string") if digests else (pa.binary(), "binary")

    @F.arrow_udf(f"n_tokens long, ids {sql}, decoded {sql}")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = shared.value
        kept, words, merger = table["kept"], re.compile(table["pattern"]), Merger(table)
        for texts in batches:
            sizes, columns = [], ([], [])
            for _, part in W.slices(texts, 1 << 22):
                cut = [words.findall(t.as_py() or "") for t in part]
                new = set().union(*cut).difference(kept)
                if len(kept) + len(new) > MOST_KEPT:  # frequent words are in this part too, and stay
                    for word in kept.keys() - set().union(*cut):
                        del kept[word]
                found = merger.encode(w.encode() for w in new)
                kept.update((w.decode(), pair) for w, pair in found.items())
                for own in cut:
                    pairs = [kept[w] for w in own]
                    sizes.append(sum([len(p[0]) for p in pairs]) // 4)
                    for i, column in enumerate(columns):
                        value = b"".join([p[i] for p in pairs])
                        column.append(hashlib.sha256(value).hexdigest() if digests else value)
            yield pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), *[pa.array(c, kind) for c in columns]],
                                             ["n_tokens", "ids", "decoded"])

    return run(text)


def decoded(ids: Column, ranks: bytes) -> Column:
    """The bytes that stored identifiers (as ``encoded`` writes them) stand for; null stays null."""
    shared = SparkSession.getActiveSession().sparkContext.broadcast(merge_table(ranks))

    @F.arrow_udf("binary")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        merger = Merger(shared.value)
        for column in batches:
            out: list[bytes] = []
            for _, part in W.slices(column, 1 << 22):
                out += merger.decode(W.raw_texts(part))
            yield pa.array([o if v.is_valid else None for o, v in zip(out, column, strict=True)], pa.binary())

    return run(ids)


def document_rank_encodings(spark: SparkSession, root: str, vocabulary: str = "byte_bpe_multi_50k.tiktoken",
                            folder: str | None = None) -> DataFrame:
    """Number of tokens of every document, with digests of its identifiers and its decoded text."""
    e = encoded(F.col("text"), W.tokenizer_file(vocabulary, folder), digests=True)
    return W.documents(spark, root).select("doc_id", e.alias("e")).select(
        "doc_id", "e.n_tokens", F.col("e.ids").alias("ids_sha256"), F.col("e.decoded").alias("decoded_sha256"))
