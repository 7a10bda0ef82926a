"""Token counts by byte-pair merging with a heap and a linked list.

The number of tokens of a piece of text is its number of initial symbols less
the number of merges, so no token identifier is ever produced.  The merging
repeatedly pops the adjacent pair of the lowest rank (the leftmost of equals)
from a heap; the symbols form a linked list, so a merge touches only its
neighbours and a piece of n symbols takes n log n steps.
"""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import words as W

#: Unicode white space, for use inside a character class.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Where byte-level BPE vocabularies of this family cut a text before merging.
PIECES = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^" + SPACE + r"\p{L}\p{N}]+|["
          + SPACE + r"]+(?![^" + SPACE + r"])|[" + SPACE + "]+")
#: White space with the characters after it; no piece reaches over a chunk's end.
CHUNKS = "[" + SPACE + "]*[^" + SPACE + "]+|[" + SPACE + "]+"
MOST_KEPT = 500_000


def byte_symbols() -> list[str]:
    """The printable character that byte-level vocabularies write for each byte.

    Printable bytes of Latin-1 stand for themselves; the others take the
    characters from 256 on, in order.
    """
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


def merge_table(file: bytes) -> dict:
    """What counting needs of a tokenizer's JSON file, as plain values."""
    parsed = json.loads(file)
    ids = parsed["model"]["vocab"]
    merges = [m.split(" ") if isinstance(m, str) else m for m in parsed["model"]["merges"]]
    return {
        "bytes": [ids[s] for s in byte_symbols()],
        "pairs": {ids[a] << 32 | ids[b]: (rank, ids[a + b]) for rank, (a, b) in enumerate(merges)},
        "special": [t["content"] for t in parsed["added_tokens"]],
        "kept": {},
    }


def count_piece(piece: bytes, symbol: list[int], pairs: dict[int, tuple[int, int]]) -> int:
    """Tokens of one piece: its bytes less the merges that apply."""
    ids = [symbol[b] for b in piece]
    n = tokens = len(ids)
    before, after = list(range(-1, n - 1)), list(range(1, n + 1))
    heap = [(found[0], i) for i in range(n - 1) if (found := pairs.get(ids[i] << 32 | ids[i + 1]))]
    heapq.heapify(heap)
    while heap:
        rank, i = heapq.heappop(heap)
        j = after[i]
        if ids[i] < 0 or j >= n:
            continue
        found = pairs.get(ids[i] << 32 | ids[j])
        if not found or found[0] != rank:
            continue  # one of the two has been merged since
        ids[i], ids[j] = found[1], -1
        tokens -= 1
        after[i] = k = after[j]
        if k < n:
            before[k] = i
            if found := pairs.get(ids[i] << 32 | ids[k]):
                heapq.heappush(heap, (found[0], i))
        if (h := before[i]) >= 0 and (found := pairs.get(ids[h] << 32 | ids[i])):
            heapq.heappush(heap, (found[0], h))
    return tokens


def token_count(text: Column, tokenizer: bytes) -> Column:
    """Number of tokens of ``text`` under a byte-level BPE tokenizer (null: 0).

    ``tokenizer`` is the content of its JSON file.  Special tokens written in a
    text count as one token each, as the file's own library has it.
    """
    spark = SparkSession.getActiveSession()
    shared = spark.sparkContext.broadcast(merge_table(tokenizer))

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = shared.value
        symbol, pairs, kept = table["bytes"], table["pairs"], table["kept"]
        pieces, chunks = regex.compile(PIECES), re.compile(CHUNKS)
        special = re.compile("|".join(map(re.escape, table["special"])) or "(?!)")

        def of(chunk: str) -> int:
            n = sum(count_piece(p.encode(), symbol, pairs) for p in pieces.findall(chunk))
            if len(kept) >= MOST_KEPT:
                kept.clear()
            if len(chunk) < 100:
                kept[chunk] = n
            return n

        def plain(text: str) -> int:
            found = chunks.findall(text)
            return sum(n if n is not None else of(c) for c, n in zip(found, map(kept.get, found), strict=True))

        for texts in batches:
            out = []
            for t in texts:
                parts = special.split(t.as_py() or "")
                out.append(len(parts) - 1 + sum(map(plain, parts)))
            yield pa.array(out, pa.int64())

    return count(text)


def count_tokens(docs: DataFrame, tokenizer: bytes, text: str = "text", into: str = "n_tokens") -> DataFrame:
    """``docs`` with the number of tokens of each whole text in column ``into``.

    A column of that name is replaced; null and empty texts have 0 tokens.
    """
    return docs.withColumn(into, token_count(F.col(text), tokenizer))


def document_token_counts(spark: SparkSession, root: str, vocabulary: str = "byte_bpe_50k.json",
                          limit: int = 512, folder: str | None = None) -> DataFrame:
    """Tokens and bytes of every document, and whether it exceeds a context of ``limit`` tokens."""
    docs = W.documents(spark, root).select("doc_id", "text")
    return count_tokens(docs, W.tokenizer_file(vocabulary, folder)).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "n_tokens",
        (F.col("n_tokens") > limit).alias("over_limit"))
