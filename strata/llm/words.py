"""Words of texts, shared by the operators of this package.

A word is a longest run of characters other than the space and the control
characters 9 to 13.  ``bytes.split()`` cuts UTF-8 text at exactly these, and
``bytes.lower()`` lower-cases exactly A to Z, so both are used on the raw bytes.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import scratch_folder, shuffles_released
from strata.sources.tables import read_table

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BREAK = np.zeros(256, bool)
_BREAK[[32, 9, 10, 11, 12, 13]] = True
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def documents(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "documents")


def saved(rows: DataFrame) -> DataFrame:
    """``rows`` written below the checkpoint folder and read again.

    Unlike a checkpoint this gives the planner real sizes.  A checkpoint keeps the estimate
    of the plan that made it, which multiplies with every join of a loop.  Only the written rows
    stay on disk, not the shuffles that led to them.
    """
    folder = scratch_folder(rows.sparkSession, "text")
    with shuffles_released(rows.sparkSession):
        rows.write.option("compression", "zstd").parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def spaced(text: Column) -> Column:
    """``text`` with every character between words written as a space; null as empty."""
    text = F.coalesce(text, F.lit(""))
    for c in "\t\n\v\f\r":
        text = F.replace(text, F.lit(c), F.lit(" "))
    return text


def bound(value: Column, use) -> Column:
    """``use(value)`` with ``value`` worked out once, however often ``use`` refers to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def words_of(text: Column) -> Column:
    """The words of a text as an array; null has none."""
    return F.filter(F.split(spaced(text), " "), lambda w: w != "")


def remainder(key: Column, modulus: int) -> Column:
    """``crc32(key as text) mod modulus``; a null key counts as empty text."""
    return F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary")) % F.lit(modulus)


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """Content of a vocabulary file, read by the driver and sent to the executors.

    ``folder`` defaults to the one that TOKENIZER_DIR names.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def character_ranges(found: str) -> str:
    """Characters in ascending order as ranges to put between brackets in a pattern."""
    codes = np.array(list(map(ord, found)))
    runs = np.split(codes, np.flatnonzero(np.diff(codes) > 1) + 1)
    return "".join(f"\\U{run[0]:08x}-\\U{run[-1]:08x}" for run in runs)


def every_character() -> str:
    return "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))


def mixed(keys: np.ndarray) -> np.ndarray:
    """Spread 64-bit keys evenly (a multiply and shift finaliser)."""
    keys = keys ^ (keys >> np.uint64(32))
    keys = keys * np.uint64(0xD6E8FEB86659FD93)
    keys = keys ^ (keys >> np.uint64(32))
    keys = keys * np.uint64(0xD6E8FEB86659FD93)
    return keys ^ (keys >> np.uint64(32))


def _powers(n: int, base: int) -> np.ndarray:
    out = np.full(max(n, 1), base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_UP, _DOWN = _powers(1 << 20, _BASE), _powers(1 << 20, _BASE_INVERSE)


def byte_sums(data: bytes | np.ndarray) -> np.ndarray:
    """Running sums of a polynomial over bytes, from which ``span_keys`` reads off any part."""
    global _UP, _DOWN
    data = np.frombuffer(data, np.uint8)
    if len(data) >= len(_UP):
        _UP, _DOWN = _powers(len(data) * 5 // 4, _BASE), _powers(len(data) * 5 // 4, _BASE_INVERSE)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _UP[:len(data)], out=sums[1:])
    return sums


def span_keys(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit keys of the bytes between ``starts`` and ``ends``; equal bytes have equal keys."""
    return (sums[ends] - sums[starts]) * _DOWN[starts]


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words of a column, in order, and for n texts n + 1 offsets into them.

    Words are lower-cased from A to Z.  Their hashes are read off running sums over
    the column's buffer, without a loop over words; two different words share a hash
    with a chance of about 2^-64.
    """
    texts = texts.cast(pa.large_binary())
    if texts.null_count:
        texts = texts.fill_null(b"")
    n = len(texts)
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + n + 1]
    size = int(ends[-1] - ends[0])
    if not size:
        return np.zeros(0, np.uint64), np.zeros(n + 1, np.int64)
    data = _LOWER[np.frombuffer(texts.buffers()[2], np.uint8)[ends[0]:ends[-1]]]
    ends = ends - ends[0]
    gap = _BREAK[data]
    first = np.ones(size, bool)
    first[1:] = gap[:-1]
    first[ends[:-1][ends[:-1] < size]] = True
    last = np.ones(size, bool)
    last[:-1] = first[1:] | gap[1:]
    starts = np.flatnonzero(first & ~gap)
    stops = np.flatnonzero(last & ~gap) + 1
    return mixed(span_keys(byte_sums(data), starts, stops)), np.searchsorted(starts, ends)


def slices(column: pa.Array, most: int = 1 << 20) -> Iterator[tuple[int, pa.Array]]:
    """Cut a column of texts into runs of about ``most`` bytes, each with its first row.

    Keeps the temporary arrays of a task small; a single longer text forms its own run.
    """
    sizes = column.cast(pa.large_binary())
    ends = np.frombuffer(sizes.buffers()[1], np.int64)[sizes.offset:sizes.offset + len(column) + 1]
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(ends, ends[at] + most, side="right")) - 1)
        yield at, column.slice(at, to - at)
        at = to


def raw_texts(column: pa.Array) -> list[bytes]:
    """Texts as UTF-8 bytes; null as empty."""
    return [t or b"" for t in column.cast(pa.large_binary()).to_pylist()]


class WordRows:
    """A row of numbers for each distinct word, computed once and kept.

    ``compute`` turns a list of new words into an array with a row for each.  The
    memory is bounded: beyond ``most`` words all are forgotten and computed anew.
    """

    def __init__(self, compute, width: int, most: int = 400_000) -> None:
        self.compute, self.most, self.width = compute, most, width
        self.at: dict[bytes, int] = {}
        self.rows = np.zeros((1024, width), np.float32)

    def find(self, words: list[bytes]) -> np.ndarray:
        """Row numbers of ``words`` in ``rows``."""
        if len(self.at) > self.most:
            self.at = {}
        new = list(set(words).difference(self.at))
        if new:
            used = len(self.at)
            if used + len(new) > len(self.rows):
                grown = np.zeros(((used + len(new)) * 3 // 2, self.width), np.float32)
                grown[:used] = self.rows[:used]
                self.rows = grown
            for i in range(0, len(new), 20_000):
                part = new[i:i + 20_000]
                self.rows[used + i:used + i + len(part)] = self.compute(part)
            self.at.update(zip(new, range(used, used + len(new)), strict=True))
        return np.fromiter(map(self.at.__getitem__, words), np.int64, len(words))
