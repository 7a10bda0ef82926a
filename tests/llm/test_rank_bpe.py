"""Byte-level BPE from ranks against the library that defines it; texts are made up for the test."""

import base64
import os
import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from strata.llm import rank_bpe, words

NAME = "byte_bpe_multi_50k.tiktoken"
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


@pytest.fixture(scope="module")
def library():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], NAME), "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def check(spark, library, texts: list) -> None:
    file = words.tokenizer_file(NAME)
    rows = spark.createDataFrame([(i, t, b"") for i, t in enumerate(texts)], "i long, text string, ids binary")
    rows = rows.select("i", rank_bpe.encoded(F.col("text"), file).alias("e"))
    got = rows.select("i", "e.*", rank_bpe.decoded(F.col("e.ids"), file).alias("again")).orderBy("i").collect()
    assert len(got) == len(texts)
    for text, r in zip(texts, got):
        ids = library.encode_ordinary(text or "")
        assert np.frombuffer(r["ids"], "<u4").tolist() == ids and r["n_tokens"] == len(ids)
        assert r["decoded"] == r["again"] == library.decode_bytes(ids) == (text or "").encode()


def test_tokens_are_those_of_the_library(spark, library):
    rnd = random.Random(3)
    check(spark, library, [None, "", " ", "a\n\n  b \n", "I'LL don't<|endoftext|>", "日本語 ½ é 한국어 ไทย", "\0x\x7f"] + [
        "".join(rnd.choice("abeths lσΣé' .!1\n語") for _ in range(rnd.randint(1, 60))) for _ in range(300)])


def test_every_character_is_cut_as_in_the_library(spark, library):
    every = [chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000]
    check(spark, library, ["a" + " 1".join(every[i:i + 5000]) for i in range(0, len(every), 5000)])


def test_very_long_words(spark, library):
    rnd = random.Random(9)
    letters = "".join(rnd.choice("etaoinshrdlu") for _ in range(200_000))
    check(spark, library, [letters, "a" * 100_001, "-" * 3_333 + "=" * 999, " " * 5_000, "ab" * 4_321, "あ" * 7_000,
                           "the" * 5_000, "\n" * 700 + "x"])


def test_no_texts(spark, library):
    check(spark, library, [])
