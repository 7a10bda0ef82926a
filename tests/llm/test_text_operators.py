"""Text operators on small tables that the tests build, odd rows included.

All texts, labels and toxic words here are made up for the tests.
"""

import json
import os
import random
import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.llm import (
    bpe_automaton,
    decontamination,
    language_model,
    line_dedup,
    near_duplicates,
    quality,
    sharding,
    token_count,
    words,
)

SCHEMA = "doc_id long, text string, n long"


def prose(seed: int, n: int) -> str:
    rnd = random.Random(seed)
    return " ".join("".join(rnd.choice("abcdefghij") for _ in range(rnd.randint(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    base = prose(1, 200)
    near = base.replace(base.split()[50], "changed", 1)
    rows = [(1, base, 0), (2, base, 0), (3, near, 0), (4, prose(2, 150), 0), (5, None, 0), (6, "", 0),
            (7, " \n\t ", 0), (8, "one two", 0), (9, "ONE two", 0), (10, prose(3, 20_000), 0)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_tokens_are_those_of_the_library(spark, name):
    from tokenizers import Tokenizer
    file = words.tokenizer_file(name)
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    rnd = random.Random(4)
    texts = ["", None, "a\n\n  b \n", "aaaaaaaaaaa", "x<|endoftext|>y", "I'LL don't", "日本語 ½ é"] + [
        "".join(rnd.choice("abeths lσΣé' .!1\n") for _ in range(rnd.randint(1, 50))) for _ in range(300)]
    rows = spark.createDataFrame(list(enumerate(texts)), "i long, text string")
    expected = [library.encode(t or "", add_special_tokens=False).ids for t in texts]
    if name.startswith("byte"):
        got = token_count.count_tokens(rows, file).orderBy("i").collect()
        assert [r["n_tokens"] for r in got] == [len(e) for e in expected]
        return
    got = bpe_automaton.encode_documents(rows, file).orderBy("i").select("encoding.*").collect()
    assert [bytes(r["ids"]) for r in got] == [b"".join(i.to_bytes(4, "little") for i in e) for e in expected]
    assert [r["decoded"] for r in got] == [library.decode(e, skip_special_tokens=False) for e in expected]


def test_shards_differ_by_one_row_at_most(docs, nothing):
    rows = docs.union(docs)
    got = sharding.shard_rows(rows, F.col("doc_id"), 3).collect()
    slots = {s: sorted(r["slot"] for r in got if r["shard"] == s) for s in range(3)}
    assert sorted(len(s) for s in slots.values()) == [6, 7, 7]
    assert all(s == list(range(len(s))) for s in slots.values())
    assert sharding.shard_rows(nothing, F.col("doc_id"), 3).count() == 0


def test_repeated_words_cover_their_windows(spark):
    eight = "a b c d e f g h"
    texts = [eight, f"{eight} {eight}", f"{eight} x {eight} y", None, "", "z " * 20]
    rows = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], SCHEMA)
    got = quality.measured(rows).orderBy("doc_id").collect()
    assert [r["n_repeat_words"] for r in got] == [0, 16, 16, 0, 0, 20]
    assert [r["n_words"] for r in got] == [8, 16, 18, 0, 0, 20]


def test_quality_has_a_value_for_every_row(docs, nothing):
    assert quality.judged(docs).where("quality between 0 and 1").count() == docs.count()
    assert quality.judged(nothing).count() == 0


def test_one_weak_vote_does_not_decide_the_quality(spark):
    texts = [prose(600 + i, 100) for i in range(200)]
    junk = [prose(900 + i, 100).replace(" ", "%%% ") for i in range(40)]
    repeating = prose(5, 90)
    repeating += " " + " ".join(repeating.split()[:12])
    rows = spark.createDataFrame([(i, t, 0) for i, t in enumerate([repeating, *texts, *junk])], SCHEMA)
    repeats = quality.votes()["repeats"]
    assert quality.measured(rows).where((F.col("doc_id") == 0) & (repeats == -1)).count() == 1
    good = {r["doc_id"] for r in quality.judged(rows).where("quality >= 0.5").collect()}
    assert good == set(range(201))


def test_near_duplicates_form_components(docs, nothing):
    got = {r["doc_id"]: r for r in near_duplicates.near_duplicates(docs).collect()}
    assert {k: r["component_id"] for k, r in got.items()} == {
        1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 6, 7: 7, 8: 8, 9: 8, 10: 10}
    assert {k for k, r in got.items() if not r["kept"]} == {2, 3, 9}
    assert near_duplicates.near_duplicates(nothing).count() == 0


def test_only_the_first_of_repeated_lines_stays(spark, nothing):
    line, other = prose(5, 30), prose(6, 30)
    rows = spark.createDataFrame([
        (1, f"{line}\nshort\n{other}", 0), (2, f"{line.upper()}\nshort", 0), (3, None, 0), (4, "", 0),
        (5, line[:-1] + "k", 0)], SCHEMA)
    got = {r["doc_id"]: r["text"] for r in line_dedup.without_repeated_lines(rows).collect()}
    assert got == {1: f"{line}\nshort\n{other}", 2: "short", 3: None, 4: "", 5: ""}
    assert line_dedup.without_repeated_lines(nothing).count() == 0


def test_lines_are_compared_over_all_their_characters(spark):
    words = prose(11, 12).split()
    one = "".join(words)
    rows = spark.createDataFrame([
        # Unspaced lines: nearly the same, and the same but for a long tail.
        (1, one, 0), (2, one[:-1] + "k", 0), (3, one[:20] + prose(12, 20).replace(" ", ""), 0),
        # Long words that only begin alike.
        (4, " ".join(f"{w:-<12}{prose(20 + i, 6)}".replace(" ", "") for i, w in enumerate(words)), 0),
        (5, " ".join(f"{w:-<12}{prose(40 + i, 6)}".replace(" ", "") for i, w in enumerate(words)), 0)], SCHEMA)
    got = {r["doc_id"]: r["n_removed"] for r in line_dedup.without_repeated_lines(rows).collect()}
    assert got == {1: 0, 2: 1, 3: 0, 4: 0, 5: 0}


def test_shingles_are_all_runs_of_characters(spark):
    lines = ["日本語のテキストには空白がありません。これは例です", "a\r𝒳 b" * 9, "x" * 40, "short"]
    got = spark.createDataFrame([(t,) for t in lines], "t string").select(
        F.size(line_dedup.shingles(F.col("t")))).collect()
    n = line_dedup.SHINGLE
    assert [r[0] for r in got] == [len({t[i:i + n] for i in range(max(1, len(t) - n + 1))}) for t in lines]


def test_benchmark_passages_are_found(spark):
    item = prose(7, 25)
    rows = [(i, prose(100 + i, 300), 0) for i in range(40)]
    rows += [(50, f"{prose(8, 90)} {item} {prose(9, 90)}", 0), (51, None, 0), (52, "", 0)]
    benchmark = spark.createDataFrame([(1, item), (2, prose(10, 30)), (3, None), (4, "")], "item_id long, text string")
    got = decontamination.leaks(spark.createDataFrame(rows, SCHEMA), benchmark).collect()
    assert [(r["doc_id"], r["item_id"]) for r in got] == [(50, 1)]


def test_benchmark_passages_of_any_length_are_found(spark):
    lengths = [3, 6, 6, 6, 10, 14, 15, 60, 65, 100, 300, 400, 800, 800]
    items = [(i, prose(200 + i, n)) for i, n in enumerate(lengths)]
    rows = [(i, f"{prose(300 + i, 203 + i)} {t} {prose(400 + i, 200)}", 0) for i, t in items]
    rows += [(100 + i, prose(500 + i, 300), 0) for i in range(40)]
    got = decontamination.leaks(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((r["doc_id"], r["item_id"]) for r in got.collect()) == [(i, i) for i in range(len(items))]


def test_the_latent_space_is_fitted_on_all_texts(spark, monkeypatch):
    fitted, fit = [], decontamination.latent_space
    monkeypatch.setattr(decontamination, "latent_space", lambda texts, weights: fitted.append(texts.count()) or fit(texts, weights))
    docs = spark.range(5000).selectExpr("id as doc_id", "concat_ws(' ', 'made up text', id) as text")
    benchmark = spark.range(2500).selectExpr("id as item_id", "concat_ws(' ', 'made up item', id) as text")
    decontamination.leaks(docs, benchmark)
    assert fitted == [7500]


def test_pair_weights_are_fitted_on_all_training_texts(spark):
    texts = spark.range(3000).selectExpr("id as doc_id", "concat_ws(' ', 'a', id % 7, 'b', id % 11, id % 5) as text")
    model = language_model.Model(texts)
    model.fit_weights(texts)
    levels = [language_model.token_levels(r[0]) for r in model.annotated(texts).select("__seen.levels").collect()]
    own, pair, before = (np.concatenate(x) for x in zip(*levels, strict=True))
    pair, alone = model.chances(own, pair, before, 1)
    size = len(model.weights)
    expected = np.full(size, 0.5)
    for _ in range(20):
        w = expected[before]
        expected = (np.bincount(before, w * pair / (w * pair + (1 - w) * alone), size) + 0.02) / (
            np.bincount(before, minlength=size) + 2)
    assert np.allclose(model.weights, expected)


def test_language_model_knows_its_training_texts(docs, nothing):
    rows = language_model.scored(docs, docs.where("doc_id <> 4")).collect()
    got = {r["doc_id"]: r for r in rows}
    assert got[5]["n_tokens"] == got[6]["n_tokens"] == 1
    assert got[1]["n_known"] == 201 and got[4]["n_known"] < 151
    assert got[1]["score"] > got[1]["base_score"]
    assert all(r["score"] < 0 for r in rows)
    untrained = language_model.scored(docs.withColumn("seen", F.lit("kept")), nothing).collect()
    assert all(np.isfinite(r["score"]) and r["n_known"] == 0 and r["seen"] == "kept" for r in untrained)
    assert language_model.scored(nothing, docs).count() == 0


def test_every_character_is_encoded_as_in_the_library(spark):
    from tokenizers import Tokenizer
    name = "word_bpe_49k.json"
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    every = words.every_character()
    texts = ["a".join(every[i:i + 5000]) for i in range(0, len(every), 5000)] + ["ab" * 100_000, "xyz!" * 9_999]
    rows = spark.createDataFrame(list(enumerate(texts)), "i long, text string")
    got = bpe_automaton.encode_documents(rows, words.tokenizer_file(name)).orderBy("i").select("encoding.ids").collect()
    for text, r in zip(texts, got):
        assert np.frombuffer(r["ids"], "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_a_written_step_leaves_no_shuffle_files(spark):
    disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffle_files():
        return set(re.findall(r"shuffle_\w+\.data", disk.getAllFiles().mkString(" ")))

    before = shuffle_files()
    rows = words.saved(spark.range(10_000).repartition(3).groupBy((F.col("id") % 100).alias("k")).count())
    for _ in range(50):  # files are removed in the background
        if not (left := shuffle_files() - before):
            break
        time.sleep(0.1)
    assert rows.count() == 100 and not left


def test_a_word_is_encoded_without_trying_labels_from_every_position():
    class Counted(dict):
        lookups = 0

        def get(self, *args):
            self.lookups += 1
            return super().get(*args)

    symbols = bpe_automaton.byte_symbols()
    merges = [["b", "c"], ["a", "b"], ["d", "e"], ["de", "f"]]
    vocab = [*symbols, *(s + "</w>" for s in symbols), *("".join(m) for m in merges)]
    automaton = bpe_automaton.compile_merges(json.dumps({
        "model": {"vocab": {t: i for i, t in enumerate(vocab)}, "merges": merges}, "added_tokens": []}).encode())

    def tokens(word):
        return [vocab[i] for i in bpe_automaton.encode_word(automaton, word)]

    # "ab" is the longest label at the start, but "b" and "c" merge before "a" and "b" do.
    assert tokens("abcx") == ["a", "bc", "x</w>"]
    assert tokens("abx") == ["ab", "x</w>"]
    assert tokens("abc") == ["ab", "c</w>"]
    assert tokens("") == []
    automaton["labels"] = Counted(automaton["labels"])
    assert tokens("def" * 6 + "x") == ["def"] * 6 + ["x</w>"]
    assert automaton["labels"].lookups < 36
