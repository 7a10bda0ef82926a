"""Held-out accuracy of the trained classifiers on the documents table."""

import pytest

from strata.llm import language, toxicity


def test_languages(spark, sf001):
    got = language.document_languages(spark, sf001)
    truth = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    held_out = got.where("held_out").join(truth, "doc_id").where("lang is not null")
    assert held_out.where("lang = lang_pred").count() >= 0.95 * held_out.count()


def test_toxicity(spark, data_dir):
    root = f"{data_dir}/sf0.1"  # the smaller tables have too few toxic texts to learn their words
    got = toxicity.document_toxicity(spark, root)
    held_out = got.where("held_out").join(spark.read.parquet(f"{root}/labels.parquet"), "doc_id").cache()
    assert held_out.where("toxic = predicted").count() >= 0.95 * held_out.count()
    assert held_out.where("toxic = 1 and predicted = 1").count() >= 0.85 * held_out.where("toxic = 1").count()


def test_empty_models_give_defined_results(spark):
    rows = spark.createDataFrame([(1, "words"), (2, None), (3, "")], "doc_id long, text string")
    found = rows.select(toxicity.toxicity(rows.text, {}).alias("t"), language.identified(rows.text, {"languages": []}).alias("l"))
    assert {(r["t"], r["l"]["lang"]) for r in found.collect()} == {(0.0, "und")}


def test_equal_texts_give_an_equal_vocabulary():
    # Words made up for the test; each stands in every text.
    names = [f"word{i:02}" for i in range(40)]
    model = toxicity.train([" ".join(names).encode()] * 4, [0, 1, 0, 1], epochs=1)
    assert list(model["vocabulary"]) == names


@pytest.mark.parametrize("block", [toxicity.BLOCK, 1 << 18])
def test_long_texts_are_learnt_from(spark, block):
    # Texts made up for the test, each of more than 20,000 characters; "vile" marks the toxic ones.
    texts = [(i, "some plain words " * 800 + ("vile plain words " if i % 2 else "more plain words ") * 800, i % 2)
             for i in range(24)]
    rows = spark.createDataFrame(texts, "doc_id long, text string, toxic int")
    model = toxicity.fit(rows.select("doc_id", "text"), rows.select("doc_id", "toxic"), block=block)
    assert "vile" in model["vocabulary"]
    found = rows.select("toxic", (toxicity.toxicity(rows.text, model) >= 0.5).cast("int").alias("predicted"))
    assert found.where("toxic = predicted").count() == len(texts)
