"""Language identification: held-out accuracy, and odd rows."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import functions as F

from orderlake.llm import language
from orderlake.llm.language import BUCKETS, document_frequencies, gram_buckets, gram_counts, identify_languages, train_language_model


def test_held_out_accuracy(spark):
    documents = spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/sf0.01/documents.parquet")
    held = F.col("doc_id") % 4 == 1
    model = train_language_model(documents.where(~held))
    assert 0 < np.mean(model.weights != 0) < 0.5  # the penalty leaves most weights at zero
    found = identify_languages(documents.where(held).drop("lang"), model).join(documents.select("doc_id", "lang"), "doc_id")
    right, score = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.avg("score")).first()
    assert right > 0.98
    assert abs(right - score) < 0.05  # calibrated


def test_odd_rows(spark):
    rows = [(i, t * 5, k, "x") for i, (t, k) in enumerate([("the cat and the dog ", "a"), ("der hund und die katze ", "b")] * 20)]
    df = spark.createDataFrame(rows + [(90, None, "a", "x"), (91, "text", None, "x"), (92, "", "b", "x")], "doc_id long, text string, lang string, score string")
    model = train_language_model(df)
    assert model.languages == ["a", "b"]
    asked = [(1, None), (2, ""), (3, "123 !?"), (4, "der hund"), (4, "der hund"), (5, "the dog " * 200_000), (6, "猫")]
    found = identify_languages(spark.createDataFrame(asked, "doc_id long, text string"), model).collect()
    assert [r.lang_pred for r in found[:6]] == ["und", "und", "und", "b", "b", "a"]
    assert all(0 <= r.score <= 1 for r in found) and found[6].lang_pred in ("a", "b")
    assert identify_languages(df.where("false"), model).count() == 0
    unlearned = train_language_model(df.where("false"))
    assert {r.lang_pred for r in identify_languages(df, unlearned).collect()} == {"und"}


def test_document_frequencies():
    import pyarrow as pa

    (counts,) = document_frequencies(iter([pa.record_batch({"text": ["aa", "ab", "b"]})]))
    found = dict(zip(counts.column("bucket").to_pylist(), counts.column("texts").to_pylist()))
    assert found[BUCKETS] == 3
    assert [found[next(gram_buckets(c))[0]] for c in "ab"] == [2, 2]


def test_long_texts_are_read_in_parts(monkeypatch):
    """Every n-gram counts once wherever the parts are cut."""
    text = "The quick brown fox jumps over the lazy dog. " * 9
    buckets, counts = gram_counts(text)
    monkeypatch.setattr(language, "PART", 7)
    again = gram_counts(text)
    assert buckets.tolist() == again[0].tolist() and counts.tolist() == again[1].tolist()
    assert counts.sum() == 3 * len(text) - 3


def test_only_unicode_letters_make_a_language(spark):
    model = train_language_model(spark.createDataFrame([(1, "ab", "a")], "doc_id long, text string, lang string"))
    asked = spark.createDataFrame([(t,) for t in ("½ ² ①", "٣ _ 4", "é", "ʰ", "😀")], "text string")
    assert [r.lang_pred for r in identify_languages(asked, model).collect()] == ["und", "und", "a", "a", "und"]


def test_rare_labels_are_not_learned(spark):
    rows = [(i, "some words", "common") for i in range(9)] + [(100 + i, "other", f"stray {i}") for i in range(50)]
    model = train_language_model(spark.createDataFrame(rows, "doc_id long, text string, lang string"), max_languages=2)
    assert model.languages == ["common", "stray 0"]
