"""Each stage of the corpus pipeline over odd rows: nulls, repeats, clashing columns and empty tables."""

from __future__ import annotations

import pytest

import corpus_pipeline

TEXT = "The quick brown fox jumps over the lazy dog and runs along the river to the old mill. "
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, n_lines string, fingerprint string, epochs string, decoded string"
EXTRA = ("x",) * 5


def made_up_documents():
    words = lambda i: " ".join(f"{TEXT.split()[(i * k) % 17]}{chr(97 + (i + k) % 26)}" for k in range(1, 60))
    rows = [(i, words(i), "en", f"s{i % 2}", 1, *EXTRA) for i in range(30)]
    rows += [rows[0], (100, None, None, None, None, *EXTRA), (101, "", "en", "s1", 0, *EXTRA), (102, "123 !", None, None, 5, *EXTRA)]
    return rows + [(103, words(3), "en", "s1", 1, *EXTRA), (None, words(40), "en", None, 1, *EXTRA)]


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage(spark, name, stage):
    df = spark.createDataFrame(made_up_documents(), SCHEMA)
    out = stage(spark, df, "")
    rows = out.collect()
    last = name == corpus_pipeline.STAGES[-1][0]
    assert out.columns == df.columns + (["piece_ids"] if last else [])
    ids = [r.doc_id for r in rows]
    assert {tuple(r[5:10]) for r in rows} == {EXTRA} and set(ids) <= {r[0] for r in made_up_documents()}
    if name == "language":
        assert not {100, 101, 102} & set(ids) and ids.count(0) == 2
    if name == "near duplicates":
        assert 103 not in ids and ids.count(3) == 1
    if name in ("line dedup", "piece encoding"):
        assert len(rows) == len(made_up_documents())
    none = stage(spark, df.where("false"), "")
    assert none.count() == 0 and none.columns == out.columns
