"""Line deduplication against a plain version, on rows made up for the test."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from orderlake.llm.line_dedup import PerfectHash, deduplicate_lines

UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain(rows):
    """The same rule with dictionaries."""
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").translate(UPPER)
    holders = {}
    for doc, text in rows:
        for line in (text or "").split("\n"):
            if doc is not None and len(key(line)) >= 10:
                holders.setdefault(key(line), set()).add(doc)
    out = []
    for doc, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if doc is None or len(holders.get(key(x), ())) < 2 or min(holders[key(x)]) == doc]
        out.append((doc, len(lines), len(lines) - len(kept), None if text is None else "\n".join(kept)))
    return out


ROWS = [
    (3, "A shared line here\nown words of three\nshort"),
    (1, "  a SHARED line here \t\nshort\na shared line here"),
    (2, "A shared line here\r\n\nshort\nÉcole ÉCOLE é\nten chars!"),
    (4, "école École é\nÉcole ÉCOLE é\nTen Chars!\x0b"),
    (5, None),
    (6, ""),
    (7, "\n\n"),
    (None, "A shared line here\nten chars!"),
    (8, "twice the same row\nshort"),
    (8, "twice the same row\nshort"),
    (8, "another text of this document\nA shared line here"),
    (9, "\n".join(f"line number {i}" for i in range(5000))),
    (10, "\n".join(f"Line number {i}" for i in range(0, 10000, 2))),
    (11, "éééééééééé \néééééééé"),
    (12, "éééééééééé \néééééééé"),
]


def test_matches_plain_version(spark):
    df = spark.createDataFrame([(d, t, i, "x") for i, (d, t) in enumerate(ROWS)], "doc_id long, text string, n_lines int, shard string")
    out = deduplicate_lines(df)
    assert out.columns == ["doc_id", "text", "shard", "n_lines", "n_dropped", "max_line_count"]
    found = sorted(((r.doc_id, r.n_lines, r.n_dropped, r.text) for r in out.collect()), key=repr)
    assert found == sorted(plain(ROWS), key=repr)


def test_line_in_every_document(spark):
    df = spark.range(0, 90_000, 1, 8).select(F.col("id").alias("doc_id"), F.lit("the same line everywhere\n").alias("text"))
    kept = deduplicate_lines(df).where("n_dropped = 0").select("doc_id", "n_lines").collect()
    assert [tuple(r) for r in kept] == [(0, 2)]


def test_empty_table(spark):
    assert deduplicate_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_perfect_hash_is_minimal():
    rng = np.random.default_rng(1)
    high, low = rng.integers(0, 2**63, (2, 20_000)).astype(np.uint64)
    high[:100] = 7  # keys may share one half
    numbers = PerfectHash(high, low).numbers(high, low)
    assert sorted(numbers) == list(range(20_000))
