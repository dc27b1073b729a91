"""Hierarchical budgets against a plain version, and the choice of documents."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from orderlake.llm.source_mix import leaf_budgets, mix_sources

LEAVES = [
    ("a", "en", "s1", 900), ("a", "en", "s2", 100), ("a", "de", "s1", 50), ("a", "de", "s3", 300),
    ("b", "en", "s1", 20), ("b", "fr", "s4", 5), ("c", "en", "s9", 700), ("c", "en", "s8", 0),
]
WEIGHTS = [("a", None, None, 2.0), ("b", None, None, 5.0), ("a", "de", None, 3.0), ("a", "de", "s3", 0.0), ("c", "en", "s9", 4.0)]
SCHEMA = "domain string, lang string, source string, weight double"


def plain_budgets(total, epochs):
    """The same water filling, node by node."""
    weight = {tuple(x for x in w[:3] if x): w[3] for w in WEIGHTS}

    def capacity(path):
        if weight.get(path, 1.0) <= 0:
            return 0.0
        if len(path) == 3:
            return epochs * sum(t for *leaf, t in LEAVES if tuple(leaf) == path)
        return sum(capacity(c) for c in children(path))

    def children(path):
        return sorted({tuple(leaf[: len(path) + 1]) for *leaf, _ in LEAVES if tuple(leaf[: len(path)]) == path})

    out = {}

    def fill(path, budget):
        if len(path) == 3:
            out[path] = budget
            return
        given, open_nodes = {}, children(path)
        while open_nodes:
            total_weight = sum(weight.get(c, 1.0) for c in open_nodes)
            rest = budget - sum(given.values())
            full = [c for c in open_nodes if capacity(c) <= (rest * weight.get(c, 1.0) / total_weight if total_weight else 0)]
            given |= {c: capacity(c) for c in full} or {c: rest * weight.get(c, 1.0) / total_weight for c in open_nodes}
            open_nodes = [c for c in open_nodes if c not in given]
        for c, b in given.items():
            fill(c, b)

    fill((), budget=total)
    return out


@pytest.mark.parametrize("total, epochs", [(100, 1), (800, 1), (1500, 2), (10_000, 3)])
def test_budgets(spark, total, epochs):
    leaves = spark.createDataFrame(LEAVES, "domain string, lang string, source string, tokens long")
    found = {tuple(r[:3]): r.budget for r in leaf_budgets(leaves, spark.createDataFrame(WEIGHTS, SCHEMA), total, epochs).collect()}
    assert found == pytest.approx(plain_budgets(total, epochs))


def made_up_documents():
    rows = [(i, "w " * (1 + i % 7), "en" if i % 3 else None, "big" if i % 2 else f"s{i % 10}", "x") for i in range(3000)]
    return rows + [(5000, None, "en", "big", "x"), (5001, "", "en", "big", "x"), (1, "w w", "en", "big", "x"), (5002, "v " * 9000, "fr", None, "x")]


def test_choice_follows_budgets(spark):
    df = spark.createDataFrame(made_up_documents(), "doc_id long, text string, lang string, source string, tokens string")
    weights = spark.createDataFrame([("all", "en", "big", 2.0)], SCHEMA)
    out = mix_sources(df, F.lit("all"), weights, total_tokens=12_000, max_epochs=3)
    assert out.columns == [*df.columns, "epochs"]
    tokens, read, chosen = defaultdict(int), defaultdict(int), defaultdict(set)
    for _, text, lang, source, _ in made_up_documents():
        tokens[lang or "unknown", source or "unknown"] += len((text or "").split())
    for r in out.collect():
        leaf = r.lang or "unknown", r.source or "unknown"
        read[leaf] += r.epochs * len((r.text or "").split())
        chosen[leaf].add(r.epochs)
    leaves = spark.createDataFrame([("all", *k, v) for k, v in tokens.items()], "domain string, lang string, source string, tokens long")
    for b in leaf_budgets(leaves, weights, 12_000, 3).collect():
        leaf = b.lang, b.source
        slack = 9000 if leaf == ("fr", "unknown") else 9
        assert b.budget - slack < read[leaf] <= b.budget + 1e-6, leaf
        assert len(chosen[leaf]) <= 2
    again = mix_sources(df.repartition(5), F.lit("all"), weights, total_tokens=12_000, max_epochs=3)
    assert sorted((r.doc_id, r.epochs) for r in again.collect()) == sorted((r.doc_id, r.epochs) for r in out.collect())


def test_all_and_nothing(spark):
    df = spark.createDataFrame(made_up_documents()[:50], "doc_id long, text string, lang string, source string, tokens string")
    weights = spark.createDataFrame([], SCHEMA)
    assert mix_sources(df, F.lit(None), weights, max_epochs=1).count() == 50
    assert mix_sources(df.where("false"), F.lit("all"), weights).count() == 0


def test_budget_that_ends_in_the_first_slice(spark):
    """One document, larger than its budget, anywhere in the random order."""
    weights = spark.createDataFrame([], SCHEMA)
    df = spark.createDataFrame([(i, "w " * 50, "en", f"s{i}") for i in range(3000)], "doc_id long, text string, lang string, source string")
    assert mix_sources(df, F.lit("all"), weights, total_tokens=3000, max_epochs=1).count() == 0
    assert mix_sources(df.withColumn("source", F.lit("s")), F.lit("all"), weights, total_tokens=75, max_epochs=1).count() == 1
