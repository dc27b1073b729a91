"""Merkle proofs against a tree built with hashlib."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from orderlake.llm.merkle import folded, leaf_digest, merkle_proofs

FIELDS = ("doc_id", "source", "text")
SCHEMA = "doc_id long, source string, text string, root string"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def expected_leaf(row) -> str:
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:3]))


def tree(digests: list[str]) -> tuple[str, list[list[str]]]:
    """The top of a tree, and for every leaf its siblings' texts by level."""
    paths, nodes, spans = [[] for _ in digests], digests, [[i] for i in range(len(digests))]
    while len(nodes) > 1:
        above, above_spans = [], []
        for i in range(0, len(nodes), 16):
            run = nodes[i : i + 16]
            for j, span in enumerate(spans[i : i + 16]):
                for leaf in span:
                    paths[leaf].append("".join(run[:j] + run[j + 1 :]))
            above.append(sha("".join(run)))
            above_spans.append([leaf for span in spans[i : i + 16] for leaf in span])
        nodes, spans = above, above_spans
    return nodes[0], paths


def expected(rows) -> dict:
    groups: dict = {}
    for row in rows:
        groups.setdefault(row[1], []).append(row)
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    found, subroots = [], []
    for name in names:
        members = sorted(groups[name], key=lambda r: (r[0] is not None, r[0] or 0, expected_leaf(r)))
        subroot, paths = tree([expected_leaf(r) for r in members])
        subroots.append(subroot)
        found.append((members, paths))
    root, above = tree(subroots)
    return {
        "root": root,
        "rows": sorted(
            (str(r[0]), str(r[1]), expected_leaf(r), subroots[i], "".join(path + above[i]))
            for i, (members, paths) in enumerate(found)
            for r, path in zip(members, paths)
        ),
    }


def made_up_rows():
    """Groups of one, two, 16, 17 and more than 4096 rows, a null group, and odd rows."""
    rows = [(7 * i, "large", f"text {i}", "x") for i in range(4200)]
    rows += [(i, f"g{i % 16:02d}", "Ab é 猫", "x") for i in range(80)]
    rows += [(i, "sixteen", None, "x") for i in range(16)] + [(i, "seventeen", "", "x") for i in range(17)]
    rows += [(1, "ü", "one", "x"), (5, None, "without group", "x"), (6, None, "a" * 100_000, "x")]
    return rows + [(None, "ü", "without id", "x"), (1, "ü", "one", "x"), (1, "ü", "another", "x")]


@pytest.fixture(scope="module")
def proofs(spark):
    df = spark.createDataFrame(made_up_rows(), SCHEMA)
    leaves = df.select("*", leaf_digest(*FIELDS).alias("leaf"))
    return merkle_proofs(leaves, group="source", order="doc_id")


def test_proofs_equal_a_plain_tree(proofs):
    siblings = F.array_join(F.transform("steps", lambda s: F.concat(s["left"], s["right"])), "")
    wanted = expected(made_up_rows())
    assert proofs.columns == ["doc_id", "source", "text", "leaf", "subroot", "root", "steps"]
    assert [r.root for r in proofs.select("root").distinct().collect()] == [wanted["root"]]
    found = proofs.select("doc_id", "source", "leaf", "subroot", siblings).collect()
    assert sorted((str(r[0]), str(r[1]), *r[2:]) for r in found) == wanted["rows"]


def test_a_proof_holds_for_its_row_only(proofs):
    """Changed values lead to another root."""
    changed = leaf_digest("doc_id", "source", F.upper("text"))
    row = proofs.agg(
        F.count_if(folded("leaf") == F.col("root")).alias("proven"),
        F.count_if((folded(changed) == F.col("root")) != (F.upper("text").eqNullSafe(F.col("text")))).alias("fooled"),
    ).first()
    assert (row.proven, row.fooled) == (len(made_up_rows()), 0)


def test_root_does_not_depend_on_partitions(spark, proofs):
    df = spark.createDataFrame(made_up_rows()[::-1], SCHEMA).repartition(7)
    again = merkle_proofs(df.select("*", leaf_digest(*FIELDS).alias("leaf")), group="source", order="doc_id")
    assert again.first().root == proofs.first().root


def test_empty_single_and_null(spark):
    df = spark.createDataFrame([(1, "a", "b", "x")], SCHEMA).select("*", leaf_digest(*FIELDS).alias("leaf"))
    assert merkle_proofs(df.where("false"), "source", "doc_id").count() == 0
    row = merkle_proofs(df, "source", "doc_id").first()
    assert row.leaf == row.subroot == row.root and row.steps == []
    with pytest.raises(Exception, match="null"):
        merkle_proofs(df.withColumn("leaf", F.lit(None).cast("string")), "source", "doc_id").count()
