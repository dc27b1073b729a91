"""SimHash groups against a comparison of all pairs, on texts made up for the test."""

from __future__ import annotations

import random
import re

import numpy as np
import xxhash
from pyspark.sql import functions as F

from orderlake.llm.simhash import drop_near_copies, fingerprint_of, near_fingerprints, simhash_groups, spanning_links


def plain_fingerprint(text):
    lowered = (text or "").translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def roots(fingerprints):
    """Smallest id reachable over pairs at most two bits apart; one entry for each row."""
    label = {doc: doc for doc, _ in fingerprints}
    changed = True
    while changed:
        changed = False
        for a, x in fingerprints:
            for b, y in fingerprints:
                if bin(x ^ y).count("1") <= 2 and label[b] < label[a]:
                    label[a], changed = label[b], True
    return label


def made_up_texts():
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(5))
    long = [word() for _ in range(400)]
    texts = [" ".join(long)] * 3
    for _ in range(12):
        near = list(long)
        near[rng.randrange(400)] = word()
        texts.append(" ".join(near))
    texts += [None, "", " \n\t", "one", "One", "two words", "É è", "é è", "x y z"]
    return texts + [" ".join(word() for _ in range(rng.randrange(1, 60))) for _ in range(30)]


def test_groups_match_all_pairs(spark):
    rows = list(enumerate(made_up_texts()))
    df = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, component_id string")
    expected = roots([(i, plain_fingerprint(t)) for i, t in rows])
    found = {r.doc_id: r for r in simhash_groups(df).collect()}
    assert {i: r.component_id for i, r in found.items()} == expected
    assert all(found[i].fingerprint % 2**64 == plain_fingerprint(t) for i, t in rows)
    kept = drop_near_copies(df)
    assert kept.columns == df.columns
    assert {r.doc_id for r in kept.collect()} == set(expected.values())


def test_links_of_near_fingerprints(spark):
    """Chains, clusters and lone values: the links connect exactly what pairs connect."""
    rng = random.Random(9)
    values = {0, 2**64 - 1, 2**63}
    for _ in range(40):
        x = rng.getrandbits(64)
        for _ in range(rng.randrange(1, 9)):
            values.add(x)
            for _ in range(rng.randrange(1, 4)):
                x ^= 1 << rng.randrange(64)
    signed = [v - 2**64 if v >= 2**63 else v for v in values]
    links = near_fingerprints(spark.createDataFrame([(v,) for v in signed], "fingerprint long")).collect()
    assert all(bin((r.a ^ r.b) % 2**64).count("1") > 0 for r in links)
    label = {v: v for v in signed}
    for _ in signed:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    expected = roots([(v, v % 2**64) for v in signed])
    assert label == expected


def test_spanning_links_are_few():
    values = np.array([1 << i for i in range(16)], np.uint64)
    a, b = spanning_links(np.sort(values))
    assert len(a) == 15 and set(b.tolist()) == {1}


def test_repeated_rows_null_ids_and_empty(spark):
    df = spark.createDataFrame([(2, "a b c d"), (2, "a b c d"), (None, "a b c d"), (1, "A b  c D")], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.component_id, r.n_same) for r in simhash_groups(df).collect()) == [(0, 1, 4), (1, 1, 4), (2, 1, 4), (2, 1, 4)]
    assert sorted(r.doc_id or 0 for r in drop_near_copies(df).collect()) == [0, 1]
    assert simhash_groups(df.where(F.lit(False))).count() == 0


def test_very_long_text():
    """More shingles than one block of hashes."""
    text = " ".join(str(i % 70_001) for i in range(140_000))
    assert fingerprint_of(text) % 2**64 == plain_fingerprint(text)
