"""Counts against plain Python, and rules learned from made-up counts."""

from __future__ import annotations

import random
import re
from collections import Counter

from orderlake.llm.quality_rules import COUNTS, judged, learn_rules, quality_counts

WORD = re.compile(r"[^\x20\x09-\x0D]+")
COUNTED = "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, bad boolean"


def expected_counts(text: str | None) -> tuple:
    text = text or ""
    words = WORD.findall(text)
    windows = list(zip(words, words[1:], words[2:]))
    often = Counter(windows)
    repeated = {j for i, w in enumerate(windows) if often[w] > 1 for j in (i, i + 1, i + 2)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def made_up_texts():
    rng = random.Random(4)
    texts = [None, "", " \n\t", "one", "a b c", "a a a a", "a b c a b c", "a b c\na b c\n\n \n \n", "x\r\nx\r\nx", "é#猫 😀|<b> &amp;", "a b c d"]
    texts += [" ".join(rng.choice("abcd") for _ in range(rng.randrange(1, 60))) + rng.choice(["", "\n", "\n\nend"]) for _ in range(200)]
    return texts + ["word " * 100_000, "\n".join(f"line {i % 700}" for i in range(20_000))]


def test_counts_equal_plain_python(spark):
    texts = made_up_texts()
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id int, text string, N_Words string")
    found = quality_counts(df)
    assert found.columns == ["doc_id", "text", *COUNTS]
    rows = {r.doc_id: tuple(r[c] for c in COUNTS) for r in found.drop("text").collect()}
    for i, text in enumerate(texts):
        assert rows[i] == expected_counts(text), repr((text or "")[:60])


def labelled_counts():
    """Two kinds of bad texts, one told only by two measures together, and a few wrong labels; all made up."""
    rng = random.Random(9)
    rows = []
    for i in range(6000):
        n, symbols, repeated = rng.randrange(60, 2000), rng.choice([0, 0, 0, 0.6]), rng.choice([0, 0, 0.1, 0.1, 0.45])
        bad = (symbols > 0 and n < 700) or repeated > 0.4
        rows.append((i, n, 5 * n + rng.randrange(n), int(symbols * n), 0, int(repeated * n), bad != (rng.random() < 0.005)))
    return rows


def test_rules_are_found_and_hold(spark):
    rows = labelled_counts()
    odd = [(9001, 0, 0, 0, 0, 0, True), (9002, 500, 2500, 0, 0, 0, None), (None, 500, 2500, 0, 0, 0, False)]
    df = spark.createDataFrame(rows + odd, COUNTED)
    rules = learn_rules(df)
    assert {c.measure for r in rules for c in r.conditions} >= {"words", "symbols a word", "share of repeated words"}
    assert all(len(r.conditions) <= 2 for r in rules[:2])
    found = {r.doc_id: r for r in judged(df.drop("bad"), rules).collect()}
    truly = {i: (s > 0 and n < 700) or r > 0.4 * n for i, n, _, s, _, r, _ in rows}
    wrong = sum(found[i].kept == bad for i, bad in truly.items())
    assert wrong <= 0.01 * len(rows)
    assert found[9001].base_failed and not found[9001].kept and found[9001].rule is None
    assert found[9002].kept


def test_nothing_to_learn(spark):
    """Without bad texts, or without any, there are no rules and the base rules alone decide."""
    df = spark.createDataFrame([(i, 100 + i, 500, 0, 0, 0, False) for i in range(50)] + [(99, 9, 9, 0, 0, 0, False)], COUNTED)
    assert learn_rules(df) == [] == learn_rules(df.where("false"))
    assert sum(r.kept for r in judged(df, []).collect()) == 50
