"""Quality rules for texts, learned from labelled ones as a decision list.

Sequential covering finds one rule after the other. A rule grows by the threshold
on a measure that best parts bad texts from good ones among those that it covers
so far, and is pruned to the conditions that hold up on labelled texts it was not
grown on. What it covers is set aside, and the next rule is grown on the rest.
Growing reads only counts by measure and range of values, which Spark adds up
over all labelled texts, so nothing else reaches Spark's driver. The list becomes
one conditional expression. Only built-in Spark functions are used.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from math import log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm.tables import stored

SPACES = r"[\x20\x09-\x0D]+"
WORD_CHARACTER = r"[^\x20\x09-\x0D]"
SYMBOL = r"[#*$%&|<>]"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# What a rule may set a threshold on, from the counts of a text; null for a text without words.
MEASURES = {
    "words": "double(n_words)",
    "characters a word": "try_divide(word_chars, n_words)",
    "symbols a word": "try_divide(n_symbols, n_words)",
    "repeated lines a word": "try_divide(n_dup_lines, n_words)",
    "share of repeated words": "try_divide(n_repeat_words, n_words)",
}

# Value ranges are cut at so many quantiles of the bad texts and of the good ones.
CUTS = 32
# One labelled text in so many is held back for pruning.
HELD_SHARE = 3
MAX_RULES, MAX_CONDITIONS = 8, 4
# A rule must cover so many of the bad texts held back, and this share of what it covers there must be bad.
MIN_COVERED, MIN_PRECISION = 3, 0.95


def with_value(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def repeated_words(words: Column) -> Column:
    """Words in three-word windows that the text holds twice or more.

    The windows' hashes are sorted with their places, so equal ones stand side
    by side; each repeated window then adds the words up to the next one.
    """

    def covered(hashes: Column) -> Column:
        placed = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def starts(s: Column) -> Column:
            again = lambda x, i: x["h"].eqNullSafe(F.get(s, i - 1)["h"]) | x["h"].eqNullSafe(F.get(s, i + 1)["h"])
            return F.array_sort(F.transform(F.filter(s, again), lambda x: x["i"]))

        def total(at: Column) -> Column:
            added = F.transform(at, lambda x, i: F.least(F.lit(3), F.coalesce(F.get(at, i + 1) - x, F.lit(3))))
            return F.aggregate(added, F.lit(0), lambda a, b: a + b)

        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(with_value(with_value(placed, starts), total))

    windows = F.transform(F.sequence(F.lit(0), F.size(words) - 3), lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)))
    return F.when(F.size(words) > 3, with_value(windows, covered)).otherwise(0)


def quality_counts(documents: DataFrame) -> DataFrame:
    """Add what is counted in every whole ``text``, as longs.

    Words are runs of characters other than ASCII white space. ``n_words``,
    ``word_chars`` (characters in words), ``n_symbols`` (any of ``#*$%&|<>``),
    ``n_dup_lines`` (lines with a word that equal an earlier line) and
    ``n_repeat_words`` (words in three-word windows found twice or more, the
    first time included). A null or empty text counts 0. All other columns are
    kept; earlier ones with these names are replaced.
    """
    kept = [F.col(f"`{c}`") for c in documents.columns if c.lower() not in COUNTS]
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_CHARACTER))
    of_words = with_value(
        F.array_remove(F.split(text, SPACES), ""),
        lambda w: F.struct(F.size(w).alias("n_words"), F.length(F.array_join(w, "")).alias("word_chars"), repeated_words(w).alias("n_repeat_words")),
    )
    of_lines = with_value(lines, lambda a: F.size(a) - F.size(F.array_distinct(a)))
    found = documents.select(*kept, of_words.alias("_words"), F.regexp_count(text, F.lit(SYMBOL)).alias("n_symbols"), of_lines.alias("n_dup_lines"))
    counts = {"n_words": "_words.n_words", "word_chars": "_words.word_chars", "n_repeat_words": "_words.n_repeat_words"}
    return found.select(*kept, *[F.col(counts.get(c, c)).cast("long").alias(c) for c in COUNTS])


def fails_base() -> Column:
    """Too short to judge, or more than half repetition."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


@dataclass(frozen=True)
class Condition:
    """A measure above a threshold, or not above it."""

    measure: str
    above: bool
    threshold: float

    def column(self) -> Column:
        measure = F.expr(MEASURES[self.measure])
        return measure > self.threshold if self.above else measure <= self.threshold

    def __str__(self) -> str:
        return f"{self.measure} {'>' if self.above else '<='} {self.threshold:.4g}"


@dataclass(frozen=True)
class Rule:
    """Conditions that hold together, and what they covered of the bad and good texts held back."""

    conditions: tuple[Condition, ...]
    bad: int
    good: int

    def column(self) -> Column:
        return reduce(lambda a, b: a & b, [c.column() for c in self.conditions])

    def __str__(self) -> str:
        return " and ".join(map(str, self.conditions))


def value_ranges(lessons: DataFrame) -> DataFrame:
    """Every lesson's measures with the number of the value range that each lies in, stored."""
    shares = F.array(*[F.lit(i / CUTS) for i in range(CUTS)])
    quantiles = lambda m, bad: F.percentile_approx(F.when(F.col("bad") == bad, F.expr(MEASURES[m])), shares, F.lit(1000))
    row = lessons.agg(*[quantiles(m, bad) for m in MEASURES for bad in (True, False)]).first()
    ranges = []
    for i, m in enumerate(MEASURES):
        cuts = F.array(*[F.lit(float(c)) for c in sorted({*(row[2 * i] or []), *(row[2 * i + 1] or [])})]).cast("array<double>")
        value = F.expr(MEASURES[m])
        ranges.append(F.struct(F.lit(m).alias("measure"), value.alias("value"), F.size(F.filter(cuts, lambda c: c < value)).alias("range")))
    return stored(lessons.select(*COUNTS, "bad", "held", F.array(*ranges).alias("ranges")), "quality-lessons")


def best_condition(ranges: list) -> tuple[Condition | None, tuple[int, int, int]]:
    """The threshold with the highest information gain, and bad and good texts held back and good ones grown on that it leaves.

    The gain is that of FOIL: the bad texts covered times the bits by which the
    rule gets surer that a text is bad. A threshold lies midway between the
    nearest values on its two sides.
    """
    best, left, highest = None, (0, 0, 0), 0.0
    for measure in MEASURES:
        rows = sorted((r for r in ranges if r["measure"] == measure), key=lambda r: r["range"])
        bad, good = sum(r["bad"] for r in rows), sum(r["good"] for r in rows)
        for i in range(1, len(rows)):
            for above, side in (True, rows[i:]), (False, rows[:i]):
                p, n = sum(r["bad"] for r in side), sum(r["good"] for r in side)
                gain = p * (log2(p / (p + n)) - log2(bad / (bad + good))) if p else 0.0
                if gain > highest + 1e-9:
                    highest = gain
                    best = Condition(measure, above, (rows[i - 1]["high"] + rows[i]["low"]) / 2)
                    left = sum(r["held_bad"] for r in side), sum(r["held_good"] for r in side), n
    return best, left


def grown_rule(lessons: DataFrame) -> Rule | None:
    """One rule for the lessons: grown until it covers no good text, then pruned."""
    conditions: list[Condition] = []
    prefixes: list[Rule] = []
    while len(conditions) < MAX_CONDITIONS:
        held, bad = F.col("held"), F.col("bad")
        ranges = (
            reduce(lambda df, c: df.where(c.column()), conditions, lessons)
            .select("bad", "held", F.inline("ranges"))
            .groupBy("measure", "range")
            .agg(
                F.count_if(~held & bad).alias("bad"),
                F.count_if(~held & ~bad).alias("good"),
                F.count_if(held & bad).alias("held_bad"),
                F.count_if(held & ~bad).alias("held_good"),
                F.min("value").alias("low"),
                F.max("value").alias("high"),
            )
            .collect()
        )
        condition, (held_bad, held_good, good) = best_condition(ranges)
        if condition is None:
            break
        conditions.append(condition)
        prefixes.append(Rule(tuple(conditions), held_bad, held_good))
        if not good:
            break
    worth = lambda rule: (rule.bad - rule.good) / max(1, rule.bad + rule.good)
    return max(prefixes, key=worth, default=None)


def learn_rules(labelled: DataFrame) -> list[Rule]:
    """An ordered list of rules for bad texts.

    ``labelled`` has ``doc_id``, the counts of :func:`quality_counts` and a
    boolean ``bad``; rows with a null there, and those that fail the base rules
    already, teach nothing. All others are used, a third of them for pruning.
    Learning ends when a new rule is not precise enough on those. A table
    without bad or without good texts gives no rules.
    """
    lessons = labelled.where(~fails_base() & F.col("bad").isNotNull())
    lessons = value_ranges(lessons.withColumn("held", F.pmod(F.xxhash64("doc_id"), F.lit(HELD_SHARE)) == 0))
    rules: list[Rule] = []
    while len(rules) < MAX_RULES:
        rule = grown_rule(lessons)
        if rule is None or rule.bad < MIN_COVERED or rule.bad < MIN_PRECISION * (rule.bad + rule.good):
            break
        rules.append(rule)
        lessons = lessons.where(~rule.column())
    return rules


def judged(counted: DataFrame, rules: list[Rule]) -> DataFrame:
    """Add ``base_failed``, ``rule`` and ``kept`` to texts with the counts of :func:`quality_counts`.

    ``rule`` is the number, from 1, of the first rule that covers the text, null
    if none does. A text is kept if it passes the base rules and no rule covers
    it. All other columns are kept; earlier ones with these names are replaced.
    """
    kept = [F.col(f"`{c}`") for c in counted.columns if c.lower() not in ("base_failed", "rule", "kept")]
    first = F.lit(None).cast("int")
    if rules:
        first = reduce(lambda found, r: found.when(r[1].column(), r[0]), enumerate(rules[1:], 2), F.when(rules[0].column(), 1))
    return counted.select(*kept, fails_base().alias("base_failed"), first.alias("rule")).select(
        "*", (~F.col("base_failed") & F.col("rule").isNull()).alias("kept")
    )
