"""Language identification from character n-grams.

A sparse multinomial logistic regression reads TF-IDF weighted character
n-grams. It is trained online with the follow-the-regularised-leader rule under
an elastic-net penalty, which leaves most weights at exactly zero, and its
probabilities are calibrated with a temperature fitted on texts it has not
been trained on.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
# Texts the classifier is fitted on, over all languages; every language gets an equal share.
SAMPLE_TEXTS = 6000
# Most languages that are learned; rarer labels are left out.
MAX_LANGUAGES = 250
# The temperature is fitted on predictions for each of so many parts of the sample, made without that part.
FOLDS = 3

# n-grams of one to three characters are hashed into so many buckets.
BUCKETS = 1 << 16
# Characters of a text that are looked at together.
PART = 1 << 16

# Learning rate and its smoothing, absolute and square penalty.
ALPHA, BETA, L1, L2 = 0.5, 1.0, 0.02, 0.001


def gram_buckets(text: str) -> Iterator[np.ndarray]:
    """Bucket of every n-gram of the lower-cased text, part by part."""
    text = text.lower()
    for start in range(0, len(text), PART):
        # Two more characters, for the n-grams that reach into the next part.
        codes = np.frombuffer(text[start : start + PART + 2].encode("utf-32-le", "replace"), np.uint32)
        one = codes * np.uint32(0x9E3779B1)
        two = (one[:-1] ^ codes[1:]) * np.uint32(0x85EBCA77)
        three = (two[:-1] ^ codes[2:]) * np.uint32(0xC2B2AE3D)
        yield np.concatenate([one[:PART], two[:PART], three]) >> np.uint32(16)


def gram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The buckets that occur in a text, and how often."""
    counts = sum((np.bincount(part, minlength=BUCKETS) for part in gram_buckets(text)), np.zeros(BUCKETS, np.int64))
    used = np.flatnonzero(counts)
    return used.astype(np.int32), counts[used].astype(np.int32)


def document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many of a task's texts each bucket occurs."""
    seen, counts, texts = np.zeros(BUCKETS, np.int8), np.zeros(BUCKETS, np.int64), 0
    for batch in batches:
        for text in batch.column("text"):
            for part in gram_buckets(text.as_py()):
                seen[part] = 1
            counts += seen
            seen[:] = 0
            texts += 1
    used = np.flatnonzero(counts)
    # The number of texts travels as one more bucket.
    yield pa.record_batch({"bucket": np.append(used, BUCKETS).astype(np.int32), "texts": np.append(counts[used], texts)})


def lessons(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The n-gram counts of every text, and of a few words from it."""
    for batch in batches:
        for at, lang, text in zip(*(batch.column(c) for c in ("at", "lang", "text"))):
            text = text.as_py()
            found = [gram_counts(t) for t in (text, excerpt(text, np.random.default_rng(at.as_py() % 2**63)))]
            buckets, counts = (pa.array([f[i] for f in found], pa.list_(pa.int32())) for i in (0, 1))
            yield pa.record_batch({"at": pa.array([at.as_py()] * 2), "excerpt": pa.array([False, True]), "lang": pa.array([lang.as_py()] * 2), "buckets": buckets, "counts": counts})


@dataclass
class LanguageModel:
    """Languages, the weight of every bucket for each of them with its IDF multiplied in, and the temperature."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0

    def logits(self, text: str) -> np.ndarray:
        # Term frequency is the share of all n-grams, in percent.
        total, n = np.zeros(len(self.languages)), 0
        for part in gram_buckets(text):
            total += self.weights[part].sum(0, np.float64)
            n += len(part)
        return total * (100 / max(1, n)) + self.bias

    def predict(self, text: str | None) -> tuple[str, float]:
        if text is None or not any(map(str.isalpha, text)) or not self.languages:
            return UNKNOWN, 0.0
        chances = softmax(self.logits(text) / self.temperature)
        best = int(chances.argmax())
        return self.languages[best], float(chances[best])


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(-1, keepdims=True))
    return e / e.sum(-1, keepdims=True)


def excerpt(text: str, rng: np.random.Generator) -> str:
    """A few words from anywhere in the text, so that short texts are learned too."""
    words = text.split()
    start = rng.integers(max(1, len(words) - 8))
    return " ".join(words[start : start + int(rng.integers(1, 9))])


@dataclass
class Lesson:
    """The buckets of a text, their counts, the number of its language, and the part of the sample that it belongs to."""

    buckets: np.ndarray
    counts: np.ndarray
    language: int
    part: int

    def weighted(self, idf: np.ndarray) -> np.ndarray:
        """TF-IDF of the buckets; term frequency is the share of all n-grams, in percent."""
        return self.counts * idf[self.buckets] * (100 / self.counts.sum())


def fit_weights(taught: list[Lesson], n_languages: int, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Weights per bucket and bias, by follow-the-regularised-leader over the lessons in turn."""
    rows = BUCKETS + 1  # the last row is the bias
    z, n = np.zeros((rows, n_languages)), np.zeros((rows, n_languages))

    def weights(at):
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - L1, 0)
        return -shrunk / ((BETA + np.sqrt(n[at])) / ALPHA + L2)

    for lesson in taught:
        at = np.append(lesson.buckets, BUCKETS)
        x = np.append(lesson.weighted(idf), 1.0)
        w = weights(at)
        wrong = softmax(x @ w)
        wrong[lesson.language] -= 1
        gradient = x[:, None] * wrong
        square = gradient**2
        z[at] += gradient - (np.sqrt(n[at] + square) - np.sqrt(n[at])) / ALPHA * w
        n[at] += square
    w = weights(np.arange(rows))
    return w[:-1], w[-1]


def fit_temperature(taught: list[Lesson], n_languages: int, idf: np.ndarray) -> float:
    """The temperature with the least log loss on texts not learned from, among steps of about 10 %.

    Without any such text it is 1.
    """
    steps = sorted(np.geomspace(0.2, 20, 50), key=lambda t: abs(np.log(t)))
    loss = np.zeros(len(steps))
    for part in range(FOLDS):
        held, others = [x for x in taught if x.part == part], [x for x in taught if x.part != part]
        if held and others:
            weights, bias = fit_weights(others, n_languages, idf)
            logits = np.array([x.weighted(idf) @ weights[x.buckets] + bias for x in held])
            chosen = np.arange(len(held)), np.array([x.language for x in held])
            loss += [-np.log(softmax(logits / t)[chosen] + 1e-12).sum() for t in steps]
    return float(steps[int(np.argmin(loss))]) if loss.any() else 1.0


def train_language_model(labelled: DataFrame, sample_texts: int = SAMPLE_TEXTS, max_languages: int = MAX_LANGUAGES, seed: int = 11) -> LanguageModel:
    """Learn the languages of a table with ``doc_id``, ``text`` and ``lang``.

    Inverse document frequencies are counted over all rows. The weights are
    fitted on about ``sample_texts`` whole texts, chosen by the hash of their
    ``doc_id`` with an equal share for each language. Only their n-gram counts
    reach Spark's driver, at most one number for each bucket and text. The
    ``max_languages`` most frequent labels are learned, so stray labels do not
    make the model grow. Rows without text or language take no part; a table
    without any gives a model that knows no language.
    """
    labelled = labelled.where("text is not null and lang is not null").select("doc_id", "text", "lang")
    common = labelled.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(max_languages)
    sizes = {r["lang"]: r["count"] for r in common.collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32), np.zeros(0))

    counted = labelled.select("text").mapInArrow(document_frequencies, "bucket int, texts long")
    frequency = np.zeros(BUCKETS + 1)
    for row in counted.groupBy("bucket").agg(F.sum("texts").alias("texts")).toLocalIterator():
        frequency[row["bucket"]] = row["texts"]
    idf = np.log((1 + frequency[-1]) / (1 + frequency[:-1])) + 1

    draw = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1_000_000)) / 1_000_000
    # The share is null, and no text drawn, for a language that is not learned.
    share = F.element_at(F.create_map(*[F.lit(x) for k in languages for x in (k, sample_texts / len(languages) / sizes[k])]), F.col("lang"))
    drawn = labelled.where(draw < share).select(F.xxhash64("doc_id").alias("at"), "lang", "text")
    sample = drawn.mapInArrow(lessons, "at long, excerpt boolean, lang string, buckets array<int>, counts array<int>").toArrow()
    sample = sample.sort_by([("at", "ascending"), ("excerpt", "ascending")])
    number = {lang: i for i, lang in enumerate(languages)}
    taught = [
        Lesson(buckets.values.to_numpy(), counts.values.to_numpy(), number[lang.as_py()], at.as_py() % FOLDS)
        for at, _, lang, buckets, counts in zip(*sample.columns)
        if len(buckets)
    ]

    w, bias = fit_weights(taught, len(languages), idf)
    return LanguageModel(languages, (w * idf[:, None]).astype(np.float32), bias, fit_temperature(taught, len(languages), idf))


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (a probability) to every document, from its whole text.

    Only ``text`` is read. A null text, or one without a letter, gives ``und``
    with score 0. All other columns are kept; earlier columns with the two
    names are replaced. An empty table gives an empty one.
    """

    @F.arrow_udf("struct<lang: string, score: double>")
    def predicted(texts: pa.Array) -> pa.Array:
        found = [model.predict(t.as_py()) for t in texts]
        return pa.StructArray.from_arrays(
            [pa.array([x for x, _ in found], pa.string()), pa.array([s for _, s in found], pa.float64())], ["lang", "score"]
        )

    kept = [F.col(f"`{c}`") for c in documents.columns if c.lower() not in ("lang_pred", "score")]
    return documents.select(*kept, predicted("text").alias("_found")).select(
        *kept, F.col("_found.lang").alias("lang_pred"), F.col("_found.score").alias("score")
    )
