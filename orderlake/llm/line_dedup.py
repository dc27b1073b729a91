"""Line deduplication: keep a repeated line only in the first document that holds it.

Lines are compared by 128-bit hashes. The distinct hashes of repeated lines are
dealt into shards; each shard indexes them with a minimal perfect hash that
points into three compact arrays: a fingerprint that rejects other lines, how
often the line occurs, and the first document that holds it. The lines of the
documents probe these arrays; line texts are never joined or moved.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from orderlake.llm.tables import stored

# Shorter lines (in characters) never count as repeated.
MIN_LINE_CHARS = 10
# Lines that one task holds at a time while probing a shard.
SHARD_LINES = 1 << 15

LINE_SCHEMA = "doc_id long, text_key long, place int, high long, low long"


class PerfectHash:
    """Minimal perfect hash of distinct 128-bit keys, given as two uint64 arrays.

    On each level the keys still left are hashed into a bit array of twice
    their number; a key alone in its slot sets the bit and is done, the others
    go on to the next level. The rank of a key's bit among all set bits is its
    number, so n keys get the numbers 0 to n-1.
    """

    def __init__(self, high: np.ndarray, low: np.ndarray):
        self.levels: list[tuple[int, np.ndarray, np.ndarray]] = []
        placed = 0
        while len(high):
            size = 2 * len(high)
            slot = self._slots(high, low, len(self.levels), size)
            alone = np.bincount(slot, minlength=size) == 1
            bits = np.packbits(np.pad(alone, (0, -size % 64)), bitorder="little").view(np.uint64)
            ones = np.bitwise_count(bits).astype(np.int64)
            self.levels.append((size, bits, placed + np.cumsum(ones) - ones))
            placed += int(ones.sum())
            left = ~alone[slot]
            high, low = high[left], low[left]

    @staticmethod
    def _slots(high: np.ndarray, low: np.ndarray, level: int, size: int) -> np.ndarray:
        """The usual 64-bit finalizer over both halves, salted with the level."""
        salt = np.uint64((level + 1) * 0x9E3779B97F4A7C15 % 2**64)
        x = (high + salt) ^ (low * (salt | np.uint64(1)))
        x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
        x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
        return ((x ^ (x >> np.uint64(33))) % np.uint64(size)).astype(np.int64)

    def numbers(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        """The number of each key; for a key that was not indexed, any number or -1."""
        found = np.full(len(high), -1, np.int64)
        left = np.arange(len(high))
        for level, (size, bits, before) in enumerate(self.levels):
            slot = self._slots(high[left], low[left], level, size)
            word, bit = bits[slot >> 6], (slot & 63).astype(np.uint64)
            hit = (word >> bit) & np.uint64(1) == 1
            below = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            found[left[hit]] = (before[slot >> 6] + below)[hit]
            left = left[~hit]
        return found


def line_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Place and 128-bit hash of every line long enough to count as repeated."""
    for batch in batches:
        rows, places, hashes = [], [], []
        for row, text in enumerate(batch.column("text")):
            for place, line in enumerate(text.as_py().encode().split(b"\n")):
                # On bytes, strip and lower know only ASCII: exactly the key's rule.
                key = line.strip().lower()
                if len(key) >= MIN_LINE_CHARS and (key.isascii() or len(key.decode()) >= MIN_LINE_CHARS):
                    rows.append(row)
                    places.append(place)
                    hashes.append(xxhash.xxh3_128_digest(key))
        halves = np.frombuffer(b"".join(hashes), np.int64).reshape(-1, 2)
        at = pa.array(rows, pa.int64())
        yield pa.record_batch(
            {
                "doc_id": batch.column("doc_id").take(at),
                "text_key": batch.column("text_key").take(at),
                "place": pa.array(places, pa.int32()),
                "high": halves[:, 0].copy(),
                "low": halves[:, 1].copy(),
            }
        )


def repeated_elsewhere(lines: pa.Table, index: pa.Table) -> pa.Table:
    """The given lines that an earlier document holds too, found in one shard's arrays."""
    high, low = (index.column(c).to_numpy().view(np.uint64) for c in ("high", "low"))
    numbering = PerfectHash(high, low)
    order = np.argsort(numbering.numbers(high, low))
    fingerprint, count, first = low[order], index.column("n_lines").to_numpy()[order], index.column("first_doc").to_numpy()[order]

    low = lines.column("low").to_numpy().view(np.uint64)
    number = numbering.numbers(lines.column("high").to_numpy().view(np.uint64), low)
    known = np.flatnonzero(number >= 0)
    known = known[fingerprint[number[known]] == low[known]]
    known = known[first[number[known]] != lines.column("doc_id").to_numpy()[known]]
    return lines.select(["doc_id", "text_key", "place"]).take(known).append_column("n_lines", pa.array(count[number[known]]))


@F.arrow_udf(StringType())
def without_lines(texts: pa.Array, places: pa.Array) -> pa.Array:
    """Each text without the lines at the given places."""
    out = []
    for text, drop in zip(texts.to_pylist(), places.to_pylist()):
        if text is not None and drop:
            gone = set(drop)
            text = "\n".join([line for i, line in enumerate(text.split("\n")) if i not in gone])
        out.append(text)
    return pa.array(out, pa.string())


def deduplicate_lines(documents: DataFrame) -> DataFrame:
    """Drop every repeated line except where the smallest ``doc_id`` holds it.

    ``documents`` needs ``doc_id`` (an integer) and ``text``; other columns are
    kept. Lines end at a line feed. Two lines are the same if they are equal
    after stripping ASCII white space at both ends and lower-casing A-Z. A line
    of 10 or more characters that at least two documents hold stays, with all
    its repeats, in the document with the smallest ``doc_id`` and goes from the
    others. All other lines stay, joined by line feeds.

    Adds ``n_lines`` (before dropping), ``n_dropped`` and ``max_line_count``
    (how often the most frequent of the dropped lines occurs in all texts, 0 if
    none); columns that had these names are replaced. A null text stays null
    and counts as one empty line. A document without ``doc_id`` keeps its text
    and makes no line repeated. Rows that repeat a ``doc_id`` count as one
    document. An empty table gives an empty one.

    A shard whose lines exceed one task's share, because one line fills a
    large part of all texts, is dealt to several tasks that each hold the
    shard's arrays; no task holds more than about ``SHARD_LINES`` lines.
    """
    added = ("n_lines", "n_dropped", "max_line_count")
    kept_columns = [c for c in documents.columns if c.lower() not in added]
    text_key = F.xxhash64("text")
    lines = stored(
        documents.where("doc_id is not null and text is not null")
        .select(F.col("doc_id").cast("long").alias("doc_id"), "text", text_key.alias("text_key"))
        .mapInArrow(line_hashes, LINE_SCHEMA),
        "lines",
    )
    shards = max(1, lines.count() // SHARD_LINES)
    shard = F.pmod("high", F.lit(shards)).alias("shard")
    lines = lines.select("*", shard)
    # Tasks that share a shard's lines: 1, or more where a hot line fills it.
    shares = lines.groupBy("shard").agg(F.ceil(F.count(F.lit(1)) / (2 * SHARD_LINES)).alias("shares"))
    shares = stored(shares, "line-shards")

    repeated = (
        lines.groupBy("shard", "high", "low")
        .agg(F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc"), F.count(F.lit(1)).alias("n_lines"))
        .where("first_doc < last_doc")
        .join(shares, "shard")
        .select("shard", F.explode(F.sequence(F.lit(0), F.col("shares") - 1)).alias("share"), "high", "low", "first_doc", "n_lines")
    )
    repeated = repeated.toDF(*repeated.columns)  # columns of its own, apart from those of the probes
    probes = lines.join(shares, "shard").withColumn("share", F.pmod(F.xxhash64("doc_id", "place"), "shares"))
    dropped = (
        probes.groupBy("shard", "share")
        .cogroup(repeated.groupBy("shard", "share"))
        .applyInArrow(repeated_elsewhere, "doc_id long, text_key long, place int, n_lines long")
        .groupBy(F.col("doc_id").alias("_doc"), F.col("text_key").alias("_key"))
        .agg(F.collect_set("place").alias("_places"), F.max("n_lines").alias("_most"))
    )
    on = (F.col("doc_id").cast("long") == F.col("_doc")) & (text_key == F.col("_key"))
    line_feeds = F.length("text") - F.length(F.replace("text", F.lit("\n")))
    return documents.join(dropped, on, "left").select(
        *[without_lines("text", "_places").alias(c) if c.lower() == "text" else F.col(f"`{c}`") for c in kept_columns],
        (F.coalesce(line_feeds, F.lit(0)) + 1).cast("long").alias("n_lines"),
        F.coalesce(F.size("_places"), F.lit(0)).cast("long").alias("n_dropped"),
        F.coalesce("_most", F.lit(0)).alias("max_line_count"),
    )
