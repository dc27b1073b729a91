"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has eight bytes. If two fingerprints differ in at most two bits,
at least six of their bytes are equal in place. The inverted index therefore
lists fingerprints under every choice of six byte positions with the values
there: two fingerprints meet in a list exactly when the count of their shared
positional bytes reaches that guaranteed minimum. The pairs of a list are then
verified bit by bit. Lists by single bytes would each hold one fingerprint in
256 whatever the size of the collection; these stay short, and never exceed
the 65,536 values of the two free bytes.
"""

from __future__ import annotations

from itertools import combinations
from math import ceil

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructType

from orderlake.llm.components import connected_components
from orderlake.llm.tables import stored

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42

FINGERPRINT_BYTES = 8
# Each differing bit spoils one byte at most.
SHARED_BYTES = FINGERPRINT_BYTES - MAX_BITS
# Fingerprints that one task enters in the index.
TASK_FINGERPRINTS = 20_000


def fingerprint_of(text: str | None) -> int:
    """Majority of the bits of the hashes of all word shingles, repeats included."""
    # On bytes, lower and split know only ASCII letters and white space.
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(s) for s in zip(*(words[i:] for i in range(SHINGLE_WORDS)))] or [b" ".join(words)]
    hashes = np.array([xxhash.xxh64_intdigest(s, SEED) for s in shingles], np.uint64)
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[i : i + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.uint32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


@F.arrow_udf(LongType())
def fingerprints(texts: pa.Array) -> pa.Array:
    """SimHash fingerprint of each text, as a signed 64-bit integer."""
    return pa.array([fingerprint_of(t.as_py()) for t in texts], pa.int64())


def spanning_links(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the fingerprints of one list as verified pairs do.

    Every fingerprint is linked to the smallest one it reaches, so a list gives
    fewer links than it has members, not one for each pair. Pairs are compared
    in blocks of rows, which bounds the memory.
    """
    label = np.arange(len(values))
    while True:
        least = label.copy()
        for i in range(0, len(values), 512):
            near = np.bitwise_count(values[i : i + 512, None] ^ values[None, :]) <= MAX_BITS
            least[i : i + 512] = np.where(near, label[None, :], len(values)).min(1)
        least = least[least]
        if (least == label).all():
            break
        label = least
    far = np.flatnonzero(label != np.arange(len(values)))
    return values[far], values[label[far]]


@F.arrow_udf(ArrayType(StructType().add("a", "long").add("b", "long")))
def verified_links(lists: pa.Array) -> pa.Array:
    """The verified links of each list of the index."""
    out = []
    for members in lists:
        a, b = spanning_links(np.sort(members.values.to_numpy()).view(np.uint64))
        out.append([{"a": x, "b": y} for x, y in zip(a.view(np.int64).tolist(), b.view(np.int64).tolist())])
    return pa.array(out, pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())])))


def near_fingerprints(distinct: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct ``fingerprint`` values at most two bits apart."""
    masks = [
        sum(0xFF << 8 * byte for byte in positions) for positions in combinations(range(FINGERPRINT_BYTES), SHARED_BYTES)
    ]
    signed = [m - 2**64 if m >= 2**63 else m for m in masks]
    # Every fingerprint becomes 28 entries, so few of them make a task's work.
    dealt = distinct.select("fingerprint").repartition(max(1, ceil(distinct.count() / TASK_FINGERPRINTS)), "fingerprint")
    entries = dealt.select(
        "fingerprint",
        F.posexplode(F.array(*[F.col("fingerprint").bitwiseAND(F.lit(m)) for m in signed])).alias("positions", "shared"),
    )
    lists = entries.groupBy("positions", "shared").agg(F.collect_list("fingerprint").alias("members"))
    return lists.where(F.size("members") > 1).select(F.inline(verified_links("members"))).distinct()


def simhash_groups(documents: DataFrame) -> DataFrame:
    """Group documents whose SimHash fingerprints differ in at most two bits.

    ``documents`` needs ``doc_id`` and ``text``. Words are runs of characters
    other than ASCII white space, with A-Z lower-cased; shingles are three
    words; a text with fewer words is one shingle, and a text without words,
    or a null one, has fingerprint zero and is grouped like any other.

    Returns ``doc_id``, ``fingerprint`` (a signed 64-bit integer),
    ``component_id``, the smallest ``doc_id`` reachable over links, and
    ``n_same``, the number of rows with this fingerprint. Repeated rows are
    returned as often as they come; a null ``doc_id`` joins a group but never
    names it unless nothing else does. Other columns are ignored. An empty
    table gives an empty one.

    Exact copies share a fingerprint and are one entry of the index, so groups
    of copies of any size add nothing to the search.
    """
    marked = stored(documents.select("doc_id", fingerprints("text").alias("fingerprint")), "fingerprints")
    distinct = stored(
        marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_doc"), F.count(F.lit(1)).alias("n_same")),
        "distinct-fingerprints",
    )
    roots = connected_components(near_fingerprints(distinct)).withColumnRenamed("node", "fingerprint")
    grouped = distinct.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    names = grouped.groupBy("root").agg(F.min("first_doc").alias("component_id"))
    classes = stored(grouped.join(names, "root").select("fingerprint", "component_id", "n_same"), "simhash-classes")
    return marked.join(classes, "fingerprint").select("doc_id", "fingerprint", "component_id", "n_same")


def drop_near_copies(documents: DataFrame) -> DataFrame:
    """Keep the document with the smallest ``doc_id`` of each near-duplicate group.

    All columns are kept. A row without ``doc_id`` cannot be told apart from
    its group and is kept. Repeated rows of a kept document all stay.
    """
    groups = simhash_groups(documents).where("doc_id <> component_id")
    gone = groups.select(F.col("doc_id").alias("_gone")).distinct()
    return documents.join(gone, F.col("doc_id") == F.col("_gone"), "left_anti")
