"""Secrets in texts: known forms, and strings too novel for their surroundings.

Known forms are assignments to a sensitive name, access keys and long hex
runs. Beyond them, a string in a sensitive context is a secret if it does not
compress: zstandard is primed with a dictionary of identifiers, general ones and
those that many of the documents share, and the bytes that the string adds to the
compressed text around it are compared with its length. Names, paths and words
seen nearby cost a few bytes; keys and passwords cost about as many as they have
characters.
"""

from __future__ import annotations

import re

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

ASSIGNMENT = re.compile(
    r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]+")
HEX_RUN = re.compile(r"[0-9a-f]{24,}")
# One of these stands in every text with an assignment.
ASSIGNED_NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")

# Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "novel")

# An equals sign pads a value at its end; elsewhere it parts a name from its value.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_.-]{6,}=*")
SENSITIVE = re.compile(r"(?i)passw|pwd|secret|token|credential|private.?key|access.?key|api.?key|auth|bearer|login")
SENSITIVE_PARTS = ("pass", "pwd", "secret", "token", "credential", "key", "auth", "bearer", "login")
# Bytes that a candidate must add: a share of its characters, and a little more, which weighs on short ones.
NOVELTY, LEAST_BYTES = 0.8, 1.2
# What reads like words or a name is new to many texts, so it counts only as the value given to a sensitive word.
WORDS = re.compile(r"(?:[A-Z]?[a-z]{2,}+|[A-Z]{2,}+|[+/_.=-])+")
GIVEN = re.compile(rf"""(?i)(?:{SENSITIVE.pattern.removeprefix('(?i)')})[\w-]*["']?\s*[:=]\s*["']?$|\bbearer\s+$""")

# Names of several words, without digits, so that no key is taken for one.
IDENTIFIER = r"\b(?:[A-Za-z]{2,}(?:[_.-][A-Za-z]{2,})+|[a-z]{2,}(?:[A-Z][a-z]+)+)\b"

# Identifiers and fragments that are common in code, settings and addresses.
IDENTIFIERS = """
access_token refresh_token client_id client_secret api_key secret_key private_key public_key password username
Authorization: Bearer Basic Content-Type: application/json text/html charset=utf-8 User-Agent Set-Cookie session_id
import from return function const static public private protected class interface namespace template string integer
boolean default_value configuration environment variable directory filename extension localhost 127.0.0.1 database
connection_string timestamp created_at updated_at deleted_at version release description https://www. http:// .example.com
.example.org .example.net mail index.html /usr/local/bin /home/user/.config node_modules package.json requirements.txt
0123456789 abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ
"""


def common_identifiers(documents: DataFrame, most: int = 2000, least_documents: int = 3) -> str:
    """The identifiers that most documents hold, the commonest last, where zstandard finds them cheapest."""
    found = documents.select(F.explode(F.array_distinct(F.regexp_extract_all("text", F.lit(IDENTIFIER), F.lit(0)))).alias("name"))
    counted = found.where(F.length("name") <= 64).groupBy("name").count().where(F.col("count") >= least_documents)
    return " ".join(r["name"] for r in reversed(counted.orderBy(F.desc("count"), "name").limit(most).collect()))


class Novelty:
    """Which strings are too new for their surroundings.

    ``context`` characters before a string are searched for a sensitive word, and
    ``surroundings`` characters on each side are compressed with it.
    """

    def __init__(self, identifiers: str = "", context: int = 60, surroundings: int = 400):
        primed = zstandard.ZstdCompressionDict((IDENTIFIERS + identifiers).encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        self._compressor = zstandard.ZstdCompressor(level=6, dict_data=primed, write_content_size=False)
        self.context, self.surroundings = context, surroundings

    def added_bytes(self, text: str, start: int, end: int) -> int:
        """Bytes that a string adds to its compressed surroundings."""
        around = (text[max(0, start - self.surroundings) : start] + text[end : end + self.surroundings]).encode()
        return len(self._compressor.compress(around + text[start:end].encode())) - len(self._compressor.compress(around))

    def is_secret(self, text: str, start: int, end: int) -> bool:
        """Whether the string stands after a sensitive word and does not compress."""
        before, string = text[max(0, start - self.context) : start], text[start:end]
        if not re.search("[A-Za-z]", string) or not SENSITIVE.search(before):
            return False
        if WORDS.fullmatch(string) and (SENSITIVE.search(string) or not GIVEN.search(before)):
            return False
        return self.added_bytes(text, start, end) >= NOVELTY * (end - start) + LEAST_BYTES


def find_secrets(text: str, novelty: Novelty) -> list[tuple[int, int, str]]:
    """Spans (start, kind number, end) in code points, end exclusive, in listing order."""
    lowered = text.lower()
    spans = []
    if any(name in lowered for name in ASSIGNED_NAMES):
        spans += [(m.start(), 0, m.end()) for m in ASSIGNMENT.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        spans += [(m.start(), 1, m.end()) for m in ACCESS_KEY.finditer(text) if len(m[0]) >= 20]
    spans += [(m.start(), 2, m.end()) for m in HEX_RUN.finditer(text)]
    if any(part in lowered for part in SENSITIVE_PARTS):
        # Known spans and candidates come in order, so one pass tells which of them overlap.
        known, at, reached = sorted((s, e) for s, _, e in spans), 0, 0
        for m in CANDIDATE.finditer(text):
            start, end = m.span()
            while at < len(known) and known[at][0] < end:
                reached = max(reached, known[at][1])
                at += 1
            if reached <= start and novelty.is_secret(text, start, end):
                spans.append((start, 3, end))
    return sorted(spans)


SPANS = ArrayType(StructType().add("kind", "string").add("start", "integer").add("end", "integer"))


def scan_secrets(documents: DataFrame, context: int = 60, surroundings: int = 400) -> DataFrame:
    """Add ``secrets``, an array of (``kind``, ``start``, ``end``), to every document.

    The whole ``text`` is searched; positions count characters, ``end`` is
    exclusive, and spans come in the order of start and kind. Kinds are
    ``assign``, ``access`` and ``hex`` for the known forms and ``novel`` for
    incompressible strings that none of them covers, at most ``context``
    characters after a sensitive word; ``surroundings`` characters on each side
    tell what is new. A null or empty text has no secrets. All other columns are
    kept; an earlier ``secrets`` column is replaced. An empty table gives an
    empty one.
    """
    identifiers = common_identifiers(documents)

    @F.arrow_udf(SPANS)
    def secret_spans(texts: pa.Array) -> pa.Array:
        novelty = Novelty(identifiers, context, surroundings)
        found = ([{"kind": KINDS[k], "start": s, "end": e} for s, k, e in find_secrets(t.as_py() or "", novelty)] for t in texts)
        return pa.array(found, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])))

    kept = [F.col(f"`{c}`") for c in documents.columns if c.lower() != "secrets"]
    return documents.select(*kept, secret_spans("text").alias("secrets"))
