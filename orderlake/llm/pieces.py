"""SentencePiece encoding and decoding with a streaming Viterbi search.

The search keeps one best path to every character boundary, in a window
bounded by the longest piece. Once the paths to all boundaries from which a
piece can still start run through one common boundary, nothing that follows
can change what lies before it, and those ids are final.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

SPACE = "▁"
# How much worse than the worst piece a character without a piece scores.
UNKNOWN_PENALTY = 10.0
# Parts of texts, and pairs of pieces, that a Python worker remembers, and the most characters of such a part.
REMEMBERED, REMEMBERED_LENGTH = 300_000, 64


class PieceModel:
    """Vocabulary of a SentencePiece model, and its search.

    Both kinds of model are searched alike. Pieces of a unigram model may
    follow each other freely, and the path with the highest sum of scores wins.
    In a model of merges, a piece may follow another only if merging the two
    texts together leaves exactly these two pieces; this allows one path to
    each boundary, the one that the merges of the text up to there produce.
    """

    def __init__(self, serialized: bytes):
        proto = sentencepiece_model_pb2.ModelProto()
        proto.ParseFromString(serialized)
        kind, norm = proto.trainer_spec.model_type, proto.normalizer_spec
        types = {p.type for p in proto.pieces}
        if kind not in (1, 2) or 6 not in types or 4 in types:
            raise ValueError("expected a unigram or merge model with byte pieces and without user-defined ones")
        if norm.precompiled_charsmap or norm.remove_extra_whitespaces or not norm.escape_whitespaces:
            raise ValueError("expected a model that leaves characters and white space as they are")
        self.merges = kind == 2
        self.prefix = SPACE if norm.add_dummy_prefix else ""
        self.ids = {p.piece: i for i, p in enumerate(proto.pieces) if p.type == 1}
        self.scores = {p.piece: p.score for p in proto.pieces if p.type == 1}
        self.unknown_score = min(self.scores.values()) - UNKNOWN_PENALTY
        self.longest = max(map(len, self.ids))
        self._endings = {piece[i:] for piece in self.ids for i in range(len(piece))}
        byte_ids = {int(p.piece[1:-1], 16): i for i, p in enumerate(proto.pieces) if p.type == 6}
        self.byte_ids = [byte_ids[b] for b in range(256)]
        self.surfaces = [p.piece.replace(SPACE, " ").encode() if p.type == 1 else b"" for p in proto.pieces]
        for b, i in byte_ids.items():
            self.surfaces[i] = bytes([b])
        self._find_joints()
        self._allowed: dict[tuple[str, str], bool] = {}
        self._remembered: dict[str, bytes] = {}

    def _find_joints(self) -> None:
        """Which two characters stand next to each other in some piece.

        All paths run through the boundary between any other two characters.
        """
        pairs = {piece[i : i + 2] for piece in self.ids for i in range(len(piece) - 1)}
        letters = sorted({c for pair in pairs for c in pair})
        self._letter = np.zeros(0x110000, np.uint16)
        for i, c in enumerate(letters, 1):
            self._letter[ord(c)] = i
        self._joined = np.zeros((len(letters) + 1, len(letters) + 1), bool)
        for a, b in pairs:
            self._joined[self._letter[ord(a)], self._letter[ord(b)]] = True

    def _merged(self, text: str) -> list[str]:
        """Pieces left after merging neighbours, best score and then leftmost first."""
        parts = list(text)
        while True:
            pairs = [(-self.scores[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.scores]
            if not pairs:
                return parts
            i = min(pairs)[1]
            parts[i : i + 2] = [parts[i] + parts[i + 1]]

    def _may_follow(self, before: str, piece: str) -> bool:
        known = self._allowed.get((before, piece))
        if known is None:
            known = self._merged(before + piece) == ([before, piece] if before else [piece])
            if len(self._allowed) < REMEMBERED:
                self._allowed[before, piece] = known
        return known

    def pieces(self, text: str) -> Iterator[str]:
        """The pieces of a text in which spaces are already marks, as soon as they are final."""
        # Boundary -> score of its best path, start of the last piece, last piece.
        paths: dict[int, tuple[float, int, str]] = {0: (0.0, 0, "")}
        final = 0

        def between(start: int, end: int) -> list[str]:
            found = []
            while end > start:
                _, end, piece = paths[end]
                found.append(piece)
            return found[::-1]

        endings, scores, longest, merges, allowed = self._endings, self.scores, self.longest, self.merges, self._allowed
        for end in range(1, len(text) + 1):
            # Pieces that end here, the longest last; no piece ends with a text that ends none.
            start = end - 1
            piece = text[start:end]
            open_pieces = [(start, piece)]
            while start > final and end - start < longest:
                start -= 1
                piece = text[start:end]
                if piece not in endings:
                    break
                if piece in scores:
                    open_pieces.append((start, piece))
            best = None
            if merges:
                while best is None:
                    start, piece = open_pieces.pop()
                    before = paths[start][2]
                    if allowed.get((before, piece)) or self._may_follow(before, piece):
                        best = (0.0, start, piece)
            else:
                for start, piece in open_pieces:
                    total = paths[start][0] + scores.get(piece, self.unknown_score)
                    if best is None or total > best[0]:
                        best = (total, start, piece)
            paths[end] = best
            if end - final >= 2 * longest:
                # Follow the open paths back, the furthest first, until they meet.
                heads = set(range(end - longest + 1, end + 1))
                while len(heads) > 1:
                    furthest = max(heads)
                    heads.remove(furthest)
                    heads.add(paths[furthest][1])
                (met,) = heads
                if met > final:
                    yield from between(final, met)
                    paths = {k: v for k, v in paths.items() if k >= met}
                    final = met
        yield from between(final, len(text))

    def _part_ids(self, part: str) -> bytes:
        ids: list[int] = []
        for piece in self.pieces(part):
            at = self.ids.get(piece)
            ids.extend([at] if at is not None else [self.byte_ids[b] for b in piece.encode()])
        found = array("i", ids).tobytes()
        if len(self._remembered) < REMEMBERED and len(part) <= REMEMBERED_LENGTH:
            self._remembered[part] = found
        return found

    def encode(self, text: str) -> np.ndarray:
        """Piece ids of a whole text; none for an empty one."""
        if not text:
            return np.zeros(0, np.int32)
        text = self.prefix + text.replace(" ", SPACE)
        letters = self._letter[np.frombuffer(text.encode("utf-32-le"), np.uint32)]
        cuts = (np.flatnonzero(~self._joined[letters[:-1], letters[1:]]) + 1).tolist()
        known, parts = self._remembered.get, [text[a:b] for a, b in zip([0, *cuts], [*cuts, len(text)])]
        return np.frombuffer(b"".join([known(p) or self._part_ids(p) for p in parts]), np.int32)

    def decode(self, ids: list[int]) -> str:
        """The text that the ids were made from."""
        text = b"".join(map(self.surfaces.__getitem__, ids)).decode("utf-8", "replace")
        return text[1:] if self.prefix and text.startswith(" ") else text


@lru_cache(maxsize=1)
def shared_model(serialized: bytes) -> PieceModel:
    """One model for all tasks of a Python worker, so that later tasks know the parts that earlier ones met."""
    return PieceModel(serialized)


def encode_pieces(documents: DataFrame, model_file: str) -> DataFrame:
    """Add ``piece_ids``, the ids of the whole ``text``, to every document.

    The ids are those of the SentencePiece library for the same model. A null
    text has null ids, an empty text none. All other columns are kept; an
    earlier ``piece_ids`` column is replaced. An empty table gives an empty one.
    The model is read where this function is called and sent to the tasks, so
    its file is needed on that machine only.
    """
    serialized = Path(model_file).read_bytes()

    @F.arrow_udf("array<int>")
    def encoded(texts: pa.Array) -> pa.Array:
        model = shared_model(serialized)
        ids = [model.encode(t.as_py() or "") for t in texts]
        ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), np.concatenate([np.zeros(0, np.int32), *ids]), mask=texts.is_null())

    # Spark copies a repeatable function into every expression that uses its result, and would encode each text again.
    once = encoded.asNondeterministic()
    kept = [F.col(f"`{c}`") for c in documents.columns if c.lower() != "piece_ids"]
    return documents.select(*kept, once("text").alias("piece_ids"))


def decode_pieces(encoded: DataFrame, model_file: str) -> DataFrame:
    """Add ``decoded``, the text that ``piece_ids`` stand for; null ids give a null text.

    All other columns are kept; an earlier ``decoded`` column is replaced.
    """
    serialized = Path(model_file).read_bytes()

    @F.arrow_udf("string")
    def decoded(lists: pa.Array) -> pa.Array:
        model = shared_model(serialized)
        # Row by row: the ids of a whole batch as Python numbers would fill the memory.
        texts = (model.decode(ids.values.to_numpy().tolist()) if ids.is_valid else None for ids in lists)
        return pa.array(texts, pa.string())

    kept = [F.col(f"`{c}`") for c in encoded.columns if c.lower() != "decoded"]
    return encoded.select(*kept, decoded("piece_ids").alias("decoded"))
