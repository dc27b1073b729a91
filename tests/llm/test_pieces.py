"""Piece ids against the SentencePiece library, and exact round trips."""

from __future__ import annotations

import os
import random
import re
from pathlib import Path

import pytest
import sentencepiece
from sentencepiece import sentencepiece_model_pb2

from orderlake.llm.pieces import PieceModel, decode_pieces, encode_pieces

TEXTS = [
    "", " ", "  ", "a", " a", "Hello  world\n\tfoo ", "ﬁ Å é 猫猫 😀 \u0000 x", "x" * 500, " " * 77, "abc " * 300,
    "internationalisation" * 40, "1234567890" * 9, "a▁b", "…%%%###&&& token=\"x\"", "\r\n\r\n",
]


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def unigram_file(model_file, tmp_path_factory):
    """The same vocabulary read as a unigram model, with scores made up for the test."""
    proto = sentencepiece_model_pb2.ModelProto()
    with open(model_file, "rb") as f:
        proto.ParseFromString(f.read())
    proto.trainer_spec.model_type = 1
    rng = random.Random(1)
    for piece in proto.pieces:
        if piece.type == 1:
            piece.score = -rng.uniform(5, 15)
    path = tmp_path_factory.mktemp("pieces") / "unigram.model"
    path.write_bytes(proto.SerializeToString())
    return str(path)


def made_up_texts():
    rng = random.Random(3)
    return TEXTS + ["".join(rng.choice("aeiounrstlh  \n.éü") for _ in range(rng.randrange(1, 400))) for _ in range(100)]


def test_merge_model_gives_the_ids_of_the_library(model_file):
    library, model = sentencepiece.SentencePieceProcessor(model_file=model_file), PieceModel(Path(model_file).read_bytes())
    for text in made_up_texts():
        assert model.encode(text).tolist() == library.encode(text), repr(text[:60])


def test_unigram_model_gives_the_best_score(unigram_file):
    """Paths may tie, so the sums of scores are compared."""
    library, model = sentencepiece.SentencePieceProcessor(model_file=unigram_file), PieceModel(Path(unigram_file).read_bytes())
    for text in made_up_texts():
        found, expected = model.encode(text).tolist(), library.encode(text)
        assert sum(map(library.get_score, found)) == pytest.approx(sum(map(library.get_score, expected))), repr(text[:60])
        assert model.decode(found) == library.decode(expected)


def test_ids_are_final_early(model_file):
    """A long text without a forced boundary is not searched as a whole."""
    model = PieceModel(Path(model_file).read_bytes())
    pieces = model.pieces("internationalisation" * 100_000)
    assert "".join(next(pieces) for _ in range(5)).startswith("intern")


def test_round_trip(spark, model_file):
    rows = [(i, t, "x") for i, t in enumerate(t for t in made_up_texts() if "▁" not in t)]
    df = spark.createDataFrame(rows + [(999, None, "x"), (0, "", "x")], "doc_id long, text string, decoded string")
    found = decode_pieces(encode_pieces(df, model_file), model_file)
    assert found.columns == ["doc_id", "text", "piece_ids", "decoded"]
    out = found.collect()
    assert len(out) == len(rows) + 2 and all(r.decoded == r.text for r in out)
    assert [r.piece_ids for r in out if r.text is None] == [None]
    assert encode_pieces(df.where("false"), model_file).count() == 0


def test_each_text_is_encoded_once(spark, model_file):
    """Using the ids twice, as a round trip with a count does, must not run the search twice."""
    encoded = encode_pieces(spark.range(3).selectExpr("id as doc_id", "'a b' as text"), model_file)
    checked = decode_pieces(encoded, model_file).selectExpr("piece_ids", "size(piece_ids) as n", "decoded <=> text as same")
    plan = checked._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"\bencoded\(", plan)) == 1
