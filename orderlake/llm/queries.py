"""Corpus jobs over the tables of one folder; each takes (spark, root) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.language import identify_languages, train_language_model
from orderlake.llm.line_dedup import deduplicate_lines
from orderlake.llm.nearest import nearest_neighbours
from orderlake.llm.page_text import extract_main_text
from orderlake.llm.pieces import decode_pieces, encode_pieces
from orderlake.llm.quality_rules import judged, learn_rules, quality_counts
from orderlake.llm.secret_scan import scan_secrets
from orderlake.llm.simhash import simhash_groups
from orderlake.llm.source_mix import mix_sources, word_count
from orderlake.llm.tables import stored
from orderlake.llm.vector_dedup import group_vectors
from orderlake.llm.whitening import fixed_point, whiten_vectors

PIECE_MODEL = "piece_bpe_32k.model"


# Half of a mixture's tokens shall come from long documents.
LENGTH_WEIGHTS = [("long", None, None, 5.0), ("medium", None, None, 4.0), ("short", None, None, 1.0)]


def held_out() -> Column:
    """The quarter of the documents that languages are not learned from."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2


def length_domain() -> Column:
    """Domain of a document by its length in characters."""
    return F.when(F.length("text") >= 8000, "long").when(F.length("text") >= 1000, "medium").otherwise("short")


def documents_of(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def piece_model_file() -> str:
    """The tokenizer model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)


def line_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Every document's line counts and the hash of the text left after line deduplication."""
    return deduplicate_lines(documents_of(spark, root).select("doc_id", "text")).select(
        "doc_id",
        "n_lines",
        "n_dropped",
        F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256"),
        "max_line_count",
    )


def length_weights(spark: SparkSession) -> DataFrame:
    """Target weights of the length domains; languages and sources weigh the same within each."""
    return spark.createDataFrame(LENGTH_WEIGHTS, "domain string, lang string, source string, weight double")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Which documents a balanced mixture reads, and how often."""
    documents = documents_of(spark, root).select("doc_id", "text", "lang", "source")
    return mix_sources(documents, length_domain(), length_weights(spark)).select(
        "doc_id", length_domain().alias("domain"), "lang", "source", word_count().alias("tokens"), "epochs"
    )


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest neighbours of every vector whose id is divisible by 50."""
    vectors = spark.read.parquet(f"{root}/embeddings.parquet").select("vec_id", "embedding")
    return nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def secret_scan(spark: SparkSession, root: str) -> DataFrame:
    """Counts and places of the secrets in every document."""
    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("secrets", lambda s: s["kind"] != "novel")
    return scan_secrets(documents_of(spark, root).select("doc_id", "text")).select(
        "doc_id",
        count("assign"),
        count("access"),
        count("hex"),
        F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
        count("novel"),
    )


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The predicted language of every document; a quarter is held out from learning."""
    documents = documents_of(spark, root).select("doc_id", "text", "lang")
    model = train_language_model(documents.where(~held_out()))
    return identify_languages(documents.drop("lang"), model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def vector_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Links and groups of all nearly equal vectors."""
    return group_vectors(spark.read.parquet(f"{root}/embeddings.parquet").select("vec_id", "embedding"))


def simhash_dedup(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash_groups(documents_of(spark, root)).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id", "n_same"
    )


def piece_encoding(spark: SparkSession, root: str) -> DataFrame:
    """Piece ids of every document, and whether they decode to its text."""
    model = piece_model_file()
    encoded = encode_pieces(documents_of(spark, root).select("doc_id", "text"), model)
    return decode_pieces(encoded, model).select(
        "doc_id", "piece_ids", F.size("piece_ids").alias("n_pieces"), F.col("decoded").eqNullSafe(F.col("text")).alias("round_trip")
    )


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page."""
    pages = spark.read.parquet(f"{root}/pages.parquet").select("page_id", "url", "html")
    return extract_main_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def vector_whitening(spark: SparkSession, root: str) -> DataFrame:
    """Every vector's coordinates on the eight main components, a row for each.

    A deviation too large for a long is null.
    """
    vectors = spark.read.parquet(f"{root}/embeddings.parquet").select("vec_id", "embedding")
    return whiten_vectors(fixed_point(vectors, 1024, 100_000), components=8).select(
        "vec_id",
        "n",
        F.col("deviation").try_cast("long").alias("deviation"),
        "identity_error",
        F.posexplode(F.arrays_zip("whitened", "explained")).alias("place", "found"),
    ).select("vec_id", (F.col("place") + 1).alias("component"), "n", "deviation", "found.whitened", "found.explained", "identity_error")


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Counts of every document, and whether rules learned from the labelled ones keep it."""
    counted = stored(quality_counts(documents_of(spark, root).select("doc_id", "text")).drop("text"), "quality-counts")
    labels = spark.read.parquet(f"{root}/labels.parquet").where("quality in (0, 1)").select("doc_id", (F.col("quality") == 0).alias("bad"))
    return judged(counted, learn_rules(counted.join(labels, "doc_id"))).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rule"
    )
