"""From raw documents to training tokens in five stages.

Each stage takes (spark, docs, root) and returns a table that is written and
read back before the next one starts, so what a lost executor held is read
again and not worked out again from the first stage on.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.config import fresh_folder
from orderlake.llm import queries
from orderlake.llm.language import UNKNOWN, identify_languages, train_language_model
from orderlake.llm.line_dedup import deduplicate_lines
from orderlake.llm.pieces import encode_pieces
from orderlake.llm.simhash import drop_near_copies
from orderlake.llm.source_mix import mix_sources

# A text whose best language is less likely than this has no clear language.
MIN_LANGUAGE_SCORE = 0.4
# Share of the tokens that the mixture keeps; every document is read once at most.
MIX_SHARE = 0.8


# Documents handed to Python at once. Ten thousand whole texts, Spark's default, take up much of an executor's memory.
BATCH_DOCUMENTS = 1000

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def in_small_batches(stage: Stage) -> Stage:
    """The stage with the session set to hand few documents to Python at once."""

    @wraps(stage)
    def set_up(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_DOCUMENTS))
        return stage(spark, docs, root)

    return set_up


def set_aside(docs: DataFrame, *used: str) -> DataFrame:
    """The columns that an operator uses, and all others packed in one, so that none clashes with a column it adds."""
    return docs.select(*used, F.struct(*[F.col(f"`{c}`") for c in docs.columns if c not in used]).alias("_others"))


def as_documents(df: DataFrame, docs: DataFrame, new_texts: bool = False) -> DataFrame:
    """The columns of ``docs`` from rows that were :func:`set_aside`; new texts get their length."""
    used = df.columns
    columns = {c: F.col(c) if c in used else F.col(f"_others.`{c}`") for c in docs.columns}
    if new_texts and "n_chars" in columns:
        columns["n_chars"] = F.length("text").cast("long")
    return df.select(*[column.alias(c) for c, column in columns.items()])


@in_small_batches
def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents without words or without a clear language."""
    model = train_language_model(docs.where(~queries.held_out()))
    found = identify_languages(set_aside(docs, "text"), model)
    clear = (F.col("lang_pred") != UNKNOWN) & (F.col("score") >= MIN_LANGUAGE_SCORE)
    return as_documents(found.where(clear).select("text", "_others"), docs)


@in_small_batches
def drop_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep a repeated line only in the first document that holds it."""
    changed = deduplicate_lines(set_aside(docs, "doc_id", "text")).select("doc_id", "text", "_others")
    return as_documents(changed, docs, new_texts=True)


@in_small_batches
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_copies(docs)


@in_small_batches
def mix_to_weights(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Choose documents so that lengths, languages and sources get their weights."""
    used = "doc_id", "text", "lang", "source"
    mixed = mix_sources(set_aside(docs, *used), queries.length_domain(), queries.length_weights(spark), share=MIX_SHARE, max_epochs=1)
    return as_documents(mixed.select(*used, "_others"), docs)


@in_small_batches
def encode_tokens(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Add the piece ids of every text."""
    return encode_pieces(docs, queries.piece_model_file())


STAGES = [
    ("language", keep_known_languages),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_to_weights),
    ("piece encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents below ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = fresh_folder(spark, "corpus-" + name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
