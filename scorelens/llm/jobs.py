"""The text operators applied to whole tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelens.llm import exact_dedup, fingerprints, html_text, line_dedup, mixing, ngram_join, pieces, quality, repeats, toxicity, vector_groups
from scorelens.llm.labels import fold
from scorelens.tables import read_table

DOCUMENTS = "documents"
LABELS = "labels"
PAGES = "pages"
EMBEDDINGS = "embeddings"

# Folds that are kept from fitting: one of five for quality, one of four for toxicity.
QUALITY_FOLDS, QUALITY_HELD_OUT = 5, 0
TOXIC_FOLDS, TOXIC_HELD_OUT = 4, 2


def equal_text_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group of equal texts and whether it stays."""
    return exact_dedup.equal_texts(read_table(spark, folder, DOCUMENTS))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix by source weights takes of every document."""
    return mixing.mix_sources(read_table(spark, folder, DOCUMENTS))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; a fifth of the labels is held out from fitting."""
    docs, labels = read_table(spark, folder, DOCUMENTS), read_table(spark, folder, LABELS)
    held_out = fold(F.col("doc_id"), QUALITY_FOLDS) == QUALITY_HELD_OUT
    model = quality.fit_quality(docs, labels.where(~held_out))
    return quality.score_quality(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document; a quarter of the labels is held out from fitting."""
    docs, labels = read_table(spark, folder, DOCUMENTS), read_table(spark, folder, LABELS)
    held_out = fold(F.col("doc_id"), TOXIC_FOLDS) == TOXIC_HELD_OUT
    grammar = toxicity.fit_toxicity(docs, labels.where(~held_out))
    return toxicity.score_toxicity(docs, grammar).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return html_text.extract_main_text(read_table(spark, folder, PAGES))


def documents_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages of several lines that stand earlier in the corpus."""
    return line_dedup.remove_repeated_passages(read_table(spark, folder, DOCUMENTS).select("doc_id", "text"))


def edited_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document, and how near it is to an edited text's and to the next one's."""
    return fingerprints.fingerprint_edits(read_table(spark, folder, DOCUMENTS))


def encoded_documents(spark: SparkSession, folder: str, model_file: str | None = None) -> DataFrame:
    """Piece ids of every document, and whether they decode to the same text."""
    table = pieces.PieceTable(model_file or pieces.default_model())
    docs = read_table(spark, folder, DOCUMENTS).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    decoded = pieces.decode_texts(pieces.encode_texts(docs, table), table)
    return decoded.select("doc_id", "piece_ids", F.size("piece_ids").alias("n_pieces"), (F.col("decoded") == F.col("text")).alias("restored"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group of near duplicates."""
    return ngram_join.near_duplicate_groups(read_table(spark, folder, DOCUMENTS))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is left without the strings of 100 bytes seen earlier."""
    return repeats.remove_repeats(read_table(spark, folder, DOCUMENTS)).drop("kept")


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding vector with its group of vectors that nearly coincide."""
    return vector_groups.group_vectors(read_table(spark, folder, EMBEDDINGS))
