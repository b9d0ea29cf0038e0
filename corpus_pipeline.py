"""Prepare a corpus for training: filter, deduplicate, mix and encode documents.

``STAGES`` names the stages in order. Each takes (spark, docs, folder) and returns a
DataFrame that ``run`` writes to the shared checkpoint folder and reads again as the next
stage's documents. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scorelens.llm import line_dedup, mixing, ngram_join, pieces, quality
from scorelens.llm.columns import fresh_name
from scorelens.tables import read_table
from scorelens.workspace import materialize


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose text is predicted bad; the classifier learns from the labels."""
    return quality.keep_good(docs, quality.fit_quality(docs, read_table(spark, folder, "labels")))


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that stand earlier in the corpus, and drop documents of which nothing is left."""
    counts = fresh_name("lines"), fresh_name("removed")
    left = line_dedup.remove_repeated_passages(docs, counts=counts)
    return left.where(f"{counts[1]} = 0 or length(trim(text)) > 0").selectExpr(
        *[f"cast(length(text) as {t}) as n_chars" if c == "n_chars" else f"`{c}`" for c, t in docs.dtypes]
    )


def keep_one_near_duplicate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group whose five-word shingles are alike."""
    return ngram_join.keep_one_of_each_group(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that the sources' words meet their weights."""
    return mixing.mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add the piece ids of every text."""
    return pieces.encode_texts(docs, pieces.PieceTable(pieces.default_model()))


STAGES = [
    ("quality", keep_good_texts),
    ("line dedup", remove_repeated_passages),
    ("near duplicates", keep_one_near_duplicate),
    ("source mix", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialize(spark, stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
