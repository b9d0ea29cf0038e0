"""Find documents with equal texts by comparing lists of chunk identifiers.

Texts are cut into chunks at places that depend on the characters there, so equal
passages give equal chunks wherever they stand. Every distinct chunk gets a 128-bit
identifier. The chunk texts are moved once, to check byte by byte that no two
different chunks share an identifier; from then on a document is its ordered list
of identifiers (its recipe), and only recipes are grouped and joined.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorelens.llm.columns import BLANKS, whole_text
from scorelens.workspace import materialize

# A chunk has 256 characters at least, then ends with the next word that ends in a-h;
# text without such words is cut after 4,096 characters.
CHUNK = r"(?s).{256,4095}?(?<=[a-h] )|.{1,4096}"


def normalised(column: str = "text") -> Column:
    """The text with every run of white space replaced by one space; null gives ''."""
    return F.regexp_replace(whole_text(column), BLANKS, " ")


def chunks(text: Column) -> Column:
    """A text's chunks in order; joined together they are the text."""
    return F.regexp_extract_all(text, F.lit(CHUNK), F.lit(0))


def _identifier(chunk: Column, seed: int) -> list[Column]:
    return [F.xxhash64(F.lit(2 * seed), chunk), F.xxhash64(F.lit(2 * seed + 1), chunk)]


def _identifiers_hold(texts: DataFrame, seed: int) -> bool:
    """Whether all chunks with one identifier are the same bytes."""
    first, second = _identifier(F.col("chunk"), seed)
    by_identifier = (
        texts.select(F.explode(chunks(F.col("text"))).alias("chunk"))
        .groupBy(first.alias("a"), second.alias("b"))
        .agg(F.min("chunk").alias("least"), F.max("chunk").alias("greatest"))
    )
    return by_identifier.where("least <> greatest").isEmpty()


def equal_texts(docs: DataFrame) -> DataFrame:
    """Each document with the group of equal texts it belongs to.

    Takes ``doc_id`` and ``text``; other columns are ignored. Returns one row per
    input row: ``doc_id``, ``keep_id`` (the smallest doc_id of the group), ``group_size``
    (its rows), ``kept`` (whether this row stays) and ``text_sha256`` of the normalised
    text. Null and blank-free empty texts are equal; a null doc_id never represents a
    group that has another id; rows that repeat a doc_id and text share one fate.
    """
    texts = docs.select("doc_id", normalised().alias("text"))
    seed = next(s for s in count() if _identifiers_hold(texts, s))
    recipe = F.flatten(F.transform(chunks(F.col("text")), lambda c: F.array(*_identifier(c, seed))))
    recipes = materialize(
        docs.sparkSession,
        texts.select("doc_id", F.sha2("text", 256).alias("text_sha256"), recipe.alias("recipe")),
        "recipes",
    )
    # Written, so that a recipe shared by very many documents is split over tasks in the join.
    shared = materialize(
        docs.sparkSession,
        recipes.groupBy("recipe").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n")).where("n > 1"),
        "shared-recipes",
    )
    keep_id = F.when(F.col("n").isNull(), F.col("doc_id")).otherwise(F.col("first_id"))
    return recipes.join(shared, "recipe", "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("n", F.lit(1)).cast("long").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep_id).alias("kept"),
        "text_sha256",
    )
