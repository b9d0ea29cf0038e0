"""Remove passages of several lines that stand in more than one place of a corpus.

A repeated passage of two lines or more is a chain of overlapping pairs of neighbouring
lines that each stand elsewhere too. So every pair is looked up, wherever it stands in
its text, and both lines of a pair that stood before go: passages of any length go
whole, whatever is around them. The first place of every line stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorelens.llm.columns import fresh_name, let, whole_text
from scorelens.workspace import materialize

LEAST_LINES = 2


def text_lines(text: Column) -> Column:
    """A text's lines in order; joined by line ends they are the text."""
    return F.split(text, "\n", -1)


def is_full(line: Column) -> Column:
    """Whether a line holds more than blanks."""
    return line.rlike(r"[^\x09-\x0D\x20]")


def short_passages(text: Column, n_lines: int) -> Column:
    """Every run of ``n_lines`` full lines with the blank lines between them: its first and
    last line, counted from 0, and the SHA-256 of its bytes."""

    def runs(lines: Column, full: Column) -> Column:
        return F.transform(
            F.slice(full, 1, F.greatest(F.size(full) - (n_lines - 1), F.lit(0))),
            lambda begin, i: let(F.get(full, i + (n_lines - 1)), lambda end: F.struct(
                begin.alias("begin"),
                end.alias("end"),
                F.unhex(F.sha2(F.array_join(F.slice(lines, begin + 1, end - begin + 1), "\n"), 256)).alias("mark"),
            )),
        )

    def find(lines: Column) -> Column:
        places = F.filter(F.transform(lines, lambda line, i: F.when(is_full(line), i)), lambda i: i.isNotNull())
        return let(places, lambda full: runs(lines, full))

    return let(text_lines(text), find)


def lines_left(text: Column, gone: Column) -> Column:
    """The lines outside the spans ``gone``; none if only blank ones are left."""

    def keep(lines: Column) -> Column:
        removed = F.flatten(F.transform(gone, lambda span: F.sequence(span["begin"], span["end"])))
        left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), removed)
        return let(F.transform(left, lambda i: F.get(lines, i)), lambda kept: F.when(F.exists(kept, is_full), kept).otherwise(F.slice(kept, 1, 0)))

    return let(text_lines(text), keep)


def remove_repeated_passages(docs: DataFrame, least_lines: int = LEAST_LINES, counts: tuple[str, str] = ("n_chunks", "n_removed")) -> DataFrame:
    """Replace each text by what is left of it and count its lines.

    Takes ``doc_id`` and ``text`` and keeps all other columns; the text's lines and those removed
    are added under the names ``counts`` (columns of these names are replaced). A line goes if it lies in a run of
    ``least_lines`` full lines that also stands earlier: in a text with a smaller doc_id, or
    further up in the same text; a null doc_id comes last. Blank lines around a
    removed passage stay, so that the paragraphs next to it stay apart. Rows that repeat both
    doc_id and text count as one document. Null texts stay null, a text of which only
    blank lines are left becomes ''.
    """
    spark = docs.sparkSession
    # Rows are told apart by id and text, since ids may repeat.
    place = [F.col("doc_id"), F.xxhash64("text").alias("text_hash")]
    placed = docs.select(*place, F.inline(short_passages(whole_text(), least_lines)))
    here = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "text_hash", "begin")
    repeated = materialize(
        spark,
        placed.groupBy("mark").agg(F.min(here).alias("first"), F.count("*").alias("n")).where("n > 1").select("mark", "first"),
        "repeated-passages",
    )
    removed = (
        placed.join(repeated, "mark")
        .where(~here.eqNullSafe(F.col("first")))
        .groupBy("doc_id", "text_hash")
        .agg(F.collect_set(F.struct("begin", "end")).alias("removed"))
    )
    id_, hash_, gone = fresh_name("id"), fresh_name("hash"), fresh_name("removed")
    removed = materialize(spark, removed.toDF(id_, hash_, gone), "removed-lines")
    left = fresh_name("left")
    names = [c for c in docs.columns if c not in counts]
    n_all, n_removed = counts
    n_lines = F.coalesce(F.size(text_lines(F.col("text"))), F.lit(0))
    # Merged at every size: the list of removed lines grows with the corpus.
    return docs.join(
        removed.hint("merge"), F.col("doc_id").eqNullSafe(F.col(id_)) & (F.xxhash64("text") == F.col(hash_)), "left"
    ).select(
        *[docs[c] for c in names],
        n_lines.alias(n_all),
        F.when(F.col(gone).isNotNull(), lines_left(F.col("text"), F.col(gone))).alias(left),
    ).select(
        *[F.when(F.col(left).isNull(), F.col("text")).otherwise(F.array_join(left, "\n")).alias("text") if c == "text" else F.col(f"`{c}`") for c in names],
        n_all,
        F.when(F.col(left).isNull(), 0).otherwise(F.col(n_all) - F.size(left)).alias(n_removed),
    )
