"""Group spelling variants: words one letter apart, the rare one pointing to the common one.

A word is a point whose coordinates count its letters. One inserted, deleted or replaced
letter moves that point by one step up, one down, or one of each, so a k-d tree over the
points needs to open only the boxes within those steps. Words are dealt to the boxes of one
tree for each length; every word searches the trees of its own length and of the lengths
next to it, and the few words found there are compared letter by letter.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorelens.llm.boxtree import BoxTree
from scorelens.workspace import materialize

LETTER = "A-Za-zÀ-ÿ"
LEAST_LETTERS = 6
LEAST_COUNT = 5
# A form is at least this many times as frequent as its variant.
RATIO = 5

# Letters share 32 coordinates; words whose letters fall together are only compared more often.
COORDINATES = 32
# Words of a box on average, sampled words that place the boxes, and words of a task's inner boxes.
BOX_WORDS, SAMPLE_WORDS, LEAF_WORDS = 4_096, 1 << 16, 128
# Different words that a task counts before it passes them on.
COUNTED_WORDS = 200_000

_SMALL = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


def word_counts(docs: DataFrame) -> DataFrame:
    """``word`` and ``n`` of all words of ``text`` with enough letters, A-Z taken as a-z."""
    run = re.compile(f"[{LETTER}]{{{LEAST_LETTERS},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()

        def passed_on() -> pa.RecordBatch:
            small: Counter[str] = Counter()
            for word, n in found.items():
                small[word.translate(_SMALL)] += n
            found.clear()
            return pa.RecordBatch.from_arrays([pa.array(list(small), pa.string()), pa.array(list(small.values()), pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch["text"]:
                found.update(run.findall(text.as_py() or ""))
                if len(found) > COUNTED_WORDS:
                    yield passed_on()
        yield passed_on()

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def letters(words: list[str]) -> np.ndarray:
    """Words of one length as rows of letter codes."""
    return np.frombuffer("".join(words).encode("latin-1"), np.uint8).reshape(len(words), -1)


def letter_counts(codes: np.ndarray) -> np.ndarray:
    """How often each coordinate's letters stand in each word."""
    places = np.arange(len(codes))[:, None] * COORDINATES + (codes & (COORDINATES - 1))
    # Squares of longer words' counts need the wider type to stay exact.
    kind = np.float32 if codes.shape[1] < 2_000 else np.float64
    return np.bincount(places.ravel(), minlength=len(codes) * COORDINATES).reshape(-1, COORDINATES).astype(kind)


def letters_missing(counts: np.ndarray, low: float, high: float) -> np.ndarray:
    """How many letters must be added and taken away to bring a letter's ``counts`` into a range."""
    return np.stack([np.maximum(low - counts, 0), np.maximum(counts - high, 0)])


def within_one_edit(longer: int, missing: np.ndarray) -> np.ndarray:
    """Whether one edit that makes a word ``longer`` by -1, 0 or 1 letters brings what is missing."""
    return (missing[0] <= (longer >= 0)) & (missing[1] <= (longer <= 0))


def one_edit_apart(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """Whether rows of letter codes differ by one letter, replaced or left out of ``long``."""
    size = short.shape[1]
    if size == long.shape[1]:
        return (short != long).sum(axis=1) == 1
    same_start = np.logical_and.accumulate(short == long[:, :size], axis=1).sum(axis=1)
    same_end = np.logical_and.accumulate((short == long[:, 1:])[:, ::-1], axis=1).sum(axis=1)
    return same_start + same_end >= size


def near_pairs(asked: np.ndarray, stored: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Indices of the words ``asked`` and ``stored`` (letter codes) that are one edit apart."""
    longer = stored.shape[1] - asked.shape[1]
    from_counts, to_counts = letter_counts(asked), letter_counts(stored)
    tree = BoxTree(to_counts, LEAF_WORDS, step=1)
    homes = tree.homes(to_counts)
    order = np.argsort(homes, kind="stable")
    homes = homes[order]
    from_squares, to_squares = ((x * x).sum(axis=1) for x in (from_counts, to_counts))
    for box, reaching in tree.reached(from_counts, letters_missing, partial(within_one_edit, longer)):
        begin, end = np.searchsorted(homes, [box, box + 1])
        inside = order[begin:end]
        # Slices keep the table of distances, and the letters compared, to some megabytes.
        step = max(1, (1 << 22) // (max(len(inside), 1) * max(1, stored.shape[1] // 8)))
        for part in (reaching[i : i + step] for i in range(0, len(reaching), step)):
            # One letter more or less is a squared distance of 1, one for another of 2 (or 0,
            # where both share a coordinate).
            products = from_counts[part] @ to_counts[inside].T
            squares = from_squares[part][:, None] + to_squares[inside][None, :] - 2 * products
            a, b = np.nonzero(squares < 2.5 - abs(longer))
            a, b = part[a], inside[b]
            pair = (asked[a], stored[b]) if longer >= 0 else (stored[b], asked[a])
            right = one_edit_apart(*pair)
            yield a[right], b[right]


def _fit_trees(words: DataFrame) -> dict[int, BoxTree]:
    """One tree for each length that has more than a box of words, from a bounded sample."""
    total = words.count()
    sample = words.select("word").orderBy(F.xxhash64("word")).limit(SAMPLE_WORDS).toArrow()["word"].to_pylist()
    leaf = max(1, BOX_WORDS * len(sample) // max(total, 1))
    by_length: dict[int, list[str]] = {}
    for word in sample:
        by_length.setdefault(len(word), []).append(word)
    return {n: BoxTree(letter_counts(letters(x)), leaf, step=1) for n, x in by_length.items() if len(x) > leaf}


def _dealt(words: DataFrame, trees: dict[int, BoxTree], asking: bool) -> DataFrame:
    """Words with the boxes (``length``, ``box``) they lie in or, if ``asking``, that one edit can reach."""

    def boxes(found: list[str], size: int) -> Iterator[tuple[int, int, np.ndarray]]:
        points = letter_counts(letters(found))
        for longer in (-1, 0, 1) if asking else (0,):
            tree = trees.get(size + longer)
            if tree is None:
                yield size + longer, 1, np.arange(len(found))
            elif asking:
                for box, inside in tree.reached(points, letters_missing, partial(within_one_edit, longer)):
                    yield size + longer, box, inside
            else:
                homes = tree.homes(points)
                for box in np.unique(homes):
                    yield size, int(box), np.flatnonzero(homes == box)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            by_length: dict[int, list[tuple[str, int]]] = {}
            for word, n in zip(batch["word"].to_pylist(), batch["n"].to_pylist(), strict=True):
                by_length.setdefault(len(word), []).append((word, n))
            for size, rows in by_length.items():
                words, counts = pa.array([w for w, _ in rows]), pa.array([n for _, n in rows], pa.int64())
                for length, box, inside in boxes([w for w, _ in rows], size):
                    keys = [pa.array(np.full(len(inside), x, np.int64)) for x in (length, box)]
                    yield pa.RecordBatch.from_arrays([*keys, words.take(pa.array(inside)), counts.take(pa.array(inside))], ["length", "box", "word", "n"])

    return words.select("word", "n").mapInArrow(deal, "length long, box long, word string, n long")


def _found_in_box(stored: pa.Table, asking: pa.Table) -> pa.Table:
    """For each word that asks: how many stored ones are near, and the most frequent of them."""
    out: dict[str, list] = {"word": [], "n_near": [], "form": [], "form_n": []}
    own, counts = stored["word"].to_pylist(), stored["n"].to_numpy()
    by_length: dict[int, list[str]] = {}
    for word in asking["word"].to_pylist() if own else []:
        by_length.setdefault(len(word), []).append(word)
    codes = letters(own) if own else None
    # The most frequent word first, then the first in code point order.
    rank = np.empty(len(own), np.int64)
    rank[sorted(range(len(own)), key=lambda i: (-counts[i], own[i]))] = np.arange(len(own))
    by_rank = np.argsort(rank)
    for words in by_length.values():
        near, best = np.zeros(len(words), np.int64), np.full(len(words), len(own))
        for a, b in near_pairs(letters(words), codes):
            np.add.at(near, a, 1)
            np.minimum.at(best, a, rank[b])
        for i in np.flatnonzero(near):
            form = by_rank[best[i]]
            for name, value in zip(out, (words[i], int(near[i]), own[form], int(counts[form])), strict=True):
                out[name].append(value)
    return pa.table(out, pa.schema([("word", pa.string()), ("n_near", pa.int64()), ("form", pa.string()), ("form_n", pa.int64())]))


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``: where following ``form`` ends. Counts rise along the way, so it does."""
    spark = forms.sparkSession
    found = materialize(spark, forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        ahead = found.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = found.join(ahead, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved"))
        moved = materialize(spark, moved, "spelling-roots")
        found = moved.drop("moved")
        if moved.where("moved").isEmpty():
            return found


def group_spellings(docs: DataFrame) -> DataFrame:
    """The corpus's words with the form that each is a variant of.

    Takes ``text``; other columns are ignored, null and empty texts have no words. Words are
    whole runs of letters (A-Z, a-z, U+00C0 to U+00FF; A-Z taken as a-z) with 6 letters and 5
    occurrences at least. Returns one row per word: ``word``; ``form``, the most frequent word
    one letter away (first in code point order among equals) if it is 5 times as frequent,
    else null; ``root``, where the forms lead, or the word itself; ``n`` occurrences;
    ``n_near`` words one letter away; ``form_n`` occurrences of the form.
    """
    spark = docs.sparkSession
    words = materialize(spark, word_counts(docs).where(F.col("n") >= LEAST_COUNT), "words")
    trees = _fit_trees(words)
    stored, asking = (_dealt(words, trees, ask).groupBy("length", "box") for ask in (False, True))
    found = stored.cogroup(asking).applyInArrow(_found_in_box, "word string, n_near long, form string, form_n long")
    best = F.min(F.struct((-F.col("form_n")).alias("less"), "form")).alias("best")
    near = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best)
    is_form = -F.col("best.less") >= RATIO * F.col("n")
    known = words.join(near, "word", "left").select(
        "word",
        F.when(is_form, F.col("best.form")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, -F.col("best.less")).alias("form_n"),
    )
    known = materialize(spark, known, "spellings")
    roots = _roots(known.where("form is not null"))
    return known.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
