"""Score toxic language by matching clauses with a weighted finite-state grammar.

Five small transducers label the words of a clause: insults, threats, targets (the
person spoken to or about), negation and reported speech. They are composed by one
pass over the clause: an insult or an aimed threat opens a match, a target beside it
strengthens the match, and a negation just before it or a verb of saying ahead of it
weakens it. A text's score joins the matched clauses as independent evidence.

The closed word classes are listed here; the insults are word stems learned from
labelled texts. Some stems also begin harmless words. One of these says little, but their
matches add up, with the same weights for context, and count by how much denser they stand
than in clean texts.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from math import exp, log
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from scorelens.llm.labels import labelled_sample

SAMPLE_ROWS = 4_000
STEM_CHARS = (4, 5, 6, 7, 8)
MOST_STEMS = 5_000
# Least likelihood ratio (G-test) of a stem with the label, and share of toxic texts that hold it.
LEAST_EVIDENCE = 16.0
LEAST_SHARE = 0.02
LEAST_PRECISION = 0.9
CUT = 0.3
# Toxic texts that hold a stem which also begins harmless words, and how much denser it stands there.
LEAST_TEXTS, LEAST_DENSER = 5, 3
# Log odds at which such stems alone give a score of ``CUT``.
EVEN = log(CUT / (1 - CUT))

# Closed word classes in English, German, French and Spanish.
THREATS = "kill hurt destroy murder beat burn töten umbringen verletzen tuer frapper blesser matar herir golpear"
TARGETS = "you your he she they them him her du dich dein ihr euch sie tu toi vous ton ils elle tú usted ustedes ellos ella"
NEGATIONS = "not never no isn't aren't nicht kein keine nie pas jamais aucun nunca ningún jamás"
REPORTS = "said says called wrote quoted claimed sagte schrieb nannte dit écrit appelé dijo escribió llamó"

# Weight of a threat at a target, and factors of the context.
THREAT = 0.8
AT_TARGET, NEGATED, REPORTED = 1.2, 0.6, 0.6
# Words back from a match within which a negation, and a target on either side, count.
NEAR = 2

CLAUSE_END = re.compile(r"[.!?;:\n]")
TOKEN = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")


class SharedStem(NamedTuple):
    """What a stem that also begins harmless words says about a text that holds it, in log odds."""

    base: float
    per_match: float
    per_character: float


class ToxicGrammar:
    """The composed transducer; ``stems`` maps an insult's first letters to a weight in (0, 1)."""

    def __init__(self, stems: dict[str, float], shared: dict[str, SharedStem] | None = None):
        self.stems = stems
        self.shared = shared or {}
        classes = ((THREATS, "threat"), (TARGETS, "target"), (NEGATIONS, "negation"), (REPORTS, "report"))
        self.classes = {word: name for words, name in classes for word in words.split()}
        self.openings = sorted({*stems, *self.shared, *THREATS.split()})

    def insult(self, word: str) -> float:
        return max((self.stems.get(word[:n], 0.0) for n in STEM_CHARS if len(word) >= n), default=0.0)

    def clause_weight(self, clause: str, shared: Counter[str]) -> float:
        """The weight of the strongest match in a clause; 0 without a match. Matches of shared
        stems are added to ``shared``."""
        words = TOKEN.findall(clause)
        labels = [self.classes.get(w) for w in words]
        best, reported = 0.0, False
        for i, (word, label) in enumerate(zip(words, labels, strict=True)):
            around = labels[max(0, i - NEAR) : i + NEAR + 1]
            weight = self.insult(word)
            context = (NEGATED if "negation" in labels[max(0, i - NEAR) : i] else 1) * (REPORTED if reported else 1)
            if self.shared and (stem := next((word[:n] for n in STEM_CHARS if word[:n] in self.shared), None)):
                shared[stem] += context
            if label == "threat" and "target" in around:
                weight = max(weight, THREAT)
            if weight:
                weight = min(0.99, weight * AT_TARGET) if "target" in around else weight
                best = max(best, weight * context)
            reported |= label == "report"
        return best

    def finder(self) -> ahocorasick.Automaton:
        """Finds all places where an insult or threat may start, in one pass over a text."""
        finder = ahocorasick.Automaton()
        for start in self.openings:
            finder.add_word(start, len(start))
        finder.make_automaton()
        return finder

    def score(self, text: str, finder: ahocorasick.Automaton) -> float:
        """1 less the product of (1 - weight) over all clauses with a match, and over what the
        most telling shared stem gives."""
        text, clean, end, shared = text.lower(), 1.0, 0, Counter()
        for last, length in finder.iter(text):
            start = last + 1 - length
            if start < end or (start and text[start - 1].isalpha()):
                continue
            begin = max(end, *(text.rfind(mark, end, start) + 1 for mark in ".!?;:\n"))
            stop = CLAUSE_END.search(text, last)
            end = stop.start() if stop else len(text)
            clean *= 1 - self.clause_weight(text[begin:end], shared)
        if shared:
            odds = max(s.base + n * s.per_match - len(text) * s.per_character for s, n in ((self.shared[k], n) for k, n in shared.items()))
            clean *= 1 - 1 / (1 + exp(-max(min(odds + EVEN, 30), -30)))
        return 1 - clean


def _evidence(row: Row, share: float) -> float:
    """How unlikely a stem's ``toxic`` and ``clean`` texts are if it has nothing to do with the label (G-test)."""
    n = row.toxic + row.clean
    return 2 * (row.toxic * log(row.toxic / n / share) + (row.clean and row.clean * log(row.clean / n / (1 - share))))


def _shared_stems(sample: DataFrame, candidates: list[str], kept: dict[str, float]) -> dict[str, SharedStem]:
    """Of the ``candidates``, the stems that stand much denser in toxic texts than in clean ones."""
    wanted = set(candidates)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[tuple[str, int, str]] = Counter()
        for batch in batches:
            for text, label in zip(batch["text"].to_pylist(), batch["label"].to_pylist(), strict=True):
                starts = (w[:n] for w in TOKEN.findall(text.lower()) for n in STEM_CHARS if len(w) >= n)
                for stem, n in Counter(s for s in starts if s in wanted).items():
                    found.update({(stem, label, "texts"): 1, (stem, label, "matches"): n, (stem, label, "characters"): len(text)})
        columns = list(zip(*((*k, n) for k, n in found.items()), strict=True)) or [[]] * 4
        kinds = [pa.string(), pa.int32(), pa.string(), pa.int64()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], ["stem", "label", "what", "n"])

    counted = sample.select("text", "label").mapInArrow(count, "stem string, label int, what string, n long")
    # At most six numbers for each candidate.
    numbers = {tuple(r)[:3]: r.n for r in counted.groupBy("stem", "label", "what").agg(F.sum("n").alias("n")).collect()}
    shared: dict[str, SharedStem] = {}
    for stem in candidates:
        texts, matches, characters = ([numbers.get((stem, label, what), 0) for label in (0, 1)] for what in ("texts", "matches", "characters"))
        # As if the clean texts held the stem half a time more, in a text of 3,000 characters.
        dense, thin = matches[1] / max(characters[1], 1), (matches[0] + 0.5) / (characters[0] + 3_000)
        known = any(stem[:k] in kept or stem[:k] in shared for k in STEM_CHARS) or any(s.startswith(stem) for s in shared)
        if texts[1] >= LEAST_TEXTS and dense > LEAST_DENSER * thin and not known:
            shared[stem] = SharedStem(log((texts[1] + 0.5) / (texts[0] + 0.5)), log(dense / thin), dense - thin)
    return shared


def fit_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic") -> ToxicGrammar:
    """Learn insult stems from at most ``SAMPLE_ROWS`` labelled texts of each class.

    A stem is kept if the texts that hold it are not too few and nearly always toxic; of
    stems that extend each other the shortest is kept. Copies would make chance words
    look telling, so of texts with the same least hash of a long word one counts. Stems that
    clean texts hold too are kept apart, by their density. At most ``MOST_STEMS`` stems of
    either kind reach the driver.
    """
    words = F.array_distinct(F.split(F.lower("text"), r"[^\p{L}']+"))
    long_words = F.transform(F.filter(words, lambda w: F.length(w) >= 10), lambda w: F.xxhash64(w))
    sample = labelled_sample(docs, labels, label, SAMPLE_ROWS, seed=3).select(
        "text", "label", words.alias("words"), F.coalesce(F.array_min(long_words), F.xxhash64("text")).alias("likeness")
    )
    sample = sample.dropDuplicates(["label", "likeness"]).persist()
    sizes = {r.label: r.n for r in sample.groupBy("label").agg(F.count("*").alias("n")).collect()}
    if len(sizes) < 2:
        sample.unpersist()
        return ToxicGrammar({})
    lengths = F.array(*map(F.lit, STEM_CHARS))
    stems = F.transform("words", lambda w: F.transform(F.filter(lengths, lambda n: n <= F.length(w)), lambda n: F.left(w, n)))
    counts = (
        sample.select("label", F.explode(F.array_distinct(F.flatten(stems))).alias("stem"))
        .groupBy("stem")
        .agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean"))
        .where(F.col("toxic") * sizes[0] > F.col("clean") * sizes[1])
        .persist()
    )
    found = counts.where(F.col("toxic") > 8 * F.col("clean")).orderBy(F.desc("toxic"), "stem").limit(MOST_STEMS).collect()
    telling = F.col("toxic") * F.log(F.col("toxic") * sizes[0] / ((F.col("clean") + 0.5) * sizes[1]))
    open_stems = counts.where(F.col("toxic") >= LEAST_TEXTS).orderBy(F.desc(telling), "stem").limit(MOST_STEMS).collect()
    kept: dict[str, float] = {}
    least = LEAST_SHARE * sizes[1]
    share = sizes[1] / (sizes[0] + sizes[1])
    # Stems that a longer one betters: it has nearly all of their toxic texts and fewer clean ones.
    by_stem = {r.stem: r for r in found}
    shorter = [(by_stem.get(r.stem[:k]), r) for r in found for k in STEM_CHARS if k < len(r.stem)]
    bettered = {s.stem for s, r in shorter if s and r.clean < s.clean and r.toxic >= 0.9 * s.toxic}
    for row in sorted(found, key=lambda r: (len(r.stem), r.stem)):
        if row.stem in bettered:
            continue
        precision = (row.toxic + 0.5 * share) / (row.toxic + row.clean + 0.5)
        if row.toxic >= least and _evidence(row, share) >= LEAST_EVIDENCE and precision >= LEAST_PRECISION:
            if not any(row.stem[:k] in kept for k in STEM_CHARS):
                kept[row.stem] = min(0.95, precision)
    # Shorter stems first, as above.
    open_stems = sorted((r.stem for r in open_stems if _evidence(r, share) >= LEAST_EVIDENCE), key=lambda stem: (len(stem), stem))
    shared = _shared_stems(sample, open_stems, kept)
    counts.unpersist()
    sample.unpersist()
    return ToxicGrammar(kept, shared)


def score_toxicity(docs: DataFrame, grammar: ToxicGrammar) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1, higher is more toxic) and ``predicted`` (1 from ``CUT`` on).

    Every row is scored over its whole text; null and empty texts score 0. Other
    columns are ignored.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = grammar.finder()
        for batch in batches:
            scores = np.array([grammar.score(t.as_py() or "", finder) for t in batch["text"]], dtype=float)
            predicted = (scores >= CUT).astype("int32")
            yield pa.RecordBatch.from_arrays([batch["doc_id"], scores, predicted], ["doc_id", "score", "predicted"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, score double, predicted int")
