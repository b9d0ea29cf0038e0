"""Document fingerprints by consistent weighted sampling.

A text is a bag of five-word shingles weighted by their counts. For each of ``SAMPLES``
samples every shingle draws from two gamma distributions and a uniform one, always
the same for the same shingle, and the shingle with the least value is the sample.
Two texts agree in a sample with a probability equal to the generalised Jaccard
similarity of their bags: the sum of the smaller over the sum of the larger weights.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorelens.llm.wordhash import mix, shingle_hashes, text_bytes, word_hashes

SHINGLE_WORDS = 5
SAMPLES = 128
# Shingles share their draws with others of the same class; samples hold the shingle itself.
CLASSES = 1 << 15
# Shingles handled at a time, so that a very long text needs no more memory.
STEP = 4_096
# Documents put in order within one task; more where that would take over MOST_GROUPS tasks,
# since the boundaries between groups go with every task.
GROUP_ROWS = 20_000
MOST_GROUPS = 10_000


class WeightedSampler:
    """The draws of all classes, made once a task."""

    def __init__(self, samples: int = SAMPLES):
        draw = np.random.default_rng(7_919)
        size = (CLASSES, samples)
        self.r = draw.gamma(2.0, size=size).astype(np.float32)
        self.beta = draw.random(size=size, dtype=np.float32)
        self.log_c = np.log(draw.gamma(2.0, size=size)).astype(np.float32)
        # A weight of 1 has log 0, so its draws need no more arithmetic.
        self.single = self.log_c + self.r * (self.beta - 1)
        self.samples = samples

    def sample(self, shingles: np.ndarray) -> bytes:
        """Two bytes a sample; b'' for a text without words."""
        terms, counts = np.unique(shingles, return_counts=True)
        if not len(terms):
            return b""
        least = np.full(self.samples, np.inf, dtype=np.float32)
        chosen = np.zeros(self.samples, dtype=np.uint64)
        column = np.arange(self.samples)
        for repeated in (False, True):
            part = (counts > 1) == repeated
            some, weights = terms[part], counts[part]
            for at in range(0, len(some), STEP):
                own = some[at : at + STEP]
                kind = (own >> np.uint64(49)).astype(np.int64)
                steps = np.zeros(1, dtype=np.uint64)
                if repeated:
                    r, beta = self.r[kind], self.beta[kind]
                    t = np.floor(np.log(weights[at : at + STEP], dtype=np.float32)[:, None] / r + beta)
                    value = self.log_c[kind] - r * (t - beta) - r
                    best = value.argmin(axis=0)
                    steps = t[best, column].astype(np.int64).astype(np.uint64)
                else:
                    value = self.single[kind]
                    best = value.argmin(axis=0)
                value = value[best, column]
                better = value < least
                least[better] = value[better]
                chosen[better] = mix(own[best] + steps)[better]
        return (chosen & np.uint64(0xFFFF)).astype("<u2").tobytes()

    def sample_all(self, texts: pa.Array) -> list[bytes]:
        words, starts = word_hashes(*text_bytes(texts))
        return [self.sample(shingle_hashes(words[a:b], SHINGLE_WORDS)) for a, b in zip(starts[:-1], starts[1:], strict=True)]


def likeness(one: bytes, other: bytes) -> float:
    """The share of equal samples; two texts without words are alike."""
    if not one or not other:
        return float(one == other)
    return float(np.mean(np.frombuffer(one, "<u2") == np.frombuffer(other, "<u2")))


def fingerprint(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (hex) of each whole text; null counts as empty."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampler = WeightedSampler()
        for batch in batches:
            marks = [x.hex() for x in sampler.sample_all(batch["text"])]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(marks, pa.string())], ["doc_id", "fingerprint"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(sign, f"doc_id {kind}, fingerprint string")


def _with_next(docs: DataFrame) -> DataFrame:
    """Each document's text and fingerprint, packed, beside those of the next by falling doc_id.

    Documents are dealt into groups between ids that occur, so each group's largest id is
    known beforehand and that document is also put at the end of the group above. The
    largest of all follows the smallest. Texts travel compressed, each group to a task of its own.
    """
    rows, top = docs.agg(F.count("*"), F.max("doc_id")).first()
    top = -1 if top is None else top
    groups = min(max(1, rows // GROUP_ROWS), MOST_GROUPS)
    shares = [i / groups for i in range(1, groups)]
    inner = docs.approxQuantile("doc_id", shares, 0.2 / groups) if shares else []
    ends = np.unique(np.array([*map(int, inner), top], dtype=np.int64))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampler, tool = WeightedSampler(), zstandard.ZstdCompressor()
        for batch in batches:
            texts = batch["text"].fill_null("")
            ids = batch["doc_id"].cast(pa.int64()).fill_null(np.iinfo(np.int64).min).to_numpy(zero_copy_only=False)
            marks = pa.array(sampler.sample_all(texts), pa.binary())
            packed = pa.array([tool.compress(x.as_buffer()) for x in texts.cast(pa.large_binary())], pa.binary())
            group = np.searchsorted(ends, ids).astype(np.int32)
            own = pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(group), pa.array(np.zeros(len(ids), bool)), packed, marks],
                ["doc_id", "group", "guest", "packed", "mark"],
            )
            yield own
            guests = own.filter(pa.array(ids == ends[group]))
            if len(guests):
                above = (group[ids == ends[group]] + 1) % len(ends)
                yield guests.set_column(1, "group", pa.array(above)).set_column(2, "guest", pa.array(np.ones(len(above), bool)))

    kind = docs.schema["doc_id"].dataType.simpleString()
    packed = docs.select("doc_id", "text").mapInArrow(
        pack, f"doc_id {kind}, group int, guest boolean, packed binary, mark binary"
    ).repartitionById(len(ends), "group")
    order = Window.partitionBy("group").orderBy("guest", F.col("doc_id").desc_nulls_last(), "mark", "packed")
    return packed.select(
        "doc_id", "guest", "packed", "mark", F.lead("packed").over(order).alias("next_packed"), F.lead("mark").over(order).alias("next_mark")
    ).where("not guest")


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """Compare each document's fingerprint with an edited text's and with the next document's.

    The edited text has its last third replaced by the beginning of the next document, by
    falling doc_id; the first follows the last. Returns per row ``doc_id``, ``n_chars``,
    ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``, ``near_edited`` and
    ``near_next`` (0 to 1). Null texts count as empty; a null doc_id comes last.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampler, tool = WeightedSampler(), zstandard.ZstdDecompressor()
        for batch in batches:
            sizes, edited = [], []
            for own, following in zip(batch["packed"], batch["next_packed"], strict=True):
                text = tool.decompress(own.as_buffer()).decode()
                after = tool.decompress(following.as_buffer()).decode() if following.is_valid else text
                third = len(text) // 3
                sizes.append(len(text))
                edited.append(text[: len(text) - third] + after[:third])
            marks, next_marks = batch["mark"].to_pylist(), batch["next_mark"].to_pylist()
            new = sampler.sample_all(pa.array(edited, pa.large_string()))
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"],
                    pa.array(sizes, pa.int64()),
                    pa.array([hashlib.sha256(x.encode()).hexdigest() for x in edited], pa.string()),
                    pa.array([x.hex() for x in marks], pa.string()),
                    pa.array([x.hex() for x in new], pa.string()),
                    pa.array(map(likeness, marks, new), pa.float64()),
                    pa.array([likeness(a, a if b is None else b) for a, b in zip(marks, next_marks, strict=True)], pa.float64()),
                ],
                ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = (
        f"doc_id {kind}, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double"
    )
    return _with_next(docs).drop("guest").mapInArrow(compare, schema)
