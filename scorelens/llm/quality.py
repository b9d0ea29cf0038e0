"""Score text quality by how well it compresses with good and with bad examples.

Two zstandard dictionaries hold pieces of texts labelled good and bad. A text that
shares the make-up of the good ones compresses better with their dictionary. The
difference of the two compressed sizes, divided by the text's length and by the
larger of the two sizes, is turned into a score by a logistic curve.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorelens.llm.labels import fit_logistic, labelled_sample, logistic

DICTIONARY_BYTES = 256 << 10
PIECE_CHARS = 600
DICTIONARY_ROWS = 1_000
CALIBRATION_ROWS = 3_000
LEVEL = 3
# Longer texts are compressed in blocks of so many bytes. Within one frame, a long text would
# soon be matched with its own past instead of the dictionary.
BLOCK_BYTES = 8 << 10
CUT = 0.3
# Added to sizes and lengths so that a few bytes more or less don't decide on short texts.
SLACK = 30


class CompressionModel:
    """Dictionaries and the logistic curve; small enough to go with every task."""

    def __init__(self, good: bytes, bad: bytes):
        self.content = (good, bad)
        self.weights = np.zeros(3)

    def features(self, texts: pa.Array) -> np.ndarray:
        """Size differences of each text; 0 for empty ones."""
        tools = []
        for content in self.content:
            kind = zstandard.DICT_TYPE_RAWCONTENT
            dictionary = zstandard.ZstdCompressionDict(content or b"\n" * 8, dict_type=kind)
            dictionary.precompute_compress(level=LEVEL)
            tools.append(zstandard.ZstdCompressor(dict_data=dictionary, write_content_size=False))
        out = np.zeros((len(texts), 2))
        for i, text in enumerate(texts.cast(pa.large_binary())):
            raw = memoryview(text.as_buffer() or b"")
            if raw:
                blocks = [raw[at : at + BLOCK_BYTES] for at in range(0, len(raw), BLOCK_BYTES)]
                good, bad = (sum(len(tool.compress(block)) for block in blocks) for tool in tools)
                out[i] = (bad - good) / (len(raw) + SLACK), (bad - good) / (max(good, bad) + SLACK)
        return out

    def score(self, texts: pa.Array) -> np.ndarray:
        return logistic(self.features(texts), self.weights)


def _dictionary(sample: DataFrame, label: int) -> bytes:
    """Pieces from anywhere in the sample's texts of one class, up to the dictionary's size."""
    room = F.greatest(F.length("text") - PIECE_CHARS, F.lit(0)) + 1
    piece = F.substring("text", F.pmod(F.xxhash64("text"), room).cast("int") + 1, F.lit(PIECE_CHARS))
    rows = sample.where(F.col("label") == label).select(piece.alias("piece")).orderBy("piece").collect()
    return "\n".join(r.piece for r in rows).encode()[:DICTIONARY_BYTES]


def fit_quality(docs: DataFrame, labels: DataFrame, label: str = "quality") -> CompressionModel:
    """Fit a model to bounded samples of the labelled documents.

    ``DICTIONARY_ROWS`` texts of each class give a piece to the dictionaries and
    ``CALIBRATION_ROWS`` others of each class the curve. Without labels every score is 0.5.
    """
    pieces = labelled_sample(docs, labels, label, DICTIONARY_ROWS, seed=1).persist()
    model = CompressionModel(_dictionary(pieces, 1), _dictionary(pieces, 0))
    pieces.unpersist()

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = model.features(batch["text"])
            yield pa.RecordBatch.from_arrays([x[:, 0], x[:, 1], batch["label"]], ["per_byte", "per_size", "label"])

    sample = labelled_sample(docs, labels, label, CALIBRATION_ROWS, seed=2)
    rows = sample.mapInArrow(measure, "per_byte double, per_size double, label int").toPandas()
    model.weights = fit_logistic(rows[["per_byte", "per_size"]].to_numpy(), rows["label"].to_numpy())
    return model


def score_quality(docs: DataFrame, model: CompressionModel) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1, higher is better) and ``predicted`` (1 from ``CUT`` on).

    Every row is scored over its whole text; null counts as empty, and all empty texts
    get one score. Other columns are ignored.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model.score(batch["text"].fill_null(""))
            predicted = (scores >= CUT).astype("int32")
            yield pa.RecordBatch.from_arrays([batch["doc_id"], scores, predicted], ["doc_id", "score", "predicted"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, score double, predicted int")


def keep_good(docs: DataFrame, model: CompressionModel) -> DataFrame:
    """The rows whose text is predicted good, with all their columns."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index("text"))
            yield batch.filter(pa.array(model.score(texts.fill_null("")) >= CUT))

    return docs.mapInArrow(keep, docs.schema)
