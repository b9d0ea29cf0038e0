"""Remove every byte that belongs to a long string seen earlier in the corpus.

All strings of ``LENGTH`` bytes count, at any offset. Comparing each of them would move
the corpus many times over, so strings are found by anchors: in each string the run of
``ANCHOR`` bytes with the least hash. Equal strings have equal anchors, and neighbouring
strings mostly share one, so a corpus has about one anchor for 35 bytes. Only strings
whose anchor stands in several places can repeat. Of those, all strings of one anchor
are first compared as one block. The different blocks of an anchor are then brought together
and compared string by string, by hash and then by their bytes. Anchors with very many
different blocks (a line that stands in a large part of the corpus) are not brought together:
their strings are spread over tasks by hash.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorelens.llm.wordhash import byte_sums, mix, small_batches, span_hashes, text_bytes
from scorelens.workspace import materialize

LENGTH = 100
ANCHOR = 32
# Strings handled at a time in a very long text. Places within a step take 20 bits.
STEP = 1 << 18
# Different blocks of one anchor that one task compares.
BLOCKS_TOGETHER = 5_000


def anchored_runs(raw: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Runs of neighbouring strings with one anchor: first start, number of strings, hash of
    the anchor and hash of all bytes of the run."""
    for at in range(0, len(raw) - LENGTH + 1, STEP):
        part = raw[at : at + STEP + LENGTH - 1]
        sums = byte_sums(part)
        places = np.arange(len(part) - ANCHOR + 1)
        anchors = span_hashes(sums, places, places + ANCHOR)
        least = (anchors & ~np.uint64(0xFFFFF)) | places.astype(np.uint64)
        width, covered = LENGTH - ANCHOR + 1, 1
        while covered < width:
            shift = min(covered, width - covered)
            least = np.minimum(least[:-shift], least[shift:])
            covered += shift
        place = (least & np.uint64(0xFFFFF)).astype(np.int64)
        first = np.concatenate([[0], np.flatnonzero(np.diff(place)) + 1])
        count = np.diff(np.concatenate([first, [len(place)]]))
        block = mix(span_hashes(sums, first, first + count + LENGTH - 1) + count.astype(np.uint64))
        yield first + at, count, anchors[place[first]], block


def _runs(docs: DataFrame) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "start", "n", "anchor", "block"]
        for batch in batches:
            raw, offsets = text_bytes(batch["text"])
            for i in range(len(batch)):
                for start, count, anchor, block in anchored_runs(raw[offsets[i] : offsets[i + 1]]):
                    own = batch["doc_id"].take(pa.array(np.full(len(start), i)))
                    columns = [own, start, count, anchor.view(np.int64), block.view(np.int64)]
                    yield pa.RecordBatch.from_arrays([own, *map(pa.array, columns[1:])], names)

    kind = docs.schema["doc_id"].dataType.simpleString()
    found = docs.select("doc_id", "text").mapInArrow(find, f"doc_id {kind}, start long, n long, anchor long, block long")
    return found


def _with_texts(docs: DataFrame, runs: DataFrame) -> DataFrame:
    """Each document that has runs, with their ``starts``, ``counts`` and ``anchors``."""
    lists = runs.groupBy("doc_id").agg(F.collect_list(F.struct("start", "n", "anchor")).alias("runs"))
    lists = lists.select("doc_id", F.col("runs.start").alias("starts"), F.col("runs.n").alias("counts"), F.col("runs.anchor").alias("anchors"))
    return docs.select("doc_id", "text").join(lists.hint("merge"), "doc_id")


def _block_bytes(docs: DataFrame, runs: DataFrame) -> DataFrame:
    """The bytes that the strings of each run cover."""

    def cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            raw, offsets = text_bytes(batch["text"])
            owners = np.repeat(np.arange(len(batch)), np.asarray(batch["starts"].value_lengths(), np.int64))
            starts, counts = (np.asarray(batch[c].flatten()) for c in ("starts", "counts"))
            begins = offsets[owners] + starts
            data = raw.tobytes()
            blocks = [data[b:e] for b, e in zip(begins.tolist(), (begins + counts + LENGTH - 1).tolist(), strict=True)]
            columns = [batch["anchors"].flatten(), batch["doc_id"].take(pa.array(owners)), pa.array(starts), pa.array(blocks, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["anchor", "doc_id", "start", "bytes"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return _with_texts(docs, runs).mapInArrow(cut_out, f"anchor long, doc_id {kind}, start long, bytes binary")


def seen_strings(blocks: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Block number and offset of each string of the blocks that stands earlier in them."""
    raw = np.frombuffer(b"".join(blocks), np.uint8)
    sizes = np.array([len(b) for b in blocks], np.int64)
    counts, firsts = sizes - LENGTH + 1, np.cumsum(sizes) - sizes
    owners = np.repeat(np.arange(len(blocks)), counts)
    offsets = np.arange(len(owners)) - np.repeat(np.cumsum(counts) - counts, counts)
    places = firsts[owners] + offsets
    hashes = span_hashes(byte_sums(raw), places, places + LENGTH)
    order = np.argsort(hashes, kind="stable")
    new = np.concatenate([[True], np.diff(hashes[order]) != 0])
    source = order[np.flatnonzero(new)[np.cumsum(new) - 1]]
    later, source = order[~new], source[~new]
    equal = np.ones(len(later), bool)
    for at in range(0, len(later), 1 << 15):
        part, span = slice(at, at + (1 << 15)), np.arange(LENGTH)
        equal[part] = (raw[places[later[part]][:, None] + span] == raw[places[source[part]][:, None] + span]).all(axis=1)
    if not equal.all():
        # Different strings with one hash: look all strings with such hashes up by their bytes.
        clash = np.flatnonzero(np.isin(hashes, hashes[later[~equal]]))
        known: set[bytes] = set()
        again = []
        for i in clash:
            string = raw[places[i] : places[i] + LENGTH].tobytes()
            again += [i] if string in known else []
            known.add(string)
        later = np.concatenate([np.setdiff1d(later, clash), np.array(again, np.int64)])
    later = np.sort(later)
    return owners[later], offsets[later]


def _seen_together(blocks: DataFrame) -> DataFrame:
    """Spans of strings that stand earlier in another block of their anchor.

    Sorted rows are taken a batch at a time, with the anchor that a batch breaks off in put off.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in chain(batches, [None]):
            tables = [t for t in (rest, None if batch is None else pa.Table.from_batches([batch])) if t is not None]
            rows = pa.concat_tables(tables).combine_chunks() if tables else None
            if rows is None or not len(rows):
                continue
            anchors = rows["anchor"].to_numpy()
            # Rows of the last anchor may go on in the next batch.
            whole = len(rows) if batch is None else int(np.searchsorted(anchors, anchors[-1]))
            done, rest = rows.slice(0, whole), None if batch is None else rows.slice(whole)
            if not len(done):
                continue
            owners, offsets = seen_strings(done["bytes"].to_pylist())
            # Neighbouring strings of a block form one span.
            first = np.flatnonzero((np.diff(owners, prepend=-1) != 0) | (np.diff(offsets, prepend=-2) != 1))
            last = np.concatenate([first[1:], [len(owners)]]) - 1 if len(first) else first
            own, starts = owners[first], done["start"].to_numpy()
            columns = [done["doc_id"].combine_chunks().take(pa.array(own)), starts[own] + offsets[first], starts[own] + offsets[last] + LENGTH]
            yield pa.RecordBatch.from_arrays([columns[0], *map(pa.array, columns[1:])], ["doc_id", "start", "end"])

    kind = blocks.schema["doc_id"].dataType.simpleString()
    together = blocks.repartition("anchor").sortWithinPartitions("anchor", "doc_id", "start")
    return together.mapInArrow(compare, f"doc_id {kind}, start long, end long")


def _seen_apart(docs: DataFrame, runs: DataFrame) -> DataFrame:
    """The same for runs of anchors with too many blocks: their strings are compared by two hashes."""

    def hash_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw, offsets = text_bytes(batch["text"])
            for i, (starts, counts, anchors) in enumerate(zip(*(batch[c].to_pylist() for c in ("starts", "counts", "anchors")), strict=True)):
                own, strings, places = raw[offsets[i] : offsets[i + 1]], [], []
                for begin, n in zip(starts, counts, strict=True):
                    at = np.arange(n)
                    strings.append(span_hashes(byte_sums(own[begin : begin + n + LENGTH - 1]), at, at + LENGTH).view(np.int64))
                    places.append(at + begin)
                doc = batch["doc_id"].take(pa.array(np.full(sum(counts), i)))
                columns = [pa.array(np.repeat(anchors, counts)), pa.array(np.concatenate(strings)), doc, pa.array(np.concatenate(places))]
                yield pa.RecordBatch.from_arrays(columns, ["anchor", "string", "doc_id", "start"])

    spark, place = docs.sparkSession, F.struct("doc_id", "start")
    kind = docs.schema["doc_id"].dataType.simpleString()
    strings = _with_texts(docs, runs).mapInArrow(hash_strings, f"anchor long, string long, doc_id {kind}, start long")
    strings = materialize(spark, strings, "strings")
    first = strings.groupBy("anchor", "string").agg(F.min(place).alias("first"), F.count("*").alias("times")).where("times > 1")
    later = strings.join(materialize(spark, first, "first-strings"), ["anchor", "string"]).where(place != F.col("first"))
    return later.select("doc_id", "start", (F.col("start") + LENGTH).alias("end"))


def repeated_spans(docs: DataFrame, blocks_together: int = BLOCKS_TOGETHER) -> DataFrame:
    """Spans (``doc_id``, ``start``, ``end`` in bytes) that strings seen earlier cover; they may overlap."""
    spark = docs.sparkSession
    runs = _runs(docs)
    anchors = runs.groupBy("anchor").agg(F.count("*").alias("times")).where("times > 1").select("anchor")
    again = materialize(spark, runs.join(materialize(spark, anchors, "anchors").hint("merge"), "anchor"), "anchored-runs")
    firsts = materialize(spark, again.groupBy("anchor", "block").agg(F.min(F.struct("doc_id", "start", "n")).alias("first")), "blocks")
    copied = (
        again.join(firsts, ["anchor", "block"])
        .where((F.col("first.doc_id") != F.col("doc_id")) | (F.col("first.start") != F.col("start")))
        .select("doc_id", "start", (F.col("start") + F.col("n") + LENGTH - 1).alias("end"))
    )
    several = materialize(spark, firsts.groupBy("anchor").agg(F.count("*").alias("blocks")).where("blocks > 1"), "open-anchors")
    open_runs = firsts.join(several, "anchor").select("anchor", "first.*", "blocks")
    seen = _seen_together(_block_bytes(docs, open_runs.where(F.col("blocks") <= blocks_together)))
    spans = copied.unionByName(seen)
    if not several.where(F.col("blocks") > blocks_together).isEmpty():
        spans = spans.unionByName(_seen_apart(docs, open_runs.where(F.col("blocks") > blocks_together)))
    return materialize(spark, spans, "repeated-spans")


def remove_repeats(docs: DataFrame, blocks_together: int = BLOCKS_TOGETHER) -> DataFrame:
    """What is left of each text without the bytes of strings seen earlier.

    Earlier means a smaller doc_id, or the same document and an earlier start. Takes
    ``doc_id``, which names one text, and ``text`` (null counts as empty); other columns
    are ignored. Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (unbroken runs of
    removed bytes), ``kept`` (the bytes left) and ``kept_sha256``. Documents with a null
    doc_id are neither searched nor shortened.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept", "kept_sha256"]
        for batch in batches:
            raw, offsets = text_bytes(batch["text"])
            sizes, removed, spans, kept = [], [], [], []
            for i in range(len(batch)):
                own = raw[offsets[i] : offsets[i + 1]]
                change = np.zeros(len(own) + 1, dtype=np.int64)
                if batch["starts"][i].is_valid:
                    np.add.at(change, batch["starts"][i].values.to_numpy(), 1)
                    np.add.at(change, batch["ends"][i].values.to_numpy(), -1)
                gone = np.cumsum(change)[:-1] > 0
                sizes.append(len(own))
                removed.append(int(gone.sum()))
                spans.append(int(np.count_nonzero(gone[1:] & ~gone[:-1]) + gone[:1].sum()))
                kept.append(own[~gone].tobytes())
            marks = [hashlib.sha256(x).hexdigest() for x in kept]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *map(pa.array, (sizes, removed, spans)), pa.array(kept, pa.binary()), pa.array(marks, pa.string())], names)

    kind = docs.schema["doc_id"].dataType.simpleString()
    spans = repeated_spans(docs.where("doc_id is not null"), blocks_together)
    lists = spans.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    lists = lists.select("doc_id", F.col("spans.start").alias("starts"), F.col("spans.end").alias("ends"))
    texts = docs.select("doc_id", "text").join(lists.hint("merge"), "doc_id", "left")
    return texts.mapInArrow(cut, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string")
