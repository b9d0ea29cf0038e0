"""Join documents whose sets of word shingles are alike, exactly, and group them.

Two sets with a Jaccard similarity of 3/4 or more must share one of their rarest
shingles: it is enough to index the first n - ceil(3n/4) + 1 shingles of each set
(its prefix) in one order for all. The order puts rare shingles first: all shingles of
the corpus are counted in ``CLASSES`` classes, and a shingle ranks by its class. Every
indexed shingle carries the size of its set and its place in that order, which bound what
a pair can share from there on: shingles that stand too late for any partner are dropped,
and a pair must share a combination of several prefix shingles, as many as its sizes ask
for, before the sets are compared.

Groups of near copies would give every pair of their members. So each indexed shingle
first links its sets to two hubs only: any one set, and the set with the fewest rarer
shingles, which is the text that the others were copied from, if it is there. Sets that are then connected
need no further link; the others are compared with all sets that share a shingle with them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorelens.llm.components import components
from scorelens.llm.wordhash import mix, shingle_hashes, small_batches, text_bytes, word_hashes
from scorelens.workspace import materialize, staged_copy

SHINGLE_WORDS = 5
CLASSES = 1 << 20
# Whether a pair whose sets have ``n_a`` and ``n_b`` shingles can be alike if it shares at most {0}.
ENOUGH = "7 * ({0}) >= 3 * (n_a + n_b)"


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of each text, A-Z taken as a-z."""
    words, starts = word_hashes(*text_bytes(texts), fold_case=True)
    for begin, end in zip(starts[:-1], starts[1:], strict=True):
        yield np.unique(shingle_hashes(words[begin:end], SHINGLE_WORDS))


def set_identifier(shingles: np.ndarray) -> int:
    """One number for a set of hashes."""
    places = mix(np.arange(1, len(shingles) + 1, dtype=np.uint64))
    return int(mix(np.array([(shingles * (places | np.uint64(1))).sum(dtype=np.uint64)])).view(np.int64)[0])


def _classes(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(44)).astype(np.int64)


def _sets_and_counts(docs: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """Size and identifier of each document's set, and the corpus counts of the classes."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, names = np.zeros(CLASSES, dtype=np.uint32), ["doc_id", "n_shingles", "set_id", "counts"]
        kind = None
        for batch in small_batches(batches):
            sizes, marks, kind = [], [], batch.schema.field("doc_id").type
            for shingles in shingle_sets(batch["text"]):
                sizes.append(len(shingles))
                marks.append(set_identifier(shingles) if len(shingles) else None)
                np.add.at(counts, _classes(shingles), np.uint32(1))
            columns = [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(marks, pa.int64())]
            yield pa.RecordBatch.from_arrays([*columns, pa.nulls(len(sizes), pa.binary())], names)
        if kind:
            columns = [pa.nulls(1, kind), pa.nulls(1, pa.int64()), pa.nulls(1, pa.int64())]
            yield pa.RecordBatch.from_arrays([*columns, pa.array([counts.tobytes()], pa.binary())], names)

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_shingles long, set_id long, counts binary"
    found = materialize(docs.sparkSession, docs.select("doc_id", "text").mapInArrow(measure, schema), "shingle-sets")
    parts = found.where("counts is not null").select("counts").rdd.map(lambda r: np.frombuffer(r[0], np.uint32))
    counts = parts.treeAggregate(np.zeros(CLASSES, np.uint32), np.add, np.add)
    return found.where("counts is null").drop("counts"), counts


def _index(docs: DataFrame, counts: np.ndarray) -> DataFrame:
    """The prefix of every set as rows of ``shingle``, ``set_id``, the set's size ``n`` and how
    many of its shingles come ``after`` this one; a set comes once a task."""

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in small_batches(batches):
            found, owners = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
            sizes, after = [np.zeros(0, np.int32)], [np.zeros(0, np.int32)]
            for shingles in shingle_sets(batch["text"]):
                n, mark = len(shingles), set_identifier(shingles)
                if not n or mark in seen:
                    continue
                seen.add(mark)
                size = n - (3 * n + 3) // 4 + 1
                found.append(shingles[np.lexsort((shingles, counts[_classes(shingles)]))[:size]])
                owners.append(np.full(size, mark))
                sizes.append(np.full(size, n, np.int32))
                after.append(np.arange(n - 1, n - 1 - size, -1, dtype=np.int32))
            columns = [np.concatenate(found).view(np.int64), *map(np.concatenate, (owners, sizes, after))]
            yield pa.RecordBatch.from_arrays([*map(pa.array, columns)], ["shingle", "set_id", "n", "after"])

    return docs.select("text").mapInArrow(prefixes, "shingle long, set_id long, n int, after int")


def _postings(index: DataFrame) -> DataFrame:
    """Indexed shingles of several sets, each with the ``hubs`` of its shingle."""
    spark = index.sparkSession
    several = index.groupBy("shingle").agg(F.min("set_id").alias("least"), F.max("set_id").alias("most"))
    # Fewest shingles before this one first; the low bits of the identifier decide between equals.
    before = F.shiftleft((F.col("n") - F.col("after")).cast("long"), 40) + F.col("set_id").bitwiseAND(F.lit((1 << 40) - 1))
    order = [F.col("set_id"), before]
    hubs = [F.struct(*[F.min_by(c, key).alias(c) for c in ("set_id", "n", "after")]) for key in order]
    possible = ENOUGH.format("after + 1").replace("n_a", "n").replace("n_b", "greatest(least_n, 0.75 * n)")
    with (
        staged_copy(spark, several.where("least <> most").select("shingle"), "shared-shingles") as shared_ones,
        staged_copy(spark, index.join(shared_ones.hint("merge"), "shingle").distinct(), "shared-places") as found,
    ):
        shared = found.groupBy("shingle").agg(F.array_distinct(F.array(*hubs)).alias("hubs"), F.min("n").alias("least_n"))
        return materialize(spark, found.join(shared.hint("merge"), "shingle").where(possible).drop("least_n"), "postings")


def _pairs(rows: DataFrame, one: str, other: str) -> DataFrame:
    """Pairs ``a`` < ``b`` of two struct columns (set_id, n, after) that share a shingle, where
    the shingles from there on could make them alike."""
    first = f"{one}.set_id < {other}.set_id"
    left = rows.where(f"{one}.set_id <> {other}.set_id").where(
        f"7 * (least({one}.after, {other}.after) + 1) >= 3 * ({one}.n + {other}.n)"
    )
    return left.selectExpr(
        f"if({first}, {one}.set_id, {other}.set_id) as a", f"if({first}, {other}.set_id, {one}.set_id) as b",
        f"if({first}, {one}.n, {other}.n) as n_a", f"if({first}, {other}.n, {one}.n) as n_b",
        f"least({one}.after, {other}.after) as after",
    )


def _shared_sets(docs: DataFrame, sets: DataFrame, postings: DataFrame) -> DataFrame:
    """The ``shingles`` of every set that shares an indexed one, each from one document. Both
    searches for links compare these, so the texts move once."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found = list(shingle_sets(batch["text"]))
            offsets = np.concatenate([[0], np.cumsum([len(x) for x in found])]).astype(np.int32)
            values = np.concatenate([np.zeros(0, np.uint64), *found]).view(np.int64)
            lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))
            marks = pa.array([set_identifier(x) for x in found], pa.int64())
            yield pa.RecordBatch.from_arrays([marks, lists], ["set_id", "shingles"])

    owners = sets.join(postings.select("set_id").distinct(), "set_id").select(F.col("first_id").alias("doc_id"))
    texts = docs.select("doc_id", "text").join(owners.hint("merge"), "doc_id", "left_semi")
    # A repeated row only repeats its links.
    return materialize(docs.sparkSession, texts.mapInArrow(gather, "set_id long, shingles array<long>"), "compared-sets")


def _links(found: DataFrame, shared: DataFrame) -> DataFrame:
    """Pairs (``a``, ``b``) of the sets ``found`` that are alike, out of rows of ``_pairs`` that
    name a pair once for each prefix shingle it shares."""
    # Past the last shared shingle that counts, the smaller rest bounds what else is shared.
    pairs = shared.groupBy("a", "b", "n_a", "n_b").agg(F.count("*").alias("common"), F.min("after").alias("after"))
    pairs = materialize(found.sparkSession, pairs.where(ENOUGH.format("common + after")), "candidate-pairs")
    common = F.size(F.array_intersect("shingles_a", "shingles_b"))
    alike = (
        pairs.join(found.select(F.col("set_id").alias("a"), F.col("shingles").alias("shingles_a")), "a")
        .join(found.select(F.col("set_id").alias("b"), F.col("shingles").alias("shingles_b")), "b")
        .where(100 * common >= 75 * (F.col("n_a") + F.col("n_b") - common))
    )
    return materialize(found.sparkSession, alike.select("a", "b"), "links")


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """Each document with the group that links of similarity 3/4 or more connect it to.

    Takes ``doc_id`` and ``text``; other columns are ignored. Returns one row per input
    row: ``doc_id``, ``n_shingles`` (the size of its set of five-word shingles; a text with
    fewer words is one shingle) and ``component_id`` (the least doc_id of its group). Null,
    empty and blank texts have no shingles and stand alone. Rows that repeat a doc_id with
    other texts should be renumbered first: a doc_id names one text here.
    """
    spark = docs.sparkSession
    each, counts = _sets_and_counts(docs)
    sets = each.where("n_shingles > 0").groupBy("set_id", "n_shingles").agg(F.min("doc_id").alias("first_id"))
    sets = materialize(spark, sets, "distinct-sets")

    postings = _postings(_index(docs, counts))
    found = _shared_sets(docs, sets, postings)
    own = F.struct("set_id", "n", "after").alias("own")
    spokes = postings.select(own, F.transform("hubs", lambda h: h.set_id).alias("all"), F.explode("hubs").alias("hub"))
    # Two hubs meet once.
    spokes = spokes.where("own.set_id < hub.set_id or not array_contains(all, own.set_id)")
    links = _links(found, _pairs(spokes, "own", "hub"))

    linked = components(links)
    member = postings.drop("hubs").join(linked.withColumnRenamed("node", "set_id"), "set_id", "left")
    member = materialize(spark, member.select("shingle", own, F.coalesce("component", "set_id").alias("part")), "members")
    parts = member.groupBy("shingle", "part").agg(F.count("*").alias("n"))
    main = parts.groupBy("shingle").agg(F.max_by("part", F.struct("n", "part")).alias("main"), F.count("*").alias("parts"))
    main = materialize(spark, main.where("parts > 1").select("shingle", "main"), "main-parts")
    inside = member.join(main, "shingle")
    outside = inside.where("part <> main").select("shingle", F.col("own").alias("other"), F.col("part").alias("other_part"))
    open_pairs = inside.join(outside, "shingle").where("part <> other_part and (part = main or own.set_id < other.set_id)")
    rest = _links(found, _pairs(open_pairs, "own", "other"))

    grouped = components(links.unionByName(rest))
    each = each.join(grouped.withColumnRenamed("node", "set_id"), "set_id", "left")
    each = materialize(spark, each.select("doc_id", "n_shingles", F.coalesce("component", "set_id").alias("part")), "grouped")
    first = materialize(spark, each.groupBy("part").agg(F.min("doc_id").alias("first_id")), "first-documents")
    component_id = F.when(F.col("part").isNull(), F.col("doc_id")).otherwise(F.col("first_id"))
    return each.join(first, "part", "left").select("doc_id", "n_shingles", component_id.alias("component_id"))


def keep_one_of_each_group(docs: DataFrame) -> DataFrame:
    """The document with the least doc_id of each group of near duplicates, with all its columns."""
    groups = near_duplicate_groups(docs).where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(groups, "doc_id", "left_anti")
