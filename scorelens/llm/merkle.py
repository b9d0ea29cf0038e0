"""A manifest of a dataset as a tree of hashes, and the versions that changed rows give it.

Rows are leaves of one tree for each source; the sources' roots are the leaves of the tree
above. The tree is never changed: a row that changes gives a new version, which copies only
the nodes above that row and shares all others. Trees are worked on in aligned blocks of a
few levels. A block's task folds it to its top node, the tops form the blocks above, and so
on. The way back down hands every block the siblings above its top, with which a version
goes on from the block to the root of the whole dataset.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from scorelens.workspace import materialize

# Nodes that share a parent, and the levels of a block (729 nodes).
FAN_OUT, HEIGHT = 3, 6

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_STRINGS = pa.list_(pa.string())


def row_hash(**others: Column) -> Column:
    """SHA-256 of a document's fields, each as ``-`` if null, else byte count, ``:`` and value.

    ``others`` are columns to take in place of fields.
    """
    values = [others.get(name, F.col(name)).cast("string") for name in FIELDS]
    coded = [F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]
    return F.sha2(F.concat(*coded), 256)


def _hash(nodes: list[str]) -> str:
    return sha256("".join(nodes).encode()).hexdigest()


def block_levels(nodes: list[str], size: int, height: int) -> list[list[str]]:
    """A block's nodes level by level, up to its top; ``size`` is the number of nodes in the whole tree."""
    levels = [nodes]
    while size > 1 and len(levels) <= height:
        last = levels[-1]
        levels.append([_hash(last[i : i + FAN_OUT]) for i in range(0, len(last), FAN_OUT)])
        size = -(-size // FAN_OUT)
    return levels


def siblings(levels: list[list[str]], place: int) -> tuple[list[str], list[str]]:
    """For each level below the top, the siblings before and after the node above leaf ``place``."""
    before, after = [], []
    for nodes in levels[:-1]:
        first = place - place % FAN_OUT
        before.append("".join(nodes[first:place]))
        after.append("".join(nodes[place + 1 : first + FAN_OUT]))
        place //= FAN_OUT
    return before, after


def copied_nodes(leaf: str, before: list[str], after: list[str]) -> list[str]:
    """The nodes of the version that ``leaf`` begins, from its parent to its root."""
    copied = []
    for left, right in zip(before, after, strict=True):
        leaf = _hash([left, leaf, right])
        copied.append(leaf)
    return copied


def _placed(rows: DataFrame, *order: str) -> DataFrame:
    """Rows with their ``place`` (from 0) within their ``tree`` and the tree's ``size``.

    Sorted rows are written in ranges; a row's place is its place in the range plus the rows
    of the same tree in earlier ranges, so a large tree is never gathered.
    """
    # Written first, as finding the ranges reads the rows once more.
    rows = materialize(rows.sparkSession, rows, "manifest-leaves")
    ranges = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    ranges = ranges.withColumns({"range": F.spark_partition_id(), "at": F.monotonically_increasing_id()})
    ranges = materialize(rows.sparkSession, ranges, "manifest-ranges")
    parts = ranges.groupBy("tree", "range").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    earlier = F.sum("n").over(tree.orderBy("range").rowsBetween(Window.unboundedPreceding, -1))
    shift = F.coalesce(earlier, F.lit(0)) - F.col("first")
    parts = parts.select("tree", "range", shift.alias("shift"), F.sum("n").over(tree).alias("size"))
    placed = ranges.join(parts, ["tree", "range"]).withColumn("place", F.col("at") + F.col("shift"))
    return placed.drop("range", "at", "shift")


def _blocks(nodes: DataFrame, height: int) -> GroupedData:
    return nodes.groupBy("tree", F.floor(F.col("place") / FAN_OUT**height).alias("block"))


def _tops(nodes: DataFrame, height: int) -> DataFrame:
    """The top node of every block, as the nodes of the level above."""

    def fold(key: tuple[pa.Scalar, ...], block: pa.Table) -> pa.Table:
        size = block["size"][0].as_py()
        top = block_levels(block.sort_by("place")["node"].to_pylist(), size, height)[-1][0]
        return pa.table({"tree": [key[0].as_py()], "place": [key[1].as_py()], "size": [-(-size // FAN_OUT**height)], "node": [top]})

    return _blocks(nodes.select("tree", "place", "size", "node"), height).applyInArrow(fold, "tree string, place long, size long, node string")


def _raised(nodes: DataFrame, height: int) -> list[DataFrame]:
    """``nodes``, the tops of their blocks, the tops of those, and so on up to one node a tree."""
    levels = [nodes]
    while len(levels) == 1 or not levels[-1].where("size > 1").isEmpty():
        levels.append(materialize(nodes.sparkSession, _tops(levels[-1], height), "manifest-nodes"))
    return levels


def _descended(nodes: DataFrame, above: DataFrame, height: int) -> DataFrame:
    """Every node with its siblings up to the dataset's root, given those of its block's top."""

    def descend(block: pa.Table, top: pa.Table) -> pa.Table:
        block, over = block.sort_by("place"), top.to_pylist()[0]
        levels = block_levels(block["node"].to_pylist(), block["size"][0].as_py(), height)
        before, after, copies = [], [], []
        for place, found in enumerate(block["found"].to_pylist()):
            left, right = siblings(levels, place)
            before.append(left + over["before"])
            after.append(right + over["after"])
            copies.append(None if found is None else copied_nodes(found, before[-1], after[-1]))
        roots = [pa.array([over[c]] * len(block), pa.string()) for c in ("subroot", "root")]
        lists = [pa.array(x, _STRINGS) for x in (before, after, copies)]
        return pa.Table.from_arrays([*(block[c] for c in own), *roots, *lists], [*own, "subroot", "root", *"before after copied".split()])

    own = ["tree", "place", "row", "node", "found"]
    row = nodes.schema["row"].dataType.simpleString()
    schema = f"tree string, place long, row {row}, node string, found string, subroot string, root string"
    tops = above.select("tree", F.col("place").alias("block"), "subroot", "root", "before", "after").groupBy("tree", "block")
    return _blocks(nodes.select(*own, "size"), height).cogroup(tops).applyInArrow(descend, f"{schema}, before array<string>, after array<string>, copied array<string>")


def _lowered(levels: list[DataFrame], above: DataFrame, height: int) -> DataFrame:
    """The lowest level's nodes with all their siblings, given those of the trees' tops."""
    for nodes in reversed(levels[1:-1]):
        above = _descended(nodes.withColumns({"row": F.lit(None).cast("long"), "found": F.lit(None).cast("string")}), above, height)
    return _descended(levels[0], above, height)


def manifest(docs: DataFrame, found_hash: Column | None = None, height: int = HEIGHT) -> DataFrame:
    """The tree of hashes over all rows, and the version that each row, as found later, gives it.

    Takes the columns of ``FIELDS``; others are ignored. ``found_hash`` is the hash of the row as
    found later (null: not looked at), ``height`` the levels that one task works on at once. A source's rows ascend by doc_id, null first, then by
    hash, so repeated rows have a defined place; sources ascend by their bytes, null first.
    Every three neighbours, or what is left at the end, are hashed to their parent until one
    node is left.

    Returns one row per input row: ``doc_id``, ``leaf``, ``subroot`` (of its source) and ``root``;
    the proof, ``before`` and ``after``: for each level, the joined siblings on either side; and
    the version, ``found`` and ``copied``: its leaf and the nodes above it up to its root (none
    where the row is the whole dataset). An empty table gives no rows.
    """
    # A mark before the name keeps a null source apart from an empty one, and first.
    source = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    found = (F.lit(None) if found_hash is None else found_hash).cast("string").alias("found")
    leaves = docs.select(source.alias("tree"), F.col("doc_id").alias("row"), row_hash().alias("node"), found)
    of_rows = _raised(_placed(leaves, "row", "node", "found"), height)

    sources = of_rows[-1].select(F.lit("").alias("tree"), F.col("tree").alias("row"), "node", F.lit(None).cast("string").alias("found"))
    of_sources = _raised(_placed(sources, "row"), height)
    none = F.array().cast("array<string>")
    top = of_sources[-1].select("tree", "place", F.lit(None).cast("string").alias("subroot"), F.col("node").alias("root"), none.alias("before"), none.alias("after"))
    subroots = _lowered(of_sources, top, height).select(
        F.col("row").alias("tree"), F.lit(0).cast("long").alias("place"), F.col("node").alias("subroot"), "root", "before", "after"
    )
    return _lowered(of_rows, subroots, height).select(
        F.col("row").alias("doc_id"), F.col("node").alias("leaf"), "subroot", "root", "before", "after", "found", "copied"
    )


def proof_hash() -> Column:
    """SHA-256 of a manifest row's siblings, level by level."""
    return F.sha2(F.concat_ws("", F.zip_with("before", "after", lambda left, right: F.concat(left, right))), 256)


def version_root() -> Column:
    """The root of a manifest row's version."""
    return F.coalesce(F.try_element_at("copied", F.lit(-1)), "found")
