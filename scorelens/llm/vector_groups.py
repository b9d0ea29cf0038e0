"""Find embedding vectors that nearly coincide, and group them.

Only vectors of one label are compared. They are turned so that their leading coordinates hold
most of their length (principal axes), and dealt to tiles: boxes of a k-d tree over those
coordinates. A pair with a high cosine lies close together, so each vector also visits the
tiles within that distance, and its home tile holds all that it can link with. There, products
are summed up from the leading coordinates on. What the remaining ones can add is at most the
product of their lengths, so nearly all pairs are dropped after a few coordinates.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from math import ceil, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorelens.llm.boxtree import BoxTree
from scorelens.llm.components import components
from scorelens.workspace import materialize

LEAST_COSINE = 0.98

# Vectors of a tile on average, and the coordinates that place its box.
TILE_VECTORS, TILE_COORDINATES = 2_048, 16
# Axes and boxes are fitted on so many numbers of a sample, which is at most 64 MB.
SAMPLE_NUMBERS, SAMPLE_OF_A_TILE = 1 << 23, 16
# Coordinates after which the products summed so far are tested.
STEPS = (8, 24)
# What rounding may add to a sum of products of unit vectors.
SLACK = 1e-9
OWN_ROWS, OTHER_ROWS = 256, 4_096


def unit_vectors(vectors: pa.ChunkedArray | pa.Array, dims: int) -> np.ndarray:
    """Vectors as rows of length 1, with zeros behind the shorter ones."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = pa.concat_arrays(vectors.chunks) if vectors.num_chunks else pa.array([], vectors.type)
    flat, sizes = np.asarray(vectors.flatten(), np.float64), np.asarray(vectors.value_lengths(), np.int64)
    rows = np.zeros((len(sizes), dims))
    rows[np.arange(dims)[None, :] < sizes[:, None]] = flat
    # Scaled first, so that squares of very large or small numbers stay in range.
    rows /= np.maximum(np.abs(rows).max(axis=1, initial=0), np.finfo(float).tiny)[:, None]
    return rows / np.maximum(np.linalg.norm(rows, axis=1), np.finfo(float).tiny)[:, None]


def principal_axes(units: np.ndarray) -> np.ndarray:
    """Orthogonal axes as columns, those along which the vectors reach farthest first."""
    return np.linalg.eigh(units.T @ units)[1][:, ::-1]


def close_pairs(units: np.ndarray, turned: np.ndarray, n_own: int, least: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Indices of pairs with a cosine of ``least`` or more; the first of a pair is below ``n_own``."""
    cuts = [0, *(s for s in STEPS if s < units.shape[1]), units.shape[1]]
    rests = [np.sqrt(np.maximum((turned[:, c:] ** 2).sum(axis=1), 0)) for c in cuts]
    for i in range(0, n_own, OWN_ROWS):
        own = slice(i, min(i + OWN_ROWS, n_own))
        for j in range(0, len(units), OTHER_ROWS):
            other = slice(j, j + OTHER_ROWS)
            sums = turned[own, : cuts[1]] @ turned[other, : cuts[1]].T
            a, b = np.nonzero(sums + np.outer(rests[1][own], rests[1][other]) >= least - SLACK)
            sums, a, b = sums[a, b], a + i, b + j
            for (begin, end), rest in zip(pairwise(cuts[1:]), rests[2:], strict=True):
                sums = sums + np.einsum("ij,ij->i", turned[a, begin:end], turned[b, begin:end])
                left = sums + rest[a] * rest[b] >= least - SLACK
                sums, a, b = sums[left], a[left], b[left]
            # The axes round a little, so the vectors themselves decide.
            right = (np.einsum("ij,ij->i", units[a], units[b]) >= least) & (a != b)
            yield a[right], b[right]


def join_parts(parts: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give linked indices one part, the least index among them; ``parts`` is changed."""
    while len(a):
        one, other = parts[a], parts[b]
        apart = one != other
        a, b, one, other = a[apart], b[apart], one[apart], other[apart]
        np.minimum.at(parts, np.maximum(one, other), np.minimum(one, other))
        while (parts[parts] != parts).any():
            parts[:] = parts[parts]


def _usable() -> Column:
    """Whether a vector can link: a label, finite numbers only, and not all of them zero."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    return F.col("label").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)


def _tile_links(different: DataFrame, least: float, tile_vectors: int) -> DataFrame:
    """For each of the ``different`` vectors: ``number``, a vector of its ``part`` and, from its
    home tile, how many others it links with."""
    sizes = materialize(different.sparkSession, different.groupBy("label", "dims").agg(F.count("*").alias("n_group")), "vector-counts")
    dims = sizes.agg(F.max("dims")).first()[0] or 1
    few = max(1, SAMPLE_NUMBERS // dims)
    sample = unit_vectors(different.orderBy(F.xxhash64("number")).limit(few).select("embedding").toArrow()["embedding"], dims)
    axes = principal_axes(sample)
    tree = BoxTree((sample @ axes)[:, :TILE_COORDINATES], SAMPLE_OF_A_TILE)
    # The squared distance of unit vectors with that cosine.
    reach = 2 - 2 * least + SLACK

    def squared_gaps(values: np.ndarray, low: float, high: float) -> np.ndarray:
        return np.maximum(np.maximum(low - values, values - high), 0)[None, :] ** 2

    def near(squares: np.ndarray) -> np.ndarray:
        return squares[0] <= reach

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = (unit_vectors(batch["embedding"], dims) @ axes)[:, :TILE_COORDINATES]
            depths = np.array([max(0, ceil(log2(n / tile_vectors))) for n in batch["n_group"].to_pylist()], np.int64)
            for depth in np.unique(depths):
                rows = np.flatnonzero(depths == depth)
                homes = tree.homes(points[rows], depth)
                for tile, inside in tree.reached(points[rows], squared_gaps, near, depth):
                    part = batch.drop_columns(["n_group"]).take(pa.array(rows[inside]))
                    part = part.append_column("tile", pa.array(np.full(len(inside), tile, np.int64)))
                    yield part.append_column("own", pa.array(homes[inside] == tile))

    def link(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([("own", "descending"), ("number", "ascending")])
        numbers, copies = tile["number"].to_numpy(), tile["copies"].to_numpy()
        units = unit_vectors(tile["embedding"], dims)
        n_own, links, parts = int(np.sum(tile["own"].to_numpy())), np.zeros(len(tile), np.int64), np.arange(len(tile))
        for a, b in close_pairs(units, units @ axes, n_own, least):
            np.add.at(links, a, copies[b])
            join_parts(parts, a, b)
        told = (np.arange(len(tile)) < n_own) | (parts != np.arange(len(tile)))
        found = pa.array(links, mask=np.arange(len(tile)) >= n_own)
        return pa.table({"number": numbers, "part": numbers[parts], "n_links": found}).filter(pa.array(told))

    columns = "label, dims, number, copies, embedding".split(", ")
    kinds = ", ".join(f"{c} {different.schema[c].dataType.simpleString()}" for c in columns)
    joined = different.join(sizes, ["label", "dims"]).select(*columns, "n_group")
    dealt = joined.mapInArrow(deal, f"{kinds}, tile long, own boolean")
    return dealt.groupBy("label", "dims", "tile").applyInArrow(link, "number long, part long, n_links long")


def group_vectors(vectors: DataFrame, least_cosine: float = LEAST_COSINE, tile_vectors: int = TILE_VECTORS) -> DataFrame:
    """Each vector with the number of its links and the group they connect it to.

    Takes ``vec_id``, ``embedding`` and ``label``; other columns are ignored. Vectors of one label
    and length link if their cosine in double precision is ``least_cosine`` (above 0) or more.
    Vectors without a label, that are null, empty or all zero, or that hold null or non-finite
    numbers, link with nothing. Equal vectors are compared once.

    Returns one row per input row: ``vec_id``; ``n_links``, the other rows linked directly
    (repeated rows count); ``component_id``, the least vec_id of the group; ``kept``, whether it
    is this row's.
    """
    spark = vectors.sparkSession
    rows = vectors.select("vec_id", "label", "embedding")
    different = rows.where(_usable()).groupBy("label", "embedding").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
    different = different.withColumns({"dims": F.size("embedding"), "number": F.monotonically_increasing_id()})
    different = materialize(spark, different, "different-vectors")

    found = materialize(spark, _tile_links(different, least_cosine, tile_vectors), "vector-links")
    part = components(found.select(F.col("number").alias("a"), F.col("part").alias("b"))).withColumnRenamed("node", "number")
    known = different.join(part, "number", "left").withColumn("component", F.coalesce("component", "number"))
    known = known.join(found.where("n_links is not null").select("number", "n_links"), "number")
    known = materialize(spark, known.select("label", "embedding", "first_id", "copies", "n_links", "component"), "linked-vectors")
    first = known.groupBy("component").agg(F.min("first_id").alias("component_id"))
    known = known.join(first, "component").select("label", "embedding", (F.col("n_links") + F.col("copies") - 1).alias("n_links"), "component_id")
    return rows.join(known, ["label", "embedding"], "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.when(F.col("n_links").isNull(), F.col("vec_id")).otherwise(F.col("component_id")).alias("component_id"),
    ).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
