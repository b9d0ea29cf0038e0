"""Mix text sources to target weights.

Sources share a budget of words by weight, none taking more than a given multiple of
its own size. The budget is handed out in equal blocks of words: first to sources,
then to shards of each source, each time to the highest quotients votes / (2k + 1)
(Sainte-Laguë). Within a shard the documents stand in a seeded random order and the
shard's blocks are read from its start, over and over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorelens.llm.columns import fresh_name, word_count
from scorelens.workspace import materialize

# Weights of the sources in code point order, repeating.
WEIGHTS = (5, 2, 1)
SHARE = 1.5
MOST_REPEATS = 2
BLOCK_WORDS = 8
SHARD_WORDS = 2_000_000
SEED = 17


def source_targets(sources: DataFrame, weights=WEIGHTS, share=SHARE, most=MOST_REPEATS) -> DataFrame:
    """Add ``target`` words to rows of (``source``, ``source_size``).

    Targets are in proportion to the weights and add up to ``share`` times all sizes.
    A source stops at ``most`` times its size; what it leaves is shared out again by
    weight. In the order of size per weight the full sources come first, so one running
    sum finds where they end.
    """
    ordered = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(ordered) - 1) % len(weights) + 1)
    full = F.col("source_size") * F.lit(most)
    before = Window.orderBy(full / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    whole = Window.partitionBy()
    left = F.sum("source_size").over(whole) * F.lit(share) - F.coalesce(F.sum(full).over(before), F.lit(0))
    weight_left = F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    return (
        sources.withColumn("weight", weight)
        .withColumn("per_weight", left / weight_left)
        .withColumn("per_weight", F.max("per_weight").over(whole))
        .withColumn("target", F.least(full.cast("double"), F.col("weight") * F.col("per_weight")))
        .drop("weight", "per_weight")
    )


def apportion(parties: DataFrame, votes: str, seats: str, key: str, within: list[str]) -> DataFrame:
    """Add ``quota``: whole seats by the highest quotients votes / (2k + 1).

    ``seats`` is a column with the number of seats of the party's group (``within``).
    With v votes a seat, every party surely gets the seats it has at a divisor that
    would hand out half a seat a party too few; only the few seats around that number
    are ranked by quotient. Ties go to the smaller key.
    """
    group = Window.partitionBy(*within)
    per_seat = F.col(votes) / F.sum(votes).over(group)
    half = F.count("*").over(group) / 2
    sure = F.greatest(F.lit(0), F.floor(per_seat * (F.col(seats) - half) + 0.5) - 1).cast("long")
    most = (F.floor(per_seat * (F.col(seats) + half) + 0.5) + 1).cast("long")
    bounds = parties.withColumn("sure", F.coalesce(sure, F.lit(0))).withColumn("most", F.coalesce(most, F.lit(0)))
    bounds = bounds.withColumn("open", F.col(seats) - F.sum("sure").over(group))
    highest = Window.partitionBy(*within).orderBy(F.desc("quotient"), F.col(key).asc_nulls_last(), "seat")
    won = (
        bounds.select(*parties.columns, "sure", "open", F.explode(F.sequence("sure", "most")).alias("seat"))
        .withColumn("quotient", F.col(votes) / (2 * F.col("seat") + 1))
        .withColumn("won", (F.row_number().over(highest) <= F.col("open")) & (F.col("quotient") > 0))
    )
    return won.groupBy(*parties.columns, "sure").agg(F.sum(F.col("won").cast("long")).alias("more")).select(
        *parties.columns, (F.col("sure") + F.col("more")).alias("quota")
    )


def mix_sources(
    docs: DataFrame,
    weights=WEIGHTS,
    share: float = SHARE,
    most: int = MOST_REPEATS,
    block_words: int = BLOCK_WORDS,
    shard_words: int = SHARD_WORDS,
    seed: int = SEED,
) -> DataFrame:
    """How many words the mix takes of each document.

    Takes ``doc_id``, ``source`` and ``text``; other columns are ignored. Returns one row
    per input row: ``doc_id``, ``source``, ``size`` (its words), ``source_size``, ``target``
    of its source and ``taken`` (words taken, repeats counted, at most ``most`` times its
    size). A null source is a source of its own, the last one. Documents without words
    take no part. Rows that repeat a doc_id are told apart by size only, which cannot
    change what they take together. Equal inputs give equal mixes.
    """
    spark = docs.sparkSession
    sizes = materialize(spark, docs.select("doc_id", "source", word_count().alias("size")), "sizes")
    sources = source_targets(
        sizes.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most
    )
    all_blocks = F.round(F.sum("target").over(Window.partitionBy()) / block_words).cast("long")
    sources = apportion(sources.withColumn("blocks", all_blocks), "target", "blocks", "source", [])
    sources = materialize(spark, sources.select("source", "source_size", "target", F.col("quota").alias("source_quota")), "sources")

    shard = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.floor(F.col("source_size") / shard_words) + 1)
    placed = (
        sizes.withColumnRenamed("source", "own_source")
        .join(sources, F.col("own_source").eqNullSafe(F.col("source")))
        .drop("own_source")
        .withColumn("shard", shard)
    )
    shards = placed.groupBy("source", "source_quota", "shard").agg(F.sum("size").alias("shard_size"))
    shards = apportion(shards, "shard_size", "source_quota", "shard", ["source"])
    shards = materialize(
        spark,
        shards.select(
            F.col("source").alias("shard_source"),
            F.col("shard").alias("shard_no"),
            "shard_size",
            F.least(F.col("quota") * block_words, F.col("shard_size") * most).alias("words"),
        ),
        "shards",
    )
    order = Window.partitionBy("source", "shard").orderBy(F.xxhash64(F.lit(seed + 1), "doc_id"), "doc_id", "size")
    start = F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    rounds = F.floor(F.col("words") / F.col("shard_size"))
    rest = F.col("words") - rounds * F.col("shard_size")
    part = F.greatest(F.lit(0), F.least(F.col("size"), rest - F.col("start")))
    taken = F.when(F.col("size") == 0, 0).otherwise(rounds * F.col("size") + part)
    return (
        placed.withColumn("start", start)
        .join(shards, F.col("source").eqNullSafe(F.col("shard_source")) & (F.col("shard") == F.col("shard_no")))
        .select("doc_id", "source", "size", "source_size", "target", taken.cast("long").alias("taken"))
    )


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: each document as many times as it is taken, to the nearest whole.

    Keeps all columns of ``docs``. A document of which the mix takes less than half
    is left out.
    """
    taken = mix_sources(docs, **options).where("size > 0")
    copies = taken.groupBy("doc_id", "size").agg(F.avg(F.col("taken") / F.col("size")).alias("ratio"))
    id_, size, times = fresh_name("id"), fresh_name("size"), fresh_name("times")
    copies = copies.select(F.col("doc_id").alias(id_), F.col("size").alias(size), F.floor(F.col("ratio") + 0.5).cast("int").alias(times))
    return (
        docs.join(copies, F.col("doc_id").eqNullSafe(F.col(id_)) & (word_count() == F.col(size)))
        .where(F.col(times) > 0)
        .withColumn(fresh_name("copy"), F.explode(F.sequence(F.lit(1), F.col(times))))
        .select(*[docs[c] for c in docs.columns])
    )
