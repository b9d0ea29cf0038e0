from __future__ import annotations

from collections import defaultdict
from fractions import Fraction

import pytest

from scorelens.llm import mixing
from tests.llm.rows import ODD_TEXTS, documents, words


def targets(sizes: dict) -> dict:
    """Share 150% of all words by weight 5, 2, 1; full sources stop and the rest is shared again."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: Fraction(mixing.WEIGHTS[i % 3]) for i, s in enumerate(order)}
    left, out, open_ = Fraction(3, 2) * sum(sizes.values()), {}, set(order)
    while open_:
        rate = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if weight[s] * rate > 2 * sizes[s]}
        if not full:
            return out | {s: weight[s] * rate for s in open_}
        for s in full:
            out[s] = Fraction(2 * sizes[s])
            left -= out[s]
        open_ -= full
    return out


def test_targets_and_words_taken(spark):
    texts = [*ODD_TEXTS, *(" ".join(words(i, 20 + 37 * i % 300)) for i in range(120))]
    sources = [None if i % 11 == 0 else "hot" if i % 3 else f"s{i % 7}" for i in range(len(texts))]
    docs = documents(spark, texts, sources)
    rows = mixing.mix_sources(docs, shard_words=2_000).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in rows:
        assert 0 <= r.taken <= 2 * r.size
        sizes[r.source] += r.size
        taken[r.source] += r.taken
    expected = targets(sizes)
    for r in rows:
        assert r.source_size == sizes[r.source]
        assert r.target == pytest.approx(float(expected[r.source]))
    shards = sum(1 + s // 2_000 for s in sizes.values())
    for s in sizes:
        assert abs(taken[s] - expected[s]) <= mixing.BLOCK_WORDS * (1 + shards)
    assert sorted(mixing.mix_sources(docs.repartition(5), shard_words=2_000).collect()) == sorted(rows)


def test_seats_go_to_the_highest_quotients(spark):
    votes = {"a": 53, "b": 24, "c": 23, "d": 1, "e": 0}
    for seats in (0, 1, 7, 10, 101):
        won = dict.fromkeys(votes, 0)
        for _ in range(seats):
            best = max(votes, key=lambda p: (Fraction(votes[p], 2 * won[p] + 1), -ord(p)))
            won[best] += 1
        parties = spark.createDataFrame([(p, v, seats) for p, v in votes.items()], "party string, votes long, seats long")
        found = mixing.apportion(parties, "votes", "seats", "party", [])
        assert {r.party: r.quota for r in found.collect()} == won


def test_mixed_documents_repeat_whole_rows(spark):
    docs = documents(spark, [" ".join(words(i, 50)) for i in range(60)] + [""], ["a"] * 50 + ["b"] * 11)
    mix = mixing.mixed_documents(docs)
    assert mix.columns == docs.columns
    copies = {r.doc_id: r["count"] for r in mix.groupBy("doc_id").count().collect()}
    assert max(copies.values()) <= 2 and 60 not in copies
    assert abs(sum(copies.values()) - 90) <= 2


def test_empty_table(spark):
    assert mixing.mix_sources(documents(spark, ["x"]).limit(0)).collect() == []
