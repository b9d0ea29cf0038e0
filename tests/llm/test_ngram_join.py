from __future__ import annotations

import random

from scorelens.llm import components, ngram_join
from tests.llm.rows import ODD_TEXTS, documents, words


def shingles(text: str | None) -> set:
    parts = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    return {tuple(parts[i : i + 5]) for i in range(max(1, len(parts) - 4))} if parts else set()


def brute_force(rows):
    sets = [(i, shingles(t)) for i, t in rows]
    parent = {i: i for i, _ in sets}

    def find(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for k, (i, a) in enumerate(sets):
        for j, b in sets[:k]:
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                parent[max(find(i), find(j))] = min(find(i), find(j))
    return sorted((i, len(a), find(i)) for i, a in sets)


def edited(parts: list[str], changes: int, draw: random.Random) -> str:
    parts = list(parts)
    for _ in range(changes):
        parts[draw.randrange(len(parts))] = f"new{draw.random()}"
    return " ".join(parts)


def test_groups_equal_brute_force(spark):
    draw = random.Random(5)
    base, passage = words(1, 120), words(2, 60)
    texts = [
        *ODD_TEXTS,
        *(edited(base, draw.randint(0, 6), draw) for _ in range(60)),
        *(" ".join([*words(10 + i, 40), *passage]) for i in range(20)),
        *(edited(words(40 + i // 4, 30 + i), draw.randint(0, 2), draw).upper() for i in range(40)),
        "a b c", "A b C", "a b c d",
    ]
    found = ngram_join.near_duplicate_groups(documents(spark, texts))
    assert found.columns == ["doc_id", "n_shingles", "component_id"]
    assert sorted(map(tuple, found.collect())) == brute_force(list(enumerate(texts)))


def test_one_of_each_group_stays(spark):
    text = " ".join(words(3, 50))
    docs = documents(spark, [text, text + " more", None, "", " ".join(words(4, 50))])
    kept = ngram_join.keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 2, 3, 4]
    assert ngram_join.near_duplicate_groups(docs.limit(0)).collect() == []


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7), (120, 100)]
    found = components.components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {(r.node, r.component) for r in found} == {(i, 0) for i in range(1, 41)} | {(i, 100) for i in range(101, 140)}
