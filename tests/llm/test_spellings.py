from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from scorelens.llm import spellings
from scorelens.llm.boxtree import BoxTree
from tests.llm.rows import documents

COLUMNS = ["word", "form", "root", "n", "n_near", "form_n"]


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(texts):
    small = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    counts = Counter(w.translate(small) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    words = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    forms = {}
    for w, found in near.items():
        best = min(found, key=lambda v: (-words[v], v), default=None)
        forms[w] = best if best and words[best] >= 5 * words[w] else None
    rows = []
    for w, n in words.items():
        root = w
        while forms[root]:
            root = forms[root]
        rows.append((w, forms[w], root, n, len(near[w]), words.get(forms[w])))
    return sorted(rows)


def typed_texts(seed):
    """Texts of made-up words, some with typing errors of one letter."""
    draw = random.Random(seed)
    stems = ["".join(draw.choice("abcdeéÉöA") for _ in range(draw.randint(5, 11))) for _ in range(60)]
    texts = []
    for stem in stems:
        variants = {stem: draw.choice([5, 30, 150])}
        for _ in range(6):
            at, letter = draw.randrange(len(stem)), draw.choice("abcéz")
            variants[draw.choice([stem[:at] + stem[at + 1 :], stem[:at] + letter + stem[at:], stem[:at] + letter + stem[at + 1 :]])] = draw.choice([1, 5, 6, 26])
        texts += [" ".join([w] * n) for w, n in variants.items()]
    return texts


@pytest.mark.parametrize("box_words", [4_096, 8])
def test_groups_equal_brute_force(spark, monkeypatch, box_words):
    monkeypatch.setattr(spellings, "BOX_WORDS", box_words)
    texts = [None, "", "12 34", "Ünïcode漢字 " * 5, ("ab" * 4_000 + " ") * 5, ("ab" * 4_000 + "c ") * 25, *typed_texts(1)]
    found = spellings.group_spellings(documents(spark, texts))
    assert found.columns == COLUMNS
    rows = sorted(map(tuple, found.collect()))
    assert rows == expected(texts)
    assert sum(r[1] is not None for r in rows) > 20


def test_roots_follow_several_forms(spark):
    texts = ["planeten " * 5, "planetes " * 25, "planeses " * 125, "planesis " * 625]
    rows = {r.word: r.root for r in spellings.group_spellings(documents(spark, texts)).collect()}
    assert set(rows.values()) == {"planesis"} and len(rows) == 4


def test_no_words_and_clashing_columns(spark):
    assert spellings.group_spellings(documents(spark, ["x"]).limit(0)).collect() == []
    assert spellings.group_spellings(documents(spark, [None, "short", "rareword"])).collect() == []
    docs = documents(spark, ["letters " * 9]).withColumns({c: F.lit(1) for c in ("word", "n", "box", "length")})
    assert list(map(tuple, spellings.group_spellings(docs).collect())) == [("letters", None, "letters", 9, 0, None)]


def test_boxes_hold_every_point_and_are_reached_from_near_ones():
    draw = np.random.default_rng(1)
    points = draw.integers(0, 4, (500, 6))
    tree = BoxTree(points[:200], leaf=5, step=1)
    homes = tree.homes(points)
    assert len(set(homes)) > 20

    def gaps(values, low, high):
        return np.maximum(np.maximum(low - values, values - high), 0)[None, :]

    reached = {(box, i) for box, inside in tree.reached(points, gaps, lambda sums: sums[0] <= 2) for i in inside}
    distance = np.abs(points[:, None] - points[None]).sum(axis=2)
    assert all((homes[b], a) in reached for a, b in zip(*np.nonzero(distance <= 2), strict=True))
    assert len(reached) < len(set(homes)) * len(points)
