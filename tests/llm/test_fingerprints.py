from __future__ import annotations

import hashlib
from collections import Counter

import pytest

from scorelens.llm import fingerprints
from tests.llm.rows import ODD_TEXTS, documents, words


def bag(text: str) -> Counter:
    parts = text.split()
    return Counter(tuple(parts[i : i + 5]) for i in range(max(1, len(parts) - 4))) if parts else Counter()


def generalised_jaccard(one: str, other: str) -> float:
    a, b = bag(one), bag(other)
    return sum((a & b).values()) / sum((a | b).values()) if a or b else 1.0


@pytest.mark.parametrize("group_rows", [20_000, 4])
def test_edited_texts_and_likeness(spark, monkeypatch, group_rows):
    monkeypatch.setattr(fingerprints, "GROUP_ROWS", group_rows)
    texts = [t or "" for t in ODD_TEXTS] + [" ".join(words(i, 400) * (1 + i % 2)) for i in range(10)]
    rows = {r.doc_id: r for r in fingerprints.fingerprint_edits(documents(spark, [None, *texts[1:]])).collect()}
    assert sorted(rows) == list(range(len(texts)))
    for i, text in enumerate(texts):
        after, third = texts[i - 1], len(text) // 3
        edited = text[: len(text) - third] + after[:third]
        assert rows[i].n_chars == len(text)
        assert rows[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert rows[i].near_edited == pytest.approx(generalised_jaccard(text, edited), abs=0.17)
        assert rows[i].near_next == pytest.approx(generalised_jaccard(text, after), abs=0.17)
    assert rows[4].fingerprint == rows[5].fingerprint != rows[6].fingerprint


def test_single_row_and_empty_table(spark):
    docs = documents(spark, ["one two three four five six"])
    row = fingerprints.fingerprint_edits(docs).first()
    assert row.near_next == 1.0
    assert fingerprints.fingerprint_edits(docs.limit(0)).collect() == []
    assert fingerprints.fingerprint(docs).first().fingerprint == row.fingerprint
