from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from scorelens.llm import repeats
from tests.llm.rows import ODD_TEXTS, documents, words


def brute_force(rows):
    """Look every string of 100 bytes up among all that start earlier."""
    seen, out = set(), []
    for doc_id, text in sorted(rows):
        raw = (text or "").encode()
        gone = bytearray(len(raw))
        for at in range(len(raw) - 99):
            string = raw[at : at + 100]
            if string in seen:
                gone[at : at + 100] = b"\x01" * 100
            seen.add(string)
        kept = bytes(b for b, g in zip(raw, gone, strict=True) if not g)
        spans = len([s for s in bytes(gone).split(b"\x00") if s])
        out.append((doc_id, len(raw), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    return out


@pytest.mark.parametrize("blocks_together", [5_000, 2])
def test_removed_bytes_equal_brute_force(spark, blocks_together):
    draw = random.Random(3)
    passages = [" ".join(words(i, 12 + 9 * i)) for i in range(6)]
    texts = [*ODD_TEXTS, "x" * 350, "ab" * 90, "é" * 51, passages[5], passages[5]]
    for i in range(40):
        parts = [" ".join(words(100 + i, draw.randint(1, 60)))]
        for _ in range(draw.randint(0, 3)):
            passage = draw.choice(passages)
            cut = draw.randint(0, len(passage) // 2)
            parts += [passage[cut : cut + draw.randint(80, 400)], " ".join(words(draw.randint(200, 10_000), 10))]
        texts.append("".join(parts))
    found = repeats.remove_repeats(documents(spark, texts), blocks_together).drop("kept")
    assert sorted(map(tuple, found.collect())) == brute_force(list(enumerate(texts)))


def test_runs_of_a_long_text_cover_every_string_once(monkeypatch):
    raw = np.frombuffer(" ".join(words(9, 3_000)).encode(), np.uint8)
    monkeypatch.setattr(repeats, "STEP", 1_000)
    runs = [(s, n) for start, count, _, _ in repeats.anchored_runs(raw) for s, n in zip(start, count, strict=True)]
    assert [i for s, n in runs for i in range(s, s + n)] == list(range(len(raw) - 99))


def test_empty_table(spark):
    assert repeats.remove_repeats(documents(spark, ["x"]).limit(0)).collect() == []


def test_strings_with_one_hash_are_told_apart_by_their_bytes(monkeypatch):
    draw = random.Random(8)
    texts = ["".join(draw.choice("ab") for _ in range(draw.randint(100, 160))).encode() for _ in range(30)]
    blocks = texts + [t[draw.randint(0, len(t) - 100) :] for t in texts]
    seen, expected = set(), []
    for i, block in enumerate(blocks):
        for at in range(len(block) - 99):
            expected += [(i, at)] if block[at : at + 100] in seen else []
            seen.add(block[at : at + 100])
    assert [*zip(*repeats.seen_strings(blocks), strict=True)] == expected
    monkeypatch.setattr(repeats, "span_hashes", lambda sums, starts, ends: starts.astype(np.uint64) % np.uint64(7))
    assert [*zip(*repeats.seen_strings(blocks), strict=True)] == expected
