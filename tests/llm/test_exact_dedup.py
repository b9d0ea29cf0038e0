from __future__ import annotations

import hashlib
import re
from collections import defaultdict

from scorelens.llm import exact_dedup
from tests.llm.rows import ODD_TEXTS, documents, words


def expected(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    return sorted(
        (i, min(ids), len(ids), i == min(ids), hashlib.sha256(text.encode()).hexdigest())
        for text, ids in groups.items()
        for i in ids
    )


def test_groups_equal_brute_force(spark):
    long = " ".join(words(2, 3_000))
    texts = [*ODD_TEXTS, long, long.replace(" ", "\n\t"), long + "x", long[1:], *["same text here"] * 40]
    docs = documents(spark, texts)
    found = exact_dedup.equal_texts(docs)
    assert found.columns == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    assert sorted(map(tuple, found.collect())) == expected(list(enumerate(texts)))


def test_chunks_join_to_the_text_and_resist_shifts(spark):
    text = " ".join(words(3, 4_000))
    rows = documents(spark, [text, "new start " + text]).select(
        "doc_id", "text", exact_dedup.chunks(exact_dedup.normalised()).alias("chunks")
    )
    first, second = sorted(rows.collect())
    assert "".join(first.chunks) == text and "".join(second.chunks) == second.text
    assert len(set(first.chunks) & set(second.chunks)) > 0.8 * len(first.chunks)


def test_empty_table_and_null_ids(spark):
    assert exact_dedup.equal_texts(documents(spark, ["x"]).limit(0)).collect() == []
    rows = exact_dedup.equal_texts(documents(spark, ["x", "x", "y"], ids=[None, 5, None])).collect()
    assert {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in rows} == {
        (5, 5, 2, True),
        (None, 5, 2, False),
        (None, None, 1, True),
    }
