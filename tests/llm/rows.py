"""Small document tables, made up for the tests, with odd rows."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def words(seed: int, n: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choice(["ka", "lo", "mi", "ré", "su", "to"]) for _ in range(draw.randint(1, 4))) for _ in range(n)]


def documents(spark, texts: list[str | None], sources: list[str | None] | None = None, ids: list[int | None] | None = None):
    sources = sources or ["a"] * len(texts)
    ids = ids or list(range(len(texts)))
    rows = [(i, t, "en", s, len(t or "")) for i, t, s in zip(ids, texts, sources, strict=True)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


ODD_TEXTS = [None, "", " ", "\n\n", "one", "one", "a\tb  c\r\nd", " ".join(words(1, 5_000)), "🙂 漢字\x0bé"]
