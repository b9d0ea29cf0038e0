from __future__ import annotations

from scorelens.llm import line_dedup
from tests.llm.rows import ODD_TEXTS, documents, words


def lines(seed: int, n: int) -> list[str]:
    return [" ".join(words(100 * seed + i, 9)) for i in range(n)]


def brute_force(spark, rows):
    """Remove each line in a run of two full lines that stood before, by id and place."""
    docs = documents(spark, [t for _, t in rows], ids=[i for i, _ in rows])
    seen, out = set(), []
    for doc_id, text in sorted(rows):
        lines = (text or "").split("\n")
        full = [i for i, x in enumerate(lines) if x.strip(" \t\n\r\x0b\x0c")]
        gone = set()
        for begin, end in zip(full, full[1:]):
            run = tuple(lines[begin : end + 1])
            if run in seen:
                gone.update(range(begin, end + 1))
            seen.add(run)
        left = "\n".join(x for i, x in enumerate(lines) if i not in gone) if set(full) - gone or not gone else ""
        out.append((doc_id, None if text is None else left))
    return docs, out


def test_repeated_passages_go_and_the_first_stays(spark):
    passage = lines(1, 12)
    texts = [
        "\n".join([*lines(2, 5), *passage, *lines(3, 4)]),
        "\n".join([*lines(4, 3), *passage]),
        "\n".join([*passage, *passage]),
        "\n".join(lines(5, 30)),
        *ODD_TEXTS,
        *["\n".join(lines(6, 8))] * 20,
    ]
    docs, expected = brute_force(spark, list(enumerate(texts)))
    found = line_dedup.remove_repeated_passages(docs)
    assert found.columns == [*docs.columns, "n_chunks", "n_removed"]
    rows = {r.doc_id: r for r in found.collect()}
    assert [(i, rows[i].text) for i in sorted(rows)] == expected
    assert rows[0].text == texts[0] and rows[3].text == texts[3]
    assert rows[1].n_removed > 0 and len(rows[1].text) < len(texts[1])
    assert rows[len(texts) - 1].text == ""


def test_short_passages_go_whole_between_different_neighbours(spark):
    passages = [lines(20 + n, n) for n in range(2, 6)]
    firsts = ["\n".join([*lines(30 + i, 3), *p, *lines(40 + i, 3)]) for i, p in enumerate(passages)]
    around = [(lines(50 + i, 2), lines(60 + i, 2)) for i in range(4)]
    later = ["\n".join([*above, *p, *below]) for p, (above, below) in zip(passages, around, strict=True)]
    above, below = lines(70, 2), lines(71, 2)
    paragraph = "\n".join([*above, "", *passages[0], "", *below])
    found = line_dedup.remove_repeated_passages(documents(spark, [*firsts, *later, paragraph, passages[0][0]])).collect()
    texts = {r.doc_id: r.text for r in found}
    assert [texts[i] for i in range(4)] == firsts
    assert [texts[4 + i] for i in range(4)] == ["\n".join([*above, *below]) for above, below in around]
    assert {r.doc_id: r.n_removed for r in found if 4 <= r.doc_id < 8} == {4: 2, 5: 3, 6: 4, 7: 5}
    assert texts[8] == "\n".join([*above, "", "", *below]) and texts[9] == passages[0][0]


def test_empty_table_repeated_rows_and_null_ids(spark):
    assert line_dedup.remove_repeated_passages(documents(spark, ["x"]).limit(0)).collect() == []
    text = "\n".join(lines(7, 10))
    rows = line_dedup.remove_repeated_passages(documents(spark, [text] * 3, ids=[4, 4, None])).collect()
    assert sorted((str(r.doc_id), r.text) for r in rows) == [("4", text), ("4", text), ("None", "")]
