from __future__ import annotations

from hashlib import sha256
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from scorelens.llm import merkle
from tests.llm.rows import ODD_TEXTS, documents, words


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def row_digest(row):
    values = [row.doc_id, row.source, row.lang, row.n_chars, row.text]
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(nodes):
    """The root, and each leaf's siblings as one text, by plain folding."""
    proofs, places = [""] * len(nodes), list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, place in enumerate(places):
            first = place // 3 * 3
            proofs[leaf] += "".join(n for i, n in enumerate(nodes[first : first + 3], first) if i != place)
        nodes = [digest(*nodes[i : i + 3]) for i in range(0, len(nodes), 3)]
        places = [p // 3 for p in places]
    return nodes[0], proofs


def expected(rows):
    """doc_id, leaf, subroot, root and the joined proof of every row."""
    rows = sorted(rows, key=lambda r: (r.source is not None, (r.source or "").encode(), r.doc_id, row_digest(r)))
    groups = [list(g) for _, g in groupby(rows, key=lambda r: r.source)]
    trees = [tree([row_digest(r) for r in g]) for g in groups]
    root, above = tree([t[0] for t in trees])
    return sorted(
        (r.doc_id, row_digest(r), subroot, root, digest(proof + over))
        for g, (subroot, proofs), over in zip(groups, trees, above, strict=True)
        for r, proof in zip(g, proofs, strict=True)
    )


def found(docs, height=merkle.HEIGHT, **others):
    rows = merkle.manifest(docs, merkle.row_hash(**others) if others else None, height)
    return rows.withColumns({"proof": merkle.proof_hash(), "version": merkle.version_root()}).collect()


@pytest.mark.parametrize("height", [1, 2, 6])
def test_manifest_equals_plain_folding(spark, height):
    texts = [*ODD_TEXTS, *words(4, 60)]
    sources = [None, "", "é", "z", "one"] + ["a"] * (len(texts) - 5)
    docs = documents(spark, texts, sources)
    rows = found(docs, height)
    assert sorted((r.doc_id, r.leaf, r.subroot, r.root, r.proof) for r in rows) == expected(docs.collect())
    assert all(r.found is None and r.copied is None for r in rows)


def test_a_version_is_the_tree_with_one_row_changed(spark):
    texts = ["first\nline", None, "no line end", "x\n", "x\n", "", "last"]
    docs = documents(spark, texts, ["a", "a", "b", "a", "a", "a", None])
    rows = found(docs, text=F.replace("text", F.lit("\n"), F.lit("")))
    original = docs.collect()
    for row in rows:
        changed = [type(r)(**(r.asDict() | {"text": r.text and r.text.replace("\n", "")})) if r.doc_id == row.doc_id else r for r in original]
        assert row.version == expected(changed)[0][3]
        assert (row.version == row.root) == ("\n" not in (texts[row.doc_id] or ""))


def test_single_row_empty_table_repeated_rows_and_clashing_columns(spark):
    alone = found(documents(spark, ["x"]), text=F.lit("y"))[0]
    assert alone.leaf == alone.subroot == alone.root and alone.version == alone.found != alone.root
    assert found(documents(spark, ["x"]).limit(0)) == []
    docs = documents(spark, ["same", "same", None], ids=[7, 7, 7])
    clashing = docs.withColumns({c: F.lit(1) for c in ("tree", "row", "node", "place", "size", "root")})
    assert sorted((r.doc_id, r.leaf, r.subroot, r.root, r.proof) for r in found(clashing)) == expected(docs.collect())
