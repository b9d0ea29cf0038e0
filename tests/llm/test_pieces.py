from __future__ import annotations

import os

import pytest

from scorelens.llm import pieces
from tests.llm.rows import ODD_TEXTS, documents, words

TEXTS = [t or "" for t in ODD_TEXTS] + [
    " Hello  world\nThe end. é 漢字🙂 ",
    "many      spaces\tand tabs\r\n\r\n",
    "a\x00b ▁ mark",
    *(" ".join(words(i, 200)) for i in range(5)),
    "Antidisestablishmentarianism, said the international organization's representatives; we're here.",
]


@pytest.fixture(scope="module")
def table():
    return pieces.PieceTable(pieces.default_model())


def test_best_paths_equal_brute_force(table):
    """Every way to cut a short word into pieces is tried."""
    scores = {}
    for keys, ids, values in table.by_length:
        scores.update({table.pieces[i].decode(): (float(v), int(i)) for i, v in zip(ids, values, strict=True)})

    def best(word: str) -> float:
        if not word:
            return 0.0
        tails = [scores[word[:k]][0] + best(word[k:]) for k in range(1, len(word) + 1) if word[:k] in scores]
        return max([*tails, *([] if word[0] in scores else [float(table.unknown) + best(word[1:])])])

    texts = [w for t in TEXTS for w in t.replace("\n", " ").split(" ") if len(w) < 12]
    for word, path in zip(texts, table.best_paths(texts), strict=True):
        if all(i not in table.byte_ids for i in path):
            assert sum(scores[table.pieces[i].decode()][0] for i in path) == best(word)


def test_texts_are_coded_as_by_the_library(table):
    from sentencepiece import SentencePieceProcessor

    library = SentencePieceProcessor(model_file=pieces.default_model())
    # One word of many characters takes the way for long words.
    long_words = ["a" * 5_000, "".join(words(3, 400)), "é漢" * 300]
    texts = [t for t in [*TEXTS, *long_words] if pieces.SPACE not in t]
    assert table.encode(texts).to_pylist() == library.encode(texts)


def test_likelihood_tables_take_the_best_path(tmp_path):
    """A small table made up for the test, coded by the library and by the lattice."""
    from sentencepiece import SentencePieceProcessor
    from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

    model = ModelProto()
    with open(pieces.default_model(), "rb") as file:
        model.ParseFromString(file.read())
    model.trainer_spec.model_type = TrainerSpec.UNIGRAM
    plain = [p for p in model.pieces if p.type == ModelProto.SentencePiece.NORMAL]
    for place, piece in enumerate(plain):
        piece.score = -5.0 - (place * 7919 % 10_007) / 1_000
    path = tmp_path / "likelihoods.model"
    path.write_bytes(model.SerializeToString())
    table, library = pieces.PieceTable(str(path)), SentencePieceProcessor(model_file=str(path))
    scores = [p.score for p in model.pieces]
    for text in [" ".join(words(i, 100)) for i in range(5)]:
        mine, theirs = table.encode([text]).to_pylist()[0], library.encode(text)
        assert abs(sum(scores[i] for i in mine) - sum(scores[i] for i in theirs)) < 1e-2


def test_texts_come_back(spark, table):
    docs = documents(spark, [None, *TEXTS[1:]])
    coded = pieces.encode_texts(docs, table)
    assert coded.columns == [*docs.columns, "piece_ids"]
    rows = {r.doc_id: r for r in pieces.decode_texts(coded, table).collect()}
    assert [rows[i].decoded for i in range(len(TEXTS))] == TEXTS
    assert pieces.encode_texts(docs.limit(0), table).collect() == []
    assert os.path.basename(pieces.default_model()) == pieces.MODEL_FILE
