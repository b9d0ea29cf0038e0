"""Encode texts as SentencePiece ids with a lattice of pieces, and decode them.

No piece of a table spans the end of a word, so a text is coded word by word, and a
worker process remembers the words it has coded for all of its tasks. Tables come in two kinds:

* Pieces with likelihoods. The words' substrings up to the longest piece are matched with
  the table; the matches are the edges of a lattice over each word, and a fold over its
  positions keeps the best path to each (Viterbi), for all words of a batch together.
* Pieces with ranks (byte-pair merges). Neighbouring parts of a word that form a piece are
  merged, the best rank first. The best path of the lattice can be another one, so such
  words are merged instead, one merge in each word of a batch at a time.

Both give the ids that the SentencePiece library gives. Characters without a piece become
their UTF-8 bytes.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from functools import cached_property
from hashlib import sha256
from heapq import heapify, heappop, heappush
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from scorelens.llm.wordhash import small_batches

SPACE = "▁"
MODEL_FILE = "piece_bpe_32k.model"
# Words that a worker adds to its memory before it forgets those not met since the last time,
# and lists decoded at a time.
MOST_WORDS = 100_000
STEP = 200
# Characters from which a word is merged on its own.
LONG_WORD = 100
_BASE = np.uint64(0x9E3779B97F4A7C15)
# A word with the spaces before it, or one line end.
_WORDS = re.compile(r" *[^ \n]+|\n| +")
_NO_PATH = float("-inf")
# A part of a word is its character, or a number from here on; there are fewer than _PARTS.
_CHARACTERS, _PARTS = 0x110000, 1 << 31


def default_model() -> str:
    """The piece table in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


def _hashes(points: np.ndarray, length: int) -> np.ndarray:
    """Hashes of the substrings of one length at every place."""
    n = len(points) - length + 1
    out = np.zeros(max(n, 0), dtype=np.uint64)
    for k in range(length if n > 0 else 0):
        out = (out + points[k : k + n] + np.uint64(1)) * _BASE
        out ^= out >> np.uint64(29)
    return out


def _points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4").astype(np.uint64)


def merged_parts(word: str, scores: dict[str, float]) -> list[str]:
    """Cut a word into characters and merge neighbours that form a piece, the best score first
    and the leftmost of equals, until none do. A queue of possible merges keeps the time for
    very long words in proportion."""
    size = len(word)
    # For the start of each part: its end (0 once it belongs to another), and the part before.
    end, before = [*range(1, size + 1)], [*range(-1, size - 1)]
    waiting = [(-scores[word[i : i + 2]], i, i + 2) for i in range(size - 1) if word[i : i + 2] in scores]
    heapify(waiting)
    while waiting:
        _, start, stop = heappop(waiting)
        middle = end[start]
        if not middle or middle >= stop or end[middle] != stop:
            continue
        end[start], end[middle] = stop, 0
        if stop < size:
            before[stop] = start
            if (pair := word[start : end[stop]]) in scores:
                heappush(waiting, (-scores[pair], start, end[stop]))
        if start and (pair := word[before[start] : stop]) in scores:
            heappush(waiting, (-scores[pair], before[start], stop))
    return [word[i:stop] for i, stop in enumerate(end) if stop]


class KnownWords:
    """The ids of words met lately, in two generations: a word met again moves to the new one."""

    def __init__(self) -> None:
        self.new: dict[str, tuple[int, ...]] = {}
        self.old: dict[str, tuple[int, ...]] = {}

    def learn(self, words: set[str], encode: Callable[[list[str]], list[tuple[int, ...]]]) -> None:
        """Have all ``words`` in the new generation."""
        if len(self.new) > MOST_WORDS:
            self.old, self.new = self.new, {}
        missing = words - self.new.keys()
        met = missing & self.old.keys()
        self.new.update(zip(met, map(self.old.__getitem__, met), strict=True))
        unknown = sorted(missing - met)
        self.new.update(zip(unknown, encode(unknown), strict=True))


# By piece table, for as long as the process lives.
_KNOWN: dict[str, KnownWords] = {}


class PieceTable:
    """Pieces with ids and scores, by length; small enough to go with every task."""

    def __init__(self, model_file: str):
        from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

        model = ModelProto()
        with open(model_file, "rb") as file:
            content = file.read()
        model.ParseFromString(content)
        self.name = sha256(content).hexdigest()
        ids = range(len(model.pieces))
        kinds = ModelProto.SentencePiece
        self.byte_ids = np.array([i for i in ids if model.pieces[i].type == kinds.BYTE])
        plain = [i for i in ids if model.pieces[i].type in (kinds.NORMAL, kinds.USER_DEFINED)]
        scores = {i: model.pieces[i].score for i in plain}
        # The model writes a space as a mark. Here it stays a space, so that the mark itself,
        # if it stands in a text, becomes bytes and comes back.
        texts = {i: model.pieces[i].piece.replace(SPACE, " ") for i in plain}
        if any("\n" in x or " " in x.lstrip(" ") for x in texts.values()):
            raise ValueError("a piece of the table spans the end of a word")
        self.merges = model.trainer_spec.model_type == TrainerSpec.BPE
        self.scores = {texts[i]: score for i, score in scores.items()}
        self.ids = {text: i for i, text in texts.items()}
        self.pieces = [texts.get(i, "").encode() for i in ids]
        for byte, i in enumerate(self.byte_ids):
            self.pieces[i] = bytes([byte])
        self.unknown = np.float32(min(scores.values()) - 10)
        self.longest = max(map(len, texts.values()))
        self.by_length = []
        for length in range(1, self.longest + 1):
            own = [i for i in plain if len(texts[i]) == length]
            keys = _hashes(_points("".join(texts[i] for i in own)), length)[::length]
            order = np.argsort(keys)
            values = np.array([scores[i] for i in own], dtype=np.float32)
            self.by_length.append((keys[order], np.array(own, dtype=np.int64)[order], values[order]))

    def edges(self, points: np.ndarray, room: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Score and id of the piece of each length that starts at each place; ``room`` is
        how many characters are left there of the word."""
        scores = np.full((self.longest + 1, len(points)), _NO_PATH, dtype=np.float32)
        ids = np.full((self.longest + 1, len(points)), -1, dtype=np.int32)
        for length, (keys, own, values) in enumerate(self.by_length, start=1):
            if not len(keys):
                continue
            at = np.flatnonzero(room >= length)
            found = _hashes(points, length)[at]
            place = np.minimum(np.searchsorted(keys, found), len(keys) - 1)
            hit = keys[place] == found
            scores[length, at[hit]] = values[place[hit]]
            ids[length, at[hit]] = own[place[hit]]
        scores[1, ids[1] < 0] = self.unknown
        return scores, ids

    def encode_words(self, words: list[str]) -> list[tuple[int, ...]]:
        """The ids of each word."""
        if not self.merges:
            return self.best_paths(words)
        if max(map(len, words), default=0) <= LONG_WORD:
            return [*self.merge_together(words)]
        short = self.merge_together([w for w in words if len(w) <= LONG_WORD])
        return [next(short) if len(w) <= LONG_WORD else self._merge(w) for w in words]

    @cached_property
    def _parts(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """What words are merged with. Parts are numbered by ``_part``; a pair of them is one
        number. Sorted pairs that form a piece, with its score and part; and each part's id."""
        texts = sorted({*self.scores, *chain.from_iterable(self.scores)})
        part = {text: ord(text) if len(text) == 1 else _CHARACTERS + i for i, text in enumerate(texts)}
        pairs = {
            part[text[:i]] * _PARTS + part[text[i:]]: (score, part[text])
            for text, score in self.scores.items()
            for i in range(1, len(text))
            if text[:i] in part and text[i:] in part
        }
        keys = np.array(sorted(pairs), np.int64)
        ids = np.full(_CHARACTERS + len(texts), -1, np.int32)
        for text, piece in self.ids.items():
            ids[part[text]] = piece
        return keys, np.array([pairs[k][0] for k in keys.tolist()]), np.array([pairs[k][1] for k in keys.tolist()], np.int64), ids

    def merge_together(self, words: list[str]) -> Iterator[tuple[int, ...]]:
        """The ids of each word: in each round, every word merges its best pair."""
        keys, values, made, ids = self._parts
        if not words or not len(keys):
            yield from map(self._merge, words)
            return

        def look_up(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            pairs = left * _PARTS + right
            place = np.minimum(np.searchsorted(keys, pairs), len(keys) - 1)
            hit = keys[place] == pairs
            return np.where(hit, values[place], _NO_PATH), made[place]

        parts = _points("".join(words)).astype(np.int64)
        owners = np.repeat(np.arange(len(words)), [len(w) for w in words])
        # For each part: what it forms with the next one of its word.
        score, pair = np.full(len(parts), _NO_PATH), np.zeros(len(parts), np.int64)
        inner = np.flatnonzero(owners[1:] == owners[:-1])
        score[inner], pair[inner] = look_up(parts[inner], parts[inner + 1])
        ready: list[tuple[np.ndarray, np.ndarray]] = []
        while len(parts):
            first = np.flatnonzero(np.diff(owners, prepend=-1))
            sizes = np.diff(first, append=len(parts))
            best = np.repeat(np.maximum.reduceat(score, first), sizes)
            done = best == _NO_PATH
            if done.any():
                ready.append((owners[done], parts[done]))
                open_ = ~done
                parts, owners, score, pair, best = (x[open_] for x in (parts, owners, score, pair, best))
            at = np.flatnonzero(score == best)
            at = at[np.diff(owners[at], prepend=-1) != 0]
            parts[at] = pair[at]
            keep = np.ones(len(parts), bool)
            keep[at + 1] = False
            at -= np.arange(len(at))
            parts, owners, score, pair = (x[keep] for x in (parts, owners, score, pair))
            score[at] = _NO_PATH
            changed = np.concatenate([at, at - 1])
            changed = changed[(changed >= 0) & (changed < len(parts) - 1)]
            changed = changed[owners[changed] == owners[changed + 1]]
            score[changed], pair[changed] = look_up(parts[changed], parts[changed + 1])
        owners, parts = (np.concatenate(x) for x in zip(*ready, strict=True))
        order = np.argsort(owners, kind="stable")
        parts = parts[order]
        found, ends = ids[parts].tolist(), np.cumsum(np.bincount(owners, minlength=len(words))).tolist()
        unknown = {int(owners[order[i]]) for i in np.flatnonzero(ids[parts] < 0)}
        for i, (begin, end) in enumerate(pairwise([0, *ends])):
            if i in unknown:
                each = ((x,) if x >= 0 else self._bytes(chr(p)) for x, p in zip(found[begin:end], parts[begin:end].tolist(), strict=True))
                yield tuple(chain.from_iterable(each))
            else:
                yield tuple(found[begin:end])

    def _merge(self, word: str) -> tuple[int, ...]:
        parts = merged_parts(word, self.scores)
        return tuple(chain.from_iterable((self.ids[x],) if x in self.ids else self._bytes(x) for x in parts))

    def _bytes(self, character: str) -> tuple[int, ...]:
        return tuple(self.byte_ids[list(character.encode())].tolist())

    def best_paths(self, words: list[str]) -> list[tuple[int, ...]]:
        """The best path of each word; of equally good ones the one whose last piece is longest."""
        sizes = np.array([len(w) for w in words], dtype=np.int64)
        first = np.cumsum(sizes) - sizes
        points = _points("".join(words))
        room = np.repeat(first + sizes, sizes) - np.arange(len(points))
        scores, ids = self.edges(points, room)
        # best[i]: of the path that ends with character i; last[i]: the length of its last piece.
        best = np.empty(len(points), dtype=np.float32)
        last = np.zeros(len(points), dtype=np.int32)
        order = np.argsort(-sizes, kind="stable")
        ordered, lengths = first[order], -sizes[order]
        for position in range(int(sizes.max(initial=0))):
            at = ordered[: np.searchsorted(lengths, -position, side="left")] + position
            top = np.full(len(at), _NO_PATH, dtype=np.float32)
            for length in range(min(position + 1, self.longest), 0, -1):
                start = at - length + 1
                value = scores[length, start] + (best[start - 1] if length <= position else np.float32(0))
                better = value > top
                top[better] = value[better]
                last[at[better]] = length
            best[at] = top
        out = []
        for begin, size, word in zip(first.tolist(), sizes.tolist(), words, strict=True):
            path, end = [], size
            while end:
                length = int(last[begin + end - 1])
                end -= length
                piece = int(ids[length, begin + end])
                path.append((piece,) if piece >= 0 else self._bytes(word[end]))
            out.append(tuple(chain.from_iterable(reversed(path))))
        return out

    def encode(self, texts: list[str]) -> pa.ListArray:
        """Ids of each text."""
        split = [_WORDS.findall(f" {text}") if text else [] for text in texts]
        known = _KNOWN.setdefault(self.name, KnownWords())
        known.learn({*chain.from_iterable(split)}, self.encode_words)
        coded = [np.fromiter(chain.from_iterable(map(known.new.__getitem__, words)), np.int32) for words in split]
        offsets = np.concatenate([[0], np.cumsum([len(x) for x in coded])]).astype(np.int32)
        values = np.concatenate(coded) if coded else np.zeros(0, np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, pa.int32()))

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.pieces.__getitem__, ids)).decode()[1:]


def encode_texts(docs: DataFrame, table: PieceTable, output: str = "piece_ids") -> DataFrame:
    """Add the ids of each whole text; null and empty texts have none.

    Keeps all other columns; one named ``output`` is replaced.
    """
    docs = docs.drop(output)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in small_batches(batches):
            texts = part.column(part.schema.get_field_index("text")).fill_null("").to_pylist()
            yield part.append_column(output, table.encode(texts))

    return docs.mapInArrow(encode, StructType([*docs.schema, StructField(output, ArrayType(IntegerType()))]))


def decode_texts(coded: DataFrame, table: PieceTable, ids: str = "piece_ids", output: str = "decoded") -> DataFrame:
    """Add the text of each list of ids; null and empty lists give ''."""
    coded = coded.drop(output)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), STEP):
                part = batch.slice(at, STEP)
                lists = part.column(part.schema.get_field_index(ids)).fill_null([])
                flat, ends = lists.flatten().to_numpy().tolist(), np.cumsum(lists.value_lengths().to_numpy()).tolist()
                texts = [table.decode(flat[begin:end]) for begin, end in pairwise([0, *ends])]
                yield part.append_column(output, pa.array(texts, pa.string()))

    return coded.mapInArrow(decode, StructType([*coded.schema, StructField(output, StringType())]))
