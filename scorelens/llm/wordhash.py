"""Hash the words and word shingles of many texts at once with numpy.

A word is a maximal run of bytes other than space and the ASCII control blanks
``\\t \\n \\v \\f \\r``. UTF-8 never uses those bytes inside a character, so texts can
be handled as bytes. Each byte is first replaced by a fixed random 64-bit number;
a word's hash is then a polynomial in those numbers modulo 2**64, which prefix
sums give for all words of a block in a few array operations.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Odd, so that it has an inverse modulo 2**64.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
# Bytes handled at a time: bounds the memory that one very long text needs.
BLOCK_BYTES = 1 << 17
# Bytes of text in a batch of several texts, whose hashes take many times that memory.
BATCH_BYTES = 1 << 21

_BYTE_CODES = np.random.default_rng(20_011).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_FOLDED_CODES = _BYTE_CODES.copy()
_FOLDED_CODES[65:91] = _BYTE_CODES[97:123]
_IS_BLANK = np.zeros(256, dtype=bool)
_IS_BLANK[[9, 10, 11, 12, 13, 32]] = True


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, dtype=np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


_POWERS: dict[str, np.ndarray] = {}


def _tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_POWERS.get("up", ())) < n:
        size = max(n, 2 * BLOCK_BYTES)
        _POWERS.update(up=_powers(_BASE, size), down=_powers(_INVERSE, size))
    return _POWERS["up"], _POWERS["down"]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers one to one (the finishing step of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column and the offsets of its texts; null counts as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    raw = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8)
    return raw[offsets[0] : offsets[-1]], offsets - offsets[0]


def small_batches(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """The same rows in batches of some megabytes of text; a longer text has one of its own."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        at = 0
        while at < len(batch):
            before = ends[at - 1] if at else 0
            end = max(at + 1, int(np.searchsorted(ends, before + BATCH_BYTES, side="right")))
            yield batch.slice(at, end - at)
            at = end


def word_hashes(raw: np.ndarray, offsets: np.ndarray, fold_case: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and for each text the place of its first word.

    The second array has one more entry than there are texts. ``fold_case`` treats
    A-Z as a-z.
    """
    codes = _FOLDED_CODES if fold_case else _BYTE_CODES
    hashes, starts, at = [], [], 0
    edges = np.zeros(len(raw) + 1, dtype=bool)
    edges[offsets] = True
    while at < len(raw):
        end = _block_end(raw, edges, at)
        part = raw[at:end]
        solid = ~_IS_BLANK[part]
        first = solid.copy()
        first[1:] &= ~solid[:-1] | edges[at + 1 : end]
        last = solid.copy()
        last[:-1] &= ~solid[1:] | edges[at + 1 : end]
        s, e = np.flatnonzero(first), np.flatnonzero(last) + 1
        up, down = _tables(len(part) + 1)
        sums = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum(codes[part] * up[: len(part)], out=sums[1:])
        hashes.append(mix((sums[e] - sums[s]) * down[s]))
        starts.append(s + at)
        at = end
    if not hashes:
        return np.zeros(0, dtype=np.uint64), np.zeros(len(offsets), dtype=np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), offsets)


def _block_end(raw: np.ndarray, edges: np.ndarray, at: int) -> int:
    """The end of the block from ``at``: at a blank or a text's edge, so that no word is cut."""
    end = at + BLOCK_BYTES
    while end < len(raw):
        ahead = np.flatnonzero(_IS_BLANK[raw[end : end + BLOCK_BYTES]] | edges[end : end + BLOCK_BYTES][: len(raw) - end])
        if len(ahead):
            return end + int(ahead[0])
        end += BLOCK_BYTES
    return len(raw)


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words; of the whole run if there are fewer words."""
    size = min(size, len(words))
    if not size:
        return words
    n = len(words) - size + 1
    out = words[:n].copy()
    for k in range(1, size):
        out = out * np.uint64(_BASE) + words[k : k + n]
    return mix(out)


def byte_sums(raw: np.ndarray) -> np.ndarray:
    """Prefix sums from which ``span_hashes`` takes the hash of any span of ``raw``."""
    up, _ = _tables(len(raw) + 1)
    sums = np.zeros(len(raw) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_CODES[raw] * up[: len(raw)], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the bytes from each start to before each end; equal bytes have equal hashes."""
    _, down = _tables(len(sums))
    return mix((sums[ends] - sums[starts]) * down[starts])
