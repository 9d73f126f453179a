"""Words of whole Arrow batches of texts, hashed with numpy.

Tasks that compare word sequences need 64-bit hashes of words and of runs of
words, not the words themselves. Both are polynomial hashes modulo 2**64, read
off prefix sums, so a batch costs a few vector passes whatever its texts look
like. All functions here are pure: the same text gives the same hashes on any
machine.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
INVERSE = pow(BASE, -1, 1 << 64)
BLOCK_BYTES = 1 << 20
SLICE_BYTES = 4 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value (a bijection)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@dataclass(frozen=True)
class WordRule:
    """Which bytes of UTF-8 text belong to words, and whether A-Z count as a-z."""

    separators: bytes
    fold_case: bool

    def tables(self) -> tuple[np.ndarray, np.ndarray]:
        inside = np.ones(256, bool)
        inside[list(self.separators)] = False
        byte = np.arange(256, dtype=np.uint64)
        if self.fold_case:
            byte[65:91] += np.uint64(32)
        return inside, mix(byte + np.uint64(1))


WHITE_SPACE = bytes([32, 9, 10, 11, 12, 13])
#: Words are runs without white space, as typed.
PLAIN = WordRule(WHITE_SPACE, False)
#: The same in lower case.
FOLDED = WordRule(WHITE_SPACE, True)
#: Words are runs of ASCII letters, digits and all non-ASCII characters, in lower case.
ALPHANUMERIC = WordRule(bytes(b for b in range(128) if not chr(b).isalnum()), True)


_powers: dict[str, np.ndarray] = {}


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE**i and BASE**-i modulo 2**64 for i < n."""
    if len(_powers.get("up", ())) < n:
        size = max(n, BLOCK_BYTES + 1)
        for name, factor in (("up", BASE), ("down", INVERSE)):
            steps = np.full(size, factor, np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps, dtype=np.uint64)
    return _powers["up"][:n], _powers["down"][:n]


@dataclass
class Words:
    """The words of several texts: byte ranges, hashes, and where each text's words begin."""

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray  # text i has the words first[i] to first[i + 1] - 1

    def text_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def hash_words(data: np.ndarray, bounds: np.ndarray, rule: WordRule) -> Words:
    """Words of the texts ``data[bounds[i]:bounds[i + 1]]``, worked off in blocks cut between words."""
    inside, code = rule.tables()
    is_start = np.zeros(len(data) + 1, bool)
    is_start[bounds] = True
    starts, ends, hashes = [], [], []
    at = 0
    while at < len(data):
        to = min(at + BLOCK_BYTES, len(data))
        while to < len(data) and inside[data[to]] and inside[data[to - 1]] and not is_start[to]:
            to += 1  # a word is never cut; only a word longer than what is left runs on
        part = data[at:to]
        word = inside[part]
        before = np.empty_like(word)
        before[0], before[1:] = False, word[:-1]
        start = np.flatnonzero(word & (~before | is_start[at:to]))
        after = np.empty_like(word)
        after[-1], after[:-1] = False, word[1:]
        end = np.flatnonzero(word & (~after | is_start[at + 1:to + 1])) + 1
        up, down = powers(len(part) + 1)
        total = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(code[part] * up[:-1], out=total[1:])
        starts.append(start + at)
        ends.append(end + at)
        hashes.append(mix((total[end] - total[start]) * down[start] + (end - start).astype(np.uint64)))
        at = to
    join = lambda parts, kind: np.concatenate(parts) if parts else np.zeros(0, kind)
    start = join(starts, np.int64)
    return Words(start, join(ends, np.int64), join(hashes, np.uint64), np.searchsorted(start, bounds))


def window_hashes(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Rolling hashes of every run of ``width`` consecutive words of one text, and the index of each first word."""
    n = len(words.hash)
    if n < width:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    up, down = powers(n + 1)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(words.hash * up[:n], out=total[1:])
    text = words.text_of()
    at = np.flatnonzero(text[: n - width + 1] == text[width - 1:])
    return mix((total[at + width] - total[at]) * down[at]), at


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes and text boundaries of an Arrow string column; nulls are empty texts."""
    if column.null_count:
        column = pc.fill_null(column, "")
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, kind)[column.offset: column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[bounds[0]: bounds[-1]], bounds - bounds[0]


def text_slices(batches: Iterator[pa.RecordBatch], text: str = "text") -> Iterator[pa.RecordBatch]:
    """The same rows in slices of a few megabytes of text, to bound a task's memory; one long text stays whole."""
    for batch in batches:
        if not len(batch):
            continue
        _, bounds = text_buffer(batch.column(text))
        at = 0
        while at < len(batch):
            to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + SLICE_BYTES, "right")) - 1)
            yield batch.slice(at, to - at)
            at = to


def binary_rows(values: np.ndarray, cuts: np.ndarray) -> pa.Array:
    """``values[cuts[i]:cuts[i + 1]]`` as the bytes of row i."""
    values = np.ascontiguousarray(values)
    return pa.Array.from_buffers(
        pa.binary(), len(cuts) - 1,
        [None, pa.py_buffer((cuts * values.itemsize).astype(np.int32)), pa.py_buffer(values)])
