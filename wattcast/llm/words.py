"""Words, lines and word shingles of many texts at once, in numpy.

A batch of texts is one run of UTF-8 bytes with a boundary per text. Words are
maximal runs of bytes other than space and the control characters tab to
carriage return, so no word crosses a text. Spans (words, lines) are compared
by 64-bit hashes: two different spans of one corpus share a hash with a chance
of about n**2 / 2**65, which is negligible within any set that is compared.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SEPARATOR = np.zeros(256, bool)
SEPARATOR[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
# Odd constants of the splitmix64 generator.
MIX_A, MIX_B, STEP = (np.uint64(x) for x in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0x9E3779B97F4A7C15))
# Bytes of text worked on at once; bounds the numpy arrays of a Python worker.
PIECE_BYTES = 2 << 20


class Texts(NamedTuple):
    """``data[bounds[i]:bounds[i + 1]]`` is text i in UTF-8."""

    data: np.ndarray
    bounds: np.ndarray


class Words(NamedTuple):
    """Byte spans of the words of ``Texts``; ``first[i]`` is the first word of text i."""

    start: np.ndarray
    end: np.ndarray
    first: np.ndarray


def texts_of(column: pa.Array) -> Texts:
    """The bytes of a string or binary column; null counts as empty."""
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    return Texts(data[bounds[0] : bounds[-1]], bounds - bounds[0]) if len(column) else Texts(data[:0], np.zeros(1, np.int64))


def give_back() -> None:
    """Return freed memory to the system; a Python worker would otherwise hold it while other stages run."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


def slices(column: pa.Array, size: int = PIECE_BYTES) -> Iterator[tuple[int, int]]:
    """Runs of rows (start, length) with about ``size`` bytes of text each, or one longer text."""
    bounds = texts_of(column).bounds
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + size, "right")) - 1)
        yield at, to - at
        at = to
    give_back()


def pieces(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into the runs of ``slices``."""
    for batch in batches:
        for run in slices(batch.column(column), size):
            yield batch.slice(*run)


def joined(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Put neighbouring Arrow batches together until they take ``size`` bytes."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(x.nbytes for x in held) >= size:
            yield from pa.Table.from_batches(held).combine_chunks().to_batches()
            held = []
    if held:
        yield from pa.Table.from_batches(held).combine_chunks().to_batches()


def counted(mask: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many values of ``mask`` are true between each pair of neighbouring bounds."""
    return np.diff(np.append(0, np.cumsum(mask, dtype=np.int64))[bounds])


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * MIX_A
    x = (x ^ (x >> np.uint64(27))) * MIX_B
    return x ^ (x >> np.uint64(31))


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span, eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eights = np.ndarray((len(data) + 1,), "<u8", padded, strides=(1,))
    left = (end - start).astype(np.int64)
    hashes = mixed(left.astype(np.uint64) + STEP)
    open_ = np.flatnonzero(left > 0)
    at = start.astype(np.int64)
    while len(open_):
        take = np.minimum(left[open_], 8)
        word = eights[at[open_]] & (np.uint64(0xFFFFFFFFFFFFFFFF) >> (8 * (8 - take)).astype(np.uint64))
        hashes[open_] = mixed((hashes[open_] ^ word) * STEP + MIX_B)
        at[open_] += 8
        left[open_] -= 8
        open_ = open_[left[open_] > 0]
    return hashes


def words_of(texts: Texts) -> Words:
    inside = ~SEPARATOR[texts.data]
    edge = np.zeros(len(inside) + 1, bool)
    edge[texts.bounds] = True
    before = np.concatenate([[False], inside[:-1]]) if len(inside) else inside
    after = np.concatenate([inside[1:], [False]]) if len(inside) else inside
    start = np.flatnonzero(inside & (~before | edge[:-1]))
    end = np.flatnonzero(inside & (~after | edge[1:])) + 1
    return Words(start, end, np.searchsorted(start, texts.bounds))


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """The hash of every run of ``size`` hashes, in order (also those that cross texts)."""
    n = max(0, len(hashes) - size + 1)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total = (total ^ hashes[k : k + n]) * STEP + MIX_A
        total ^= total >> np.uint64(29)
    return mixed(total)


def shingle_lists(column: pa.Array, size: int = 5) -> Iterator[np.ndarray]:
    """Per text the hashes of its ``size``-word shingles in order, A-Z lower-cased.

    A text with fewer words gives its whole word sequence as one shingle; one
    without words, or null, gives none.
    """
    texts = texts_of(column)
    texts = Texts(LOWER[texts.data], texts.bounds)
    words = words_of(texts)
    hashes = span_hashes(texts.data, words.start, words.end)
    runs = windows(hashes, size)
    for a, b in zip(words.first[:-1], words.first[1:], strict=True):
        if b - a >= size:
            yield runs[a : b - size + 1]
        elif b > a:
            yield windows(hashes[a:b], int(b - a))
        else:
            yield runs[:0]
