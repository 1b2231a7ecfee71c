"""Tokenise each distinct word of a batch once.

Tokenizers of this kind never join a word with the space that follows it. A
text may therefore be cut before certain spaces (and, for byte-level BPE, most
punctuation), and the ids of the parts follow each other exactly as in the
whole text. Most parts are frequent words,
so that only a tenth or so need the tokenizer.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wattcast.llm.words import texts_of

# Distinct parts strung together for one call of the tokenizer.
STRUNG = 1000
# The same for parts whose ids are kept: byte-level BPE is quicker on shorter strings.
STRUNG_KNOWN = 100
# Bytes of parts whose ids are kept.
KNOWN_BYTES = 8 << 20
# Bytes that may begin a white-space or control character in UTF-8.
MAY_BE_SPACE = np.zeros(256, bool)
MAY_BE_SPACE[[*range(0x21), 0x7F, 0xC2, 0xE1, 0xE2, 0xE3]] = True
LETTER = np.zeros(256, bool)
LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = True
# What ends a word; an apostrophe may belong to it.
SIGNS = b'\n!"#$%&()*+,-./:;<=>?@[\\]^`{|}~'


def before_last_space(data: np.ndarray) -> np.ndarray:
    """For byte-level BPE, which leaves the last space of a run to the next word."""
    return (data[1:-1] == 0x20) & ~MAY_BE_SPACE[data[2:]]


def before_words_and_signs(whole: bytes) -> Callable[[np.ndarray], np.ndarray]:
    """For byte-level BPE: cuts before the last space of a run, and between a letter and a sign.

    Signs in ``whole``, the bytes of tokens that are looked for in the text before it is split, make no cut.
    """
    sign = np.zeros(256, bool)
    sign[[x for x in SIGNS if x not in whole]] = True
    return lambda data: before_last_space(data) | (LETTER[data[:-2]] & sign[data[1:-1]])


def before_spaces(data: np.ndarray) -> np.ndarray:
    """For SentencePiece, whose pieces may hold a run of spaces or the marker for one (which ends in 0x81)."""
    return (data[1:-1] == 0x20) & (data[:-2] != 0x20) & (data[:-2] != 0x81)


def segments(column: pa.Array, cuts: Callable[[np.ndarray], np.ndarray]) -> tuple[pa.Array, np.ndarray]:
    """The parts of all texts in order, and for each text the number of its first part (and a last bound).

    ``cuts`` tells for each byte but the first and the last whether a part begins there.
    """
    data, bounds = texts_of(column)
    cut = np.zeros(len(data) + 1, bool)
    if len(data) > 2:
        cut[1:-2] = cuts(data)
    cut[bounds] = True
    at = np.flatnonzero(cut)
    parts = pa.LargeStringArray.from_buffers(len(at) - 1, pa.py_buffer(at.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(data)))
    return parts, np.searchsorted(at, bounds)


def distinct_ids(parts: pa.Array, encode: Callable[[list[str]], list[np.ndarray]], sizes: np.ndarray, many: int = STRUNG) -> tuple[np.ndarray, np.ndarray]:
    """The ids of every part in one array, and the bounds of the parts in it.

    Parts with one space before and none after them are strung together for
    the tokenizer, ``many`` to a string; ``sizes``, the bytes that each id spells, tells where a part's
    ids end. If the bytes don't add up each part is encoded by itself.
    """
    data, bounds = texts_of(parts)
    spaced = np.zeros(len(parts), bool)
    full = np.flatnonzero(np.diff(bounds) > 1)
    first, last = bounds[full], bounds[full + 1] - 1
    spaced[full] = (data[first] == 0x20) & ~MAY_BE_SPACE[data[first + 1]] & (data[last] > 0x20) & (data[last] != 0x81)
    order = np.concatenate([np.flatnonzero(spaced), np.flatnonzero(~spaced)])
    strung, ends = texts_of(parts.take(pa.array(order)))
    cuts = np.unique(np.append(np.arange(0, spaced.sum(), many), np.arange(spaced.sum(), len(parts) + 1)))
    whole = strung.tobytes()
    found = encode([whole[a:b].decode() for a, b in zip(ends[cuts[:-1]], ends[cuts[1:]], strict=True)])
    ids = np.concatenate([*found, np.zeros(0, np.int32)]).astype(np.int32)
    spelled = np.append(0, np.cumsum(sizes[ids]))
    at = np.searchsorted(spelled, ends)
    if spelled[-1] != ends[-1] or (spelled[at] != ends).any():
        found = encode(parts.to_pylist())
        return np.concatenate([*found, np.zeros(0, np.int32)]).astype(np.int32), np.append(0, np.cumsum([len(x) for x in found]))
    counts = np.empty(len(parts), np.int64)
    counts[order] = np.diff(at)
    bounds = np.append(0, np.cumsum(counts))
    return ids[spread(at[:-1][np.argsort(order)], counts)], bounds


def spread(first: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The places ``first[i]``, ``first[i] + 1``, ... of each run, one run after the other."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(first - ends + counts, counts)


class Known(NamedTuple):
    """Distinct parts; ``ids[bounds[i]:bounds[i + 1]]`` are the ids of part i."""

    parts: pa.Array
    ids: np.ndarray
    bounds: np.ndarray


NONE_KNOWN = Known(pa.array([], pa.large_string()), np.zeros(0, np.int32), np.zeros(1, np.int64))


class KnownParts:
    """Gives the ids of parts, and keeps them so that each part is encoded once.

    Beyond ``KNOWN_BYTES`` of parts all but those known at first are forgotten, which bounds the memory.
    """

    def __init__(self, encode: Callable[[list[str]], list[np.ndarray]], sizes: np.ndarray, first: Known = NONE_KNOWN):
        self.encode, self.sizes, self.first = encode, sizes, first
        self.forget()

    def forget(self) -> None:
        self.parts, self.ids, self.bounds = self.first

    def earliest(self) -> Known:
        """The parts met first, up to half of ``KNOWN_BYTES``: what another ``KnownParts`` may know at first."""
        used = texts_of(self.parts).bounds + 8 * np.arange(len(self.parts) + 1)
        n = int(np.searchsorted(used, KNOWN_BYTES // 2, "right")) - 1
        return Known(self.parts.take(pa.array(np.arange(n))), self.ids[: self.bounds[n]], self.bounds[: n + 1])

    def places(self, parts: pa.Array) -> np.ndarray:
        """Where each of these distinct parts stands in ``bounds``."""
        if self.parts.nbytes > KNOWN_BYTES:
            self.forget()
        found = pc.index_in(parts, value_set=self.parts)
        if found.null_count:
            new = parts.filter(found.is_null())
            ids, bounds = distinct_ids(new, self.encode, self.sizes, STRUNG_KNOWN)
            found = pc.fill_null(found, -1).to_numpy().copy()
            found[found < 0] = len(self.parts) + np.arange(len(new))
            self.parts = pa.concat_arrays([self.parts, new])
            self.bounds = np.append(self.bounds, len(self.ids) + bounds[1:])
            self.ids = np.append(self.ids, ids)
        return np.asarray(found)


def encoded(column: pa.Array, known: KnownParts, cuts: Callable[[np.ndarray], np.ndarray] = before_last_space) -> Iterator[np.ndarray]:
    """The ids of each text (null: none)."""
    parts, first = segments(column, cuts)
    distinct = parts.dictionary_encode()
    index = known.places(distinct.dictionary)[distinct.indices.to_numpy()]
    counts = np.diff(known.bounds)[index]
    all_ids, ends = known.ids[spread(known.bounds[index], counts)], np.append(0, np.cumsum(counts))
    for a, b in zip(ends[first[:-1]], ends[first[1:]], strict=True):
        yield all_ids[a:b]
