"""Suffix arrays by difference-cover sampling, in numpy.

Two thirds of the suffixes are sorted by their first three characters and
named in that order. Where names repeat, the string of names is sorted in the
same way. The remaining suffixes follow from their first character and the
rank of the next, and are merged in.
"""

from __future__ import annotations

import numpy as np


def joined_keys(*columns: np.ndarray) -> np.ndarray:
    """One whole number for each row, in the lexicographic order of the columns (all at least 0)."""
    keys, size = columns[0].astype(np.int64), int(columns[0].max(initial=0)) + 1
    for column in columns[1:]:
        width = int(column.max(initial=0)) + 1
        if size * width >= 1 << 62:
            _, keys = np.unique(keys, return_inverse=True)
            size = int(keys.max(initial=0)) + 1
        keys, size = keys * width + column, size * width
    return keys


def suffix_array(text: np.ndarray) -> np.ndarray:
    """The starts of all suffixes of ``text`` (whole numbers above 0) in lexicographic order."""
    n = len(text)
    if n < 4:
        return np.array(sorted(range(n), key=lambda i: text[i:].tolist()), np.int64)
    padded = np.append(text, [0, 0, 0]).astype(np.int64)
    # A sample at the very end keeps the two thirds apart when names are joined.
    ones, twos = np.arange(1, n + (n % 3 == 1), 3), np.arange(2, n, 3)
    sample = np.concatenate([ones, twos])
    _, names = np.unique(joined_keys(padded[sample], padded[sample + 1], padded[np.minimum(sample + 2, n + 2)]), return_inverse=True)
    order = np.argsort(names) if names.max() + 1 == len(names) else suffix_array(names + 1)
    rank = np.zeros(n + 3, np.int64)
    rank[sample[order]] = np.arange(1, len(sample) + 1)
    ordered = sample[order]
    ordered = ordered[ordered < n]

    rest = np.arange(0, n, 3)
    rest = rest[np.argsort(joined_keys(padded[rest], rank[rest + 1]))]
    one, two = ordered[ordered % 3 == 1], ordered[ordered % 3 == 2]
    # How many suffixes of either sample class come before each of the rest.
    keys = joined_keys(np.append(padded[one], padded[rest]), np.append(rank[one + 1], rank[rest + 1]))
    before = np.searchsorted(keys[: len(one)], keys[len(one) :])
    both = np.append(two, rest)
    keys = joined_keys(padded[both], padded[both + 1], rank[both + 2])
    before += np.searchsorted(keys[: len(two)], keys[len(two) :])
    place = before + np.arange(len(rest))
    result = np.empty(n, np.int64)
    free = np.ones(n, bool)
    result[place], free[place] = rest, False
    result[free] = ordered
    return result
