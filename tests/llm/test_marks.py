"""How marks are dealt out between tasks."""

from __future__ import annotations

import time

import numpy as np
import pyarrow as pa

from wattcast.llm.marks import Packed, dealt, sent_back
from wattcast.llm.passages import by_marks


def test_answers_go_to_their_documents_only():
    """A bucket of no document would get rows from every task, and grow with their number."""
    rows = Packed(np.full(3, -1, np.int32), np.array([7, 8, 9]), np.array([2, 1, 1], np.int32), np.arange(4, dtype=np.uint32))
    batch = sent_back(rows, np.array([-3, -1, -3]))
    assert batch["bucket"].to_pylist() == [-3, -1]
    assert [np.frombuffer(x, np.int64).tolist() for x in batch["keys"].to_pylist()] == [[7, 9], [8]]
    assert [np.frombuffer(x, np.uint32).tolist() for x in batch["marks"].to_pylist()] == [[0, 1, 3], [2]]


def test_dealing_does_not_take_rows_times_buckets():
    """Passing over all rows for each bucket would take minutes here."""
    n, buckets = 400_000, 4000
    rng = np.random.default_rng(0)
    rows = Packed(np.ones(n, np.int32), np.arange(n), np.ones(n, np.int32), np.arange(n, dtype=np.uint32))
    home, bucket = rng.integers(0, buckets, n), rng.integers(0, buckets, n)
    began = time.process_time()
    found = dict(dealt(rows, home, bucket))
    assert time.process_time() - began < 5
    for b in (0, buckets - 1):
        assert found[b].marks.tolist() == np.flatnonzero(bucket == b).tolist()
        assert found[b].keys.tolist() == np.flatnonzero((bucket == b) | (home == b)).tolist()
        assert found[b].keys[found[b].totals >= 0].tolist() == np.flatnonzero(home == b).tolist()
    none = np.zeros(0, np.int64)
    assert not list(dealt(Packed(none, none, none, none), none, none))


def test_much_text_in_a_group_is_compared_in_parts():
    """Marks stay whole, and no part has more than the limit and one mark."""
    mark = np.random.default_rng(1).integers(0, 40, 500)
    table = pa.table({"mark": mark, "start": np.zeros(500, np.int64), "stop": np.full(500, 51), "row": np.arange(500)})
    parts = list(by_marks(table, 2000))
    most = 100 * np.bincount(mark).max()
    assert all(100 * len(x) <= 2000 + most for x in parts)
    assert sum(len(set(x["mark"].to_pylist())) for x in parts) == len(set(mark))
    assert sorted(k for x in parts for k in x["row"].to_pylist()) == list(range(500))
