"""Sorted partitions read one group at a time, for work that numpy does on small groups."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def whole_groups(batches: Iterator[pa.RecordBatch], *keys: str) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables that end where a group of equal integer ``keys`` ends, and the group bounds in each.

    The partition must be sorted by ``keys``.  Only the unfinished last group waits in memory.
    """
    held: list[pa.RecordBatch] = []
    for batch in _and_end(batches):
        if batch is not None:
            if not batch.num_rows:
                continue
            held.append(batch)
            last = [batch[k][-1] for k in keys]
            if [held[0][k][0] for k in keys] == last:
                continue
        if not held:
            return
        table = pa.Table.from_batches(held).combine_chunks()
        columns = [table[k].to_numpy() for k in keys]
        changes = np.flatnonzero(np.any([c[1:] != c[:-1] for c in columns], axis=0)) + 1
        if batch is None:
            yield table, np.r_[0, changes, table.num_rows]
            return
        yield table.slice(0, changes[-1]), np.r_[0, changes]
        held = table.slice(changes[-1]).to_batches()


def _and_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None
