"""Whole groups from a sorted stream of Arrow batches, inside a task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def _borders(rows: pa.Table, columns: list[str]) -> np.ndarray:
    """Places where a value of ``columns`` differs from the row before."""
    changed = np.zeros(max(len(rows) - 1, 0), bool)
    for values in (rows[c].to_numpy() for c in columns):
        changed |= values[1:] != values[:-1]
    return np.flatnonzero(changed) + 1


def whole_groups(batches: Iterator[pa.RecordBatch], columns: list[str]) -> Iterator[tuple[pa.Table, list[int]]]:
    """Cuts a stream that is sorted by ``columns`` (numbers, never null) where a group ends.

    Gives tables of one or more groups, each whole, and the groups' bounds within the table.
    Only the last group seen is kept back, so memory follows the largest group and batch.
    """
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        # The last held row shows whether its group goes on.
        seam = pa.Table.from_batches([*(held[-1:] and [held[-1].slice(len(held[-1]) - 1)]), batch])
        borders = _borders(seam, columns) - bool(held)
        if len(borders):
            done = pa.Table.from_batches([*held, batch.slice(0, borders[-1])])
            yield done, [0, *_borders(done, columns).tolist(), len(done)]
            held = [batch.slice(borders[-1])]
        else:
            held.append(batch)
    if held:
        rest = pa.Table.from_batches(held)
        yield rest, [0, *_borders(rest, columns).tolist(), len(rest)]
