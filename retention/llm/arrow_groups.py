"""Groups of a key-sorted partition, streamed through Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Tables that never split a group, from batches sorted by the long column ``key``; only one group can wait."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch[key].to_numpy()
        last = int(np.searchsorted(keys, keys[-1]))
        if last or waiting and waiting[-1][key][-1].as_py() != keys[0]:
            head = [*waiting, batch.slice(0, last)] if last else waiting
            yield pa.Table.from_batches(head)
            waiting = []
        waiting.append(batch.slice(last))
    if waiting:
        yield pa.Table.from_batches(waiting)


def bounds(keys: np.ndarray) -> np.ndarray:
    """Where each group of a sorted key starts, and the number of rows."""
    return np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]]) if len(keys) else np.zeros(1, int)
