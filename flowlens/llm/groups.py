"""Streaming over the groups of a partition that Spark has sorted by a key."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

#: Rows gathered before they are handled together.
TARGET_ROWS = 200_000


def whole_groups(batches: Iterable[pa.RecordBatch], keys: list[str],
                 target_rows: int = TARGET_ROWS) -> Iterator[pa.Table]:
    """Tables of whole groups from batches sorted by ``keys``.

    Only the rows of the group still open are carried over, so memory follows
    the largest group, not the partition.
    """
    held: list[pa.RecordBatch] = []
    rows = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        rows += batch.num_rows
        if rows < target_rows:
            continue
        table = pa.Table.from_batches(held).combine_chunks()
        open_rows = np.ones(table.num_rows, dtype=bool)
        for key in keys:
            values = table[key].to_numpy()
            open_rows &= values == values[-1]
        cut = int(np.flatnonzero(~open_rows)[-1]) + 1 if not open_rows.all() else 0
        if cut:
            yield table.slice(0, cut)
        held = table.slice(cut).combine_chunks().to_batches()
        rows = table.num_rows - cut
    if held:
        yield pa.Table.from_batches(held).combine_chunks()
