"""Arrow batches in parts, for Python steps whose objects take far more memory than the rows."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa


def in_slices(batches: Iterable[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``, without copying them."""
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield batch.slice(start, rows)
