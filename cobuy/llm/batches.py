"""Arrow batches in pieces, so that a task's Python side holds few texts at a time."""

from typing import Iterator

import pyarrow as pa

ROWS = 500


def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in order, ``ROWS`` at most at a time; nothing is copied."""
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS):
            yield batch.slice(start, ROWS)
