"""Arrow batches of texts, cut so that one Python step never holds more than a few megabytes."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 4 << 20


def text_blocks(
    batches: Iterable[pa.RecordBatch], text_col: str, max_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Slices of the batches whose texts add up to at most ``max_bytes``, or one row if it is longer."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(text_col)), 0).to_numpy(zero_copy_only=False)
        start, held = 0, 0
        for row, length in enumerate(lengths.tolist()):
            if row > start and held + length > max_bytes:
                yield batch.slice(start, row - start)
                start, held = row, 0
            held += length
        if start < batch.num_rows:
            yield batch.slice(start)


def texts_of(batch: pa.RecordBatch, text_col: str) -> list[str]:
    """The texts of a batch; null counts as empty."""
    return [text or "" for text in batch.column(text_col).to_pylist()]


def with_columns(batch: pa.RecordBatch, keep: list[str], **columns: np.ndarray | pa.Array) -> pa.RecordBatch:
    """The kept columns of a batch and new ones beside them."""
    arrays = [batch.column(name) for name in keep]
    return pa.RecordBatch.from_arrays([*arrays, *(pa.array(c) for c in columns.values())], [*keep, *columns])
