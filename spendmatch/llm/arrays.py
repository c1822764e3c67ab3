"""NumPy and Arrow helpers for code that runs on executors."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def owners(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each position."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the indices of the given ranges into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield chunks of whole rows with about ``target_bytes`` bytes of ``text``, to keep intermediate arrays small."""
    for batch in batches:
        starts = lengths_to_offsets(pc.binary_length(batch["text"]).to_numpy())[:-1]
        boundaries = [
            *np.flatnonzero(run_start_mask(starts // target_bytes)),
            batch.num_rows,
        ]
        yield from (
            batch.slice(start, stop - start) for start, stop in pairwise(boundaries)
        )


def iter_bucket_chunks(
    batches: Iterable[pa.RecordBatch], target_rows: int
) -> Iterator[pa.RecordBatch]:
    """Yield chunks of about ``target_rows`` rows without splitting a bucket. Input must be sorted by ``bucket``."""
    buffer = None
    for batch in batches:
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        bucket_starts = np.flatnonzero(run_start_mask(buffer["bucket"].to_numpy()))
        boundaries = bucket_starts[run_start_mask(bucket_starts // target_rows)]
        yield from (
            buffer.slice(start, stop - start) for start, stop in pairwise(boundaries)
        )
        buffer = buffer.slice(boundaries.max(initial=0))
    if buffer is not None and buffer.num_rows:
        yield buffer
