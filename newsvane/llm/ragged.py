"""Index arithmetic for ragged arrays: variable-length segments stored contiguously in a flat array."""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np

# Intermediate arrays are many times larger than the input text and should fit in the CPU cache.
CHUNK_SIZE = 1 << 18


def chunk_slices(sizes: np.ndarray, chunk_size: int = CHUNK_SIZE) -> Iterator[slice]:
    """Group consecutive items into slices whose sizes total about ``chunk_size``, never splitting an item."""
    chunk_starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // chunk_size, prepend=-1)
    )
    return (
        slice(start, stop)
        for start, stop in pairwise([*chunk_starts.tolist(), len(sizes)])
    )


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)
