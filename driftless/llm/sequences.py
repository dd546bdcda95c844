"""Step through many sequences of different lengths at once, for chain models over NumPy arrays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Taking texts apart needs many times their size, so no more bytes than this are handled at once,
# unless a single text has more.
BYTES_AT_ONCE = 1 << 22


def in_parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The rows of a batch in parts of bounded size, by their column ``text``."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False) + 1, dtype=np.int64)
    start = done = 0
    while start < len(ends):
        stop = max(start + 1, int(np.searchsorted(ends, done + BYTES_AT_ONCE, side="right")))
        yield batch.slice(start, stop - start)
        start, done = stop, int(ends[stop - 1])


class Steps:
    """The elements of concatenated sequences in order of their place in the sequence.

    ``order`` permutes the elements so that all first ones come first, then all second ones, and so
    on, longer sequences ahead of shorter ones; ``spans`` are the steps' ranges in that order. The
    sequences that go on at a step are the first ones of the step before."""

    def __init__(self, lengths: np.ndarray):
        lengths = np.asarray(lengths, np.int64)
        by_length = np.argsort(-lengths, kind="stable")
        rank = np.empty(len(lengths), np.int64)
        rank[by_length] = np.arange(len(lengths))
        place = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        active = np.bincount(place, minlength=1)  # sequences at each step
        bounds = np.concatenate(([0], np.cumsum(active)))
        self.order = np.empty(len(place), np.int64)
        self.order[bounds[place] + np.repeat(rank, lengths)] = np.arange(len(place))
        self.spans = [(a, b) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()) if b > a]

    def pairs(self) -> Iterator[tuple[slice, slice]]:
        """For every step but the first: the elements there, and those just before them."""
        for (a, _), (b, end) in zip(self.spans, self.spans[1:]):
            yield slice(b, end), slice(a, a + end - b)

    def restore(self, values: np.ndarray) -> np.ndarray:
        """Values in step order, back in the order of the sequences."""
        out = np.empty_like(values)
        out[self.order] = values
        return out


def sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The sum of ``values`` over each run of the given lengths, which may be 0."""
    running = np.concatenate((np.zeros((1, *values.shape[1:]), np.float64), np.cumsum(values, axis=0, dtype=np.float64)))
    ends = np.cumsum(lengths)
    return running[ends] - running[ends - lengths]
