"""NumPy helpers for ragged arrays, such as the bytes or words of a batch of texts."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# The odd multipliers of the SplitMix64 finalizer.
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


@dataclass(frozen=True)
class Ragged:
    """Variable-length rows stored in a flat array: row i is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> "Ragged":
        return cls(values, lengths_to_offsets(lengths))

    @classmethod
    def of_bytes(cls, column: pa.Array) -> "Ragged":
        """Build a ragged byte array from a binary column without nulls."""
        if len(column) == 0:
            return cls.of_lengths(np.empty(0, np.uint8), [])
        column = column.cast(pa.large_binary())
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, column.offset + len(column) + 1)[
            column.offset :
        ]
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @classmethod
    def of_lists(cls, column: pa.Array | pa.ChunkedArray) -> "Ragged":
        """Build a ragged array from a numeric list column, treating null lists as empty."""
        lengths = pc.list_value_length(column).fill_null(0)
        return cls.of_lengths(np.asarray(pc.list_flatten(column)), np.asarray(lengths))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    def __iter__(self):
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def places(self) -> np.ndarray:
        """Return the position of each value within its row."""
        return concat_ranges(0, self.lengths)

    def take(self, row_indices: np.ndarray) -> "Ragged":
        starts = self.offsets[row_indices]
        lengths = self.offsets[1:][row_indices] - starts
        return Ragged.of_lengths(self.values[concat_ranges(starts, lengths)], lengths)

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter the values with a boolean mask, keeping all rows."""
        return Ragged(self.values[mask], lengths_to_offsets(mask)[self.offsets])

    def look_up(self, table: np.ndarray) -> "Ragged":
        return Ragged(table[self.values], self.offsets)

    def append(self, value: int, times: int = 1) -> "Ragged":
        """Return a new array with `times` copies of `value` appended to each row."""
        values = np.insert(self.values, np.repeat(self.offsets[1:], times), value)
        return Ragged.of_lengths(values, self.lengths + times)

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Sum the per-value `weights` within each row."""
        return np.bincount(self.owners(), weights, len(self))

    def to_lists(self) -> pa.Array:
        return pa.LargeListArray.from_arrays(self.offsets, self.values)

    def to_binary(self) -> pa.Array:
        """Return an Arrow binary array containing the raw bytes of each row."""
        buffers = [
            None,
            pa.py_buffer(self.offsets * self.values.itemsize),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)


def to_code_points(texts: pa.Array) -> Ragged:
    """Convert a string column without nulls to a ragged array of Unicode code points."""
    utf32_bytes = Ragged.of_bytes(texts).values.tobytes().decode().encode("utf-32-le")
    return Ragged.of_lengths(
        np.frombuffer(utf32_bytes, np.int32), np.asarray(pc.utf8_length(texts))
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the cumulative sum of the lengths with a leading zero."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def changes(*columns: np.ndarray) -> np.ndarray:
    """Return a mask selecting the first row and each row that differs from the previous one in any column."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return changed


def slice_by_weight(weights: np.ndarray, limit: int) -> list[slice]:
    """Partition items into consecutive slices. Each slice's weight, excluding its last item, is below `limit`."""
    starts = np.flatnonzero(changes(lengths_to_offsets(weights)[:-1] // limit))
    return [
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(weights)])
    ]


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans, sorted by start. Return each group's first span index and end offset."""
    is_group_start = np.ones(len(starts), bool)
    is_group_start[1:] = starts[1:] > np.maximum.accumulate(ends)[:-1]
    first_indices = np.flatnonzero(is_group_start)
    return first_indices, np.maximum.reduceat(ends, first_indices)


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit values in place, so that every bit depends on all others."""
    for multiplier in _MULTIPLIERS:
        values *= multiplier
        values ^= values >> np.uint64(31)
    return values


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a signed 64-bit hash of each byte span."""
    spans = map(data.tobytes().__getitem__, map(slice, starts.tolist(), ends.tolist()))
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, spans), np.uint64, len(starts)
    ).view(np.int64)
