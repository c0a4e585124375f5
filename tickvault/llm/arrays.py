"""Numpy views of Arrow columns, so that a task works on a whole batch of rows at a time."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa


@dataclass(frozen=True)
class RaggedArray:
    """Rows of different lengths: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``, and the offsets start at 0."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: Sequence[int]) -> Self:
        return cls(values, np.concatenate(([0], np.cumsum(lengths, dtype=np.int64))))

    @classmethod
    def of_bytes(cls, column: pa.Array, dtype: np.typing.DTypeLike = np.uint8) -> Self:
        """The bytes of a string or binary column without nulls, read as ``dtype`` and not copied."""
        column = column.cast(pa.large_binary())
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            column.offset : column.offset + len(column) + 1
        ]
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @classmethod
    def of_lists(cls, column: pa.Array, null: int = 0) -> Self:
        """A column of lists of numbers. A null list is empty, and a null number becomes ``null``."""
        values = column.flatten()
        lengths = column.value_lengths().fill_null(0)
        return cls.of_lengths(
            (values.fill_null(null) if values.null_count else values).to_numpy(),
            lengths.to_numpy(),
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def row_numbers(self) -> np.ndarray:
        """The row that each value belongs to."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def sums(self, amounts: np.ndarray) -> np.ndarray:
        """Add up, row by row, one amount per value. An empty row gives 0."""
        totals = np.zeros(len(self), np.result_type(amounts.dtype, np.int64))
        filled = self.lengths > 0
        totals[filled] = np.add.reduceat(
            amounts, self.offsets[:-1][filled], dtype=totals.dtype
        )
        return totals

    def where(self, wanted: np.ndarray) -> Self:
        """The same rows with only the wanted values."""
        return self.of_lengths(self.values[wanted], self.sums(wanted))

    def take(self, rows: np.ndarray | pa.Array) -> Self:
        return self.of_bytes(self.to_binary().take(rows), self.values.dtype)

    def to_binary(self) -> pa.Array:
        buffers = [
            None,
            pa.py_buffer(self.offsets * self.values.itemsize),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def to_lists(self, dtype: np.typing.DTypeLike) -> pa.Array:
        return pa.ListArray.from_arrays(
            self.offsets.astype(np.int32), self.values.astype(dtype, copy=False)
        )


def splitmix64(keys: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit keys one to one (SplitMix64). All randomness in tasks comes from here, so retries agree."""
    keys = keys + np.uint64(0x9E3779B97F4A7C15)
    keys ^= keys >> 30
    keys *= np.uint64(0xBF58476D1CE4E5B9)
    keys ^= keys >> 27
    keys *= np.uint64(0x94D049BB133111EB)
    keys ^= keys >> 31
    return keys


def uniform(hashes: np.ndarray) -> np.ndarray:
    """Map 64-bit hashes to numbers strictly between 0 and 1."""
    return ((hashes >> 12).view(np.int64) + 0.5) / 2**52


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Whether each position is the first or differs from the one before it in any of the columns."""
    starts = np.zeros(len(columns[0]), bool)
    starts[:1] = True
    for column in columns:
        starts[1:] |= column[1:] != column[:-1]
    return starts


def positions_in_runs(starts: np.ndarray) -> np.ndarray:
    """Count from 0 within each run that ``starts`` marks."""
    places = np.arange(len(starts))
    return places - np.maximum.accumulate(places * starts)
