"""Executor-side helpers for ragged arrays, stored as flat NumPy values plus row offsets."""

from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Intermediate arrays use roughly 20 times as much memory as the input text.
SHARD_BYTES = 4 << 20


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = SHARD_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield slices with at most ``limit`` bytes or elements in ``column``, or one oversized row."""
    for batch in batches:
        values = batch.column(column)
        length_fn = (
            pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
        )
        offsets = lengths_to_offsets(length_fn(values).fill_null(0).to_numpy())
        start = 0
        while start < len(batch):
            end = max(
                start + 1, np.searchsorted(offsets, offsets[start] + limit, "right") - 1
            )
            yield batch.slice(start, end - start)
            start = end


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert row lengths to offsets, so that row ``i`` spans ``offsets[i]:offsets[i + 1]``."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:], dtype=np.int64)
    return offsets


def find_row_indices(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the row index for each position in the flat array."""
    return np.searchsorted(offsets, positions, "right") - 1


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    positions = np.repeat(starts - offsets[:-1], lengths)
    positions += np.arange(offsets[-1])
    return positions


def range_coverage_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of length ``size`` marking positions in any range. Ranges may overlap."""
    deltas = np.zeros(size + 1, np.int32)
    np.add.at(deltas, starts, np.int32(1))
    np.add.at(deltas, ends, np.int32(-1))
    return np.cumsum(deltas[:-1], dtype=np.int32) > 0


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of equal values."""
    return np.append(np.flatnonzero(run_start_mask(values)), len(values))


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit values with the SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def flatten_text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets, treating nulls as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(
    data: np.ndarray | bytes, offsets: np.ndarray
) -> pa.LargeBinaryArray:
    """Build a zero-copy Arrow binary array. Inverse of ``flatten_text_bytes``."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_list_array(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return flat values and offsets, treating nulls as empty. Inverse of ``to_list_array``."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return lists.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(lengths)


def to_python_strings(texts: pa.Array) -> list[str]:
    """Decode to Python strings, treating nulls as empty and replacing invalid UTF-8 with U+FFFD."""
    values = texts.cast(pa.large_binary()).fill_null(b"").to_numpy(zero_copy_only=False)
    return [value.decode(errors="replace") for value in values]


def flatten_token_ids(sequences: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """Flatten token ID sequences into 32-bit values and their offsets."""
    offsets = lengths_to_offsets([len(sequence) for sequence in sequences])
    return np.fromiter(chain.from_iterable(sequences), np.int32, offsets[-1]), offsets
