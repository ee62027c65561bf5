"""NumPy helpers for ragged arrays: many short segments concatenated into one flat array.

``offsets`` always holds the start offset of each segment, followed by the total length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to offsets."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in all columns. Columns must be non-empty."""
    is_boundary = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.concatenate(([0], np.flatnonzero(is_boundary) + 1, [len(columns[0])]))


def chunk_slices(offsets: np.ndarray, max_size: int) -> Iterator[slice]:
    """Group segments into chunks of at most ``max_size`` elements. An oversized segment gets its own chunk."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit values with the bijective SplitMix64 finaliser."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of an Arrow string or binary array, which must not contain nulls."""
    large_binary = values.cast(pa.large_binary())
    _, offsets_buffer, data = large_binary.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(large_binary) + 1, 8 * large_binary.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert segments to an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap byte segments in an Arrow binary array without copying the data."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def pack_varints(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Varint-encode each segment of non-negative integers as one binary (7 bits per byte) to reduce shuffle size."""
    widths = np.ones(len(values), np.uint8)
    for bits in range(7, int(values.max(initial=0)).bit_length(), 7):
        widths += values >= 1 << bits
    byte_offsets = lengths_to_offsets(widths)
    data = np.empty(byte_offsets[-1], np.uint8)
    positions = byte_offsets[:-1]
    while len(values):
        data[positions] = values.astype(np.uint8) | 0x80
        remaining = np.flatnonzero(values >= 0x80)
        values = values[remaining] >> 7
        positions = positions[remaining] + 1
    data[byte_offsets[1:] - 1] &= 0x7F
    return to_binary_array(data, byte_offsets[offsets])


def unpack_varints(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of ``pack_varints`` back into values and offsets."""
    data, byte_offsets = to_byte_buffer(packed)
    end_positions = np.flatnonzero(data < 0x80)
    values = data[end_positions].astype(np.int64)
    widths = np.diff(end_positions, prepend=-1)
    for bytes_from_end in range(1, widths.max(initial=1)):
        remaining = np.flatnonzero(widths > bytes_from_end)
        values[remaining] = (
            values[remaining] << 7
            | data[end_positions[remaining] - bytes_from_end] & 0x7F
        )
    return values, np.searchsorted(end_positions, byte_offsets)
