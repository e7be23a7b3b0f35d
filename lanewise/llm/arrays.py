"""Small NumPy and Arrow building blocks for the work inside tasks."""

import numpy as np
import pyarrow as pa

# Odd 64-bit multipliers with well-spread bits: the golden ratio and the two of SplitMix64.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

SPANS_TYPE = "array<struct<start: long, end: long>>"


def mix64(values: np.ndarray) -> np.ndarray:
    """Spread every bit of each unsigned 64-bit value over all of its bits, in place."""
    for multiplier in _MIX_MULTIPLIERS:
        values ^= values >> 31
        values *= multiplier
    values ^= values >> 31
    return values


def sliding_uint64(data: bytes) -> np.ndarray:
    """For each position, the eight bytes from there as one number; zeros follow the end."""
    return np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive pieces of these lengths start, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(bounds: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """For each position, the number of the piece between two ``bounds`` that holds it."""
    return np.searchsorted(bounds, positions, "right") - 1


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """``start, start + 1, ...`` for each start and length, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of the whole numbers or flags between each two ``bounds``."""
    return np.diff(lengths_to_offsets(values)[bounds])


def sort_segments(values: np.ndarray, bounds: np.ndarray) -> None:
    """Sort the values between each two ``bounds``, in place."""
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        values[start:end].sort()


def run_start_mask(values: np.ndarray, bounds: np.ndarray | None = None) -> np.ndarray:
    """Flags the values that differ from the one before, or that stand at one of the ``bounds``."""
    heads = np.ones(len(values) + 1, bool)
    heads[1:-1] = values[1:] != values[:-1]
    if bounds is not None:
        heads[bounds] = True
    return heads[:-1]


def find_true_runs(
    flags: np.ndarray, bounds: np.ndarray | None = None
) -> tuple[np.ndarray, ...]:
    """The starts and ends of the maximal runs of set flags that cross none of the ``bounds``."""
    edges = np.flatnonzero(np.diff(flags, prepend=False, append=False))
    if bounds is not None:
        inner = np.unique(bounds[(bounds > 0) & (bounds < len(flags))])
        crossed = inner[flags[inner - 1] & flags[inner]]
        edges = np.sort(np.concatenate([edges, crossed, crossed]))
    return edges[::2].copy(), edges[1::2].copy()


def merge_spans(
    starts: np.ndarray, ends: np.ndarray, groups: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unite neighbours of one group that touch or overlap. Starts and ends rise within a group."""
    first = run_start_mask(groups)
    first[1:] |= starts[1:] > ends[:-1]
    return starts[first], ends[np.roll(first, -1)], groups[first]


def spans_to_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Flags the positions below ``size`` that lie in one of the rising, disjoint spans."""
    edges = np.concatenate([[0], np.column_stack([starts, ends]).ravel(), [size]])
    return np.repeat(np.arange(len(edges) - 1) % 2 == 1, np.diff(edges))


def to_span_lists(starts: np.ndarray, ends: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Rising spans as one list of :data:`SPANS` per piece, counted from the start of the piece."""
    origin = bounds[segment_ids(bounds, starts)]
    spans = pa.StructArray.from_arrays(
        [starts - origin, ends - origin], ["start", "end"]
    )
    return list_column(spans, np.searchsorted(starts, bounds))


def list_column(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    """The values between each two ``bounds`` as one list."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def binary_column(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The values between each two ``bounds`` as one string of bytes, without a copy."""
    buffers = [
        None,
        pa.py_buffer(bounds.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def flatten_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[bytes, np.ndarray]:
    """All bytes of a string or binary column, and the bounds of its values. Nulls are empty."""
    values = column.cast(pa.large_binary()).fill_null(b"")
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return data[bounds[0] : bounds[-1]].to_pybytes(), bounds - bounds[0]
