"""Exact substring deduplication across documents using suffix arrays.

The arrays are built by bucket-pointer refinement (Schürmann and Stoye, 2007). Spark partitions
excerpts by anchor, so identical substrings end up adjacent in the same suffix array.
"""

import math
from collections.abc import Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, substring, when, xxhash64

from lanewise.llm.arrays import (
    SPANS_TYPE,
    binary_column,
    flatten_bytes,
    merge_spans,
    sliding_uint64,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    spans_to_mask,
    to_span_lists,
)
from lanewise.llm.blocks import BLOCK_BYTES, DocumentBlocks
from lanewise.llm.carrying import PAYLOAD_COLUMNS, packed, unpack_payload
from lanewise.llm.excerpts import (
    MARKS_SCHEMA,
    SymbolSequence,
    WindowConfig,
    as_marks,
    covered_spans,
    mark_repeats,
)
from lanewise.llm.staging import store
from lanewise.llm.tasks import Columns, map_groups

MIN_BYTES = 50
EXCERPTS_PER_ARRAY = 40_000

_UINT64_BYTES = 8
_SUFFIXES_PER_STEP = 1 << 14


def remove_repeated_bytes(
    documents: DataFrame,
    min_bytes: int = MIN_BYTES,
    whole_characters: bool = False,
    keep: Sequence[str] = ("doc_id",),
    excerpts_per_array: int = EXCERPTS_PER_ARRAY,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove substrings of at least ``min_bytes`` that also occur under a lower ``doc_id``.

    Matching uses the UTF-8 bytes of the original texts, before any removal. Returns the ``keep``
    columns, then ``n_bytes``, ``n_removed``, the maximal removed ``spans`` and the remaining
    bytes, ``kept``. With ``whole_characters``, a character is removed if any of its bytes is, so
    ``kept`` stays valid UTF-8.

    Null text is treated as empty. Rows with the same ID are not deduplicated against each other,
    and null IDs sort last. Other columns are ignored, and empty input returns no rows.
    ``excerpts_per_array`` and ``block_bytes`` limit task memory and do not affect the result.
    """
    if min_bytes < _UINT64_BYTES:
        raise ValueError(f"min_bytes must be at least {_UINT64_BYTES}")
    windows = WindowConfig(
        _read_bytes,
        min_bytes,
        max(min_bytes // 2, _UINT64_BYTES),
        within_document=False,
    )

    def find_repeats(excerpts: DataFrame) -> DataFrame:
        n_arrays = max(math.ceil(excerpts.count() / excerpts_per_array), 1)
        anchor = substring("body", col("lead_bytes") + 1, col("reach"))
        array_id = pmod(xxhash64(anchor), lit(n_arrays)).alias("array")
        groups = excerpts.select(array_id, "block", "start", "doc_id", "body").groupBy(
            "array"
        )
        return map_groups(
            groups, partial(_mark_repeated_windows, length=min_bytes), MARKS_SCHEMA
        )

    blocks = DocumentBlocks.of(documents, keep, block_bytes, store)
    return blocks.map_with(
        mark_repeats(blocks, windows, excerpts_per_array, find_repeats),
        partial(
            _remove_marked_spans, length=min_bytes, whole_characters=whole_characters
        ),
        f"n_bytes long, n_removed long, spans {SPANS_TYPE}, kept binary",
        per_document=True,
    )


def remove_repeated_text(documents: DataFrame, **options: int) -> DataFrame:
    """Deduplicate ``text`` with :func:`remove_repeated_bytes`, respecting character boundaries.

    All rows and columns are preserved. Null text stays null, and fully removed text becomes empty.
    """
    packed_documents = packed(documents)
    cleaned = remove_repeated_bytes(
        packed_documents, whole_characters=True, keep=PAYLOAD_COLUMNS, **options
    )
    text = when(col("n_removed") > 0, col("kept").cast("string")).otherwise(col("text"))
    return unpack_payload(cleaned.withColumn("text", text), documents)


def build_suffix_array(data: bytes, depth: int) -> np.ndarray:
    """Return the suffix offsets of ``data``, sorted by at least their first ``depth`` bytes.

    Suffixes are initially bucketed by their first q bytes. A suffix's pointer is the position of
    its bucket in the array. Each bucket is split by sorting on the pointers at offset q, then
    refined at 2q, 3q and so on. Pointers are updated immediately, so the sort keys of later
    buckets already reflect far more than q bytes, and most buckets resolve in one or two passes.
    The input is treated as zero-padded.
    """
    size = len(data)
    q = (64 - size.bit_length()) // 8
    index_bits = 64 - 8 * q
    keys = sliding_uint64(data).byteswap() >> index_bits << index_bits | np.arange(
        size, dtype=np.uint64
    )
    keys.sort()
    suffixes = (keys & (1 << index_bits) - 1).view(np.int64)
    bucket_start_mask = run_start_mask(keys >> index_bits)
    pointers = np.full(size + depth, -1, np.int32)
    pointers[suffixes] = np.maximum.accumulate(
        np.arange(size, dtype=np.int32) * bucket_start_mask
    )

    def refine_buckets(positions: np.ndarray, is_start: np.ndarray) -> None:
        for offset in range(q, depth, q):
            tied = np.flatnonzero(~(is_start & np.append(is_start[1:], True)))
            if not len(tied):
                return
            positions = positions[tied]
            members = suffixes[positions]
            sort_keys = (np.cumsum(is_start[tied]) << 32) + pointers[offset:][members]
            order = np.argsort(sort_keys)
            members = members[order]
            is_start = run_start_mask(sort_keys[order])
            suffixes[positions] = members
            pointers[members] = np.maximum.accumulate(positions * is_start)

    # Refine adjacent buckets in batches sized to fit the CPU cache.
    batch_bounds = np.unique(np.append(pointers[suffixes[::_SUFFIXES_PER_STEP]], size))
    for start, end in pairwise(batch_bounds):
        refine_buckets(np.arange(start, end), bucket_start_mask[start:end])
    return suffixes


def _read_bytes(texts: pa.ChunkedArray) -> SymbolSequence:
    data, bounds = flatten_bytes(texts)
    return SymbolSequence(data, bounds, sliding_uint64(data), _UINT64_BYTES)


def _mark_repeated_windows(excerpts: pa.Table, length: int) -> Columns:
    """Mark windows that occur in an earlier document by comparing adjacent suffix array entries."""
    bodies = excerpts["body"].combine_chunks().dictionary_encode()
    body_ids = bodies.indices.to_numpy()
    doc_ids = excerpts["doc_id"].to_numpy()
    data, bounds = flatten_bytes(bodies.dictionary)
    sizes = np.diff(bounds)
    body_min_doc_ids = np.full(len(sizes), np.iinfo(np.int64).max)
    np.minimum.at(body_min_doc_ids, body_ids, doc_ids)

    suffixes = build_suffix_array(data, length)
    suffixes = suffixes[
        spans_to_mask(bounds[:-1], bounds[1:] - length + 1, len(data))[suffixes]
    ]
    run_starts = np.flatnonzero(_differs_from_previous(data, suffixes, length))
    min_doc_ids = np.repeat(body_min_doc_ids, sizes)
    run_min_doc_ids = np.minimum.reduceat(min_doc_ids[suffixes], run_starts)
    min_doc_ids[suffixes] = np.repeat(
        run_min_doc_ids, np.diff(run_starts, append=len(suffixes))
    )

    n_windows = sizes[body_ids] - length + 1
    rows = np.repeat(np.arange(len(body_ids)), n_windows)
    offsets = concat_ranges(0, n_windows)
    is_repeated = min_doc_ids[bounds[body_ids][rows] + offsets] < doc_ids[rows]
    return as_marks(excerpts, rows[is_repeated], offsets[is_repeated])


def _differs_from_previous(
    data: bytes, suffixes: np.ndarray, length: int
) -> np.ndarray:
    chunks = sliding_uint64(data)
    tied = np.arange(1, len(suffixes))
    # Adjacent sorted suffixes usually share a prefix, so compare from the end of the window.
    for offset in [*range(length - _UINT64_BYTES, 0, -_UINT64_BYTES), 0]:
        tied = tied[
            chunks[suffixes[tied] + offset] == chunks[suffixes[tied - 1] + offset]
        ]
    differs = np.ones(len(suffixes), bool)
    differs[tied] = False
    return differs


def _remove_marked_spans(
    documents: pa.Table, marks: pa.Table, length: int, whole_characters: bool
) -> Columns:
    data, bounds = flatten_bytes(documents["text"])
    values = np.frombuffer(data, np.uint8)
    starts, ends, doc_indices = covered_spans(marks, bounds, length)
    if whole_characters:
        is_continuation = np.append(values & 0xC0 == 0x80, False)
        is_continuation[bounds] = False
        for _ in range(3):
            starts = starts - is_continuation[starts]
            ends = ends + is_continuation[ends]
        starts, ends, doc_indices = merge_spans(starts, ends, doc_indices)
    n_removed = np.bincount(doc_indices, ends - starts, len(documents)).astype(np.int64)
    remaining = values[~spans_to_mask(starts, ends, len(values))]
    return {
        "n_bytes": np.diff(bounds),
        "n_removed": n_removed,
        "spans": to_span_lists(starts, ends, bounds),
        "kept": binary_column(remaining, bounds - lengths_to_offsets(n_removed)),
    }
