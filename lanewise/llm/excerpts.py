"""Split a corpus into excerpts so that all occurrences of a window land in the same small index.

A window is a fixed number of consecutive symbols (bytes or words) of one document. Its anchor is
the short substring with the lowest hash (a minimizer; Roberts et al., 2004), so identical windows
have identical anchors. Adjacent windows usually share an anchor and are shuffled as one excerpt.

Three optimizations reduce shuffle size and skew without missing any repeat:

* An excerpt whose anchor occurs once in the corpus cannot repeat and is not shuffled.
* Identical excerpts are deduplicated within each block.
* An excerpt with a hot anchor is split into one excerpt per window, anchored on the whole window.

An index returns marks: runs of repeated windows, identified by ``block``, ``start`` and
``n_windows``.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from lanewise.llm.arrays import (
    GOLDEN_RATIO_64,
    find_true_runs,
    merge_spans,
    segment_ids,
    concat_ranges,
    run_start_mask,
    mix64,
)
from lanewise.llm.blocks import DocumentBlocks
from lanewise.llm.staging import store, temporary_store
from lanewise.llm.tasks import Columns

MARKS_SCHEMA = "block long, start int, n_windows int"

# The anchor starts ``lead`` symbols (``lead_bytes`` bytes) into ``body`` and is ``reach`` symbols
# long. A duplicate has a ``source`` instead: the start of the windows whose marks it inherits.
_EXCERPT_SCHEMA = (
    "start int, n_windows int, source int, "
    "doc_id long, lead int, lead_bytes int, reach int, body binary"
)
_REPEATED = -1
_TILE_SIZE = 1 << 15
_POSITION_MASK = np.uint64(0xFFFFFFFF)


@dataclass(frozen=True)
class SymbolSequence:
    """The documents of a block as one sequence; document ``d`` starts at symbol ``bounds[d]``.

    ``codes[i]`` is a 64-bit fingerprint of the ``stride`` symbols starting at ``i``. Symbol ``i``
    starts at byte ``offsets[i]`` of ``data``, or at byte ``i`` if ``offsets`` is None.
    """

    data: bytes
    bounds: np.ndarray
    codes: np.ndarray
    stride: int
    offsets: np.ndarray | None = None

    def byte_offsets(self, positions: np.ndarray) -> np.ndarray:
        """Return the byte offsets in ``data`` of the symbols at ``positions``."""
        return positions if self.offsets is None else self.offsets[positions]


@dataclass(frozen=True)
class WindowConfig:
    """The tokenizer, the window and anchor lengths in symbols, and the scope of repeat matching."""

    read: Callable[[pa.ChunkedArray], SymbolSequence]
    length: int
    anchor: int
    within_document: bool


def mark_repeats(
    blocks: DocumentBlocks,
    windows: WindowConfig,
    crowd: int,
    index_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Find all repeated windows and return their materialized marks.

    ``index_fn`` maps excerpts to rows of :data:`MARKS_SCHEMA`. An anchor that occurs more than
    ``crowd`` times is treated as a hot key.
    """
    with temporary_store(blocks.rows.sparkSession) as store_temp:
        find_anchors = partial(_Anchors, windows)
        build_excerpts = partial(_Anchors.excerpts, crowd=crowd)
        excerpts = store_temp(
            blocks.map_with_counts(find_anchors, build_excerpts, _EXCERPT_SCHEMA)
        )
        is_duplicate = col("source").isNotNull()
        duplicates = excerpts.filter(is_duplicate).select(
            "block", "start", "n_windows", "source"
        )
        marks = index_fn(excerpts.filter(~is_duplicate).drop("source"))
        return store(duplicates.unionByName(marks.withColumn("source", lit(_REPEATED))))


def as_marks(
    excerpts: pa.Table, row_indices: np.ndarray, window_offsets: np.ndarray
) -> Columns:
    """Build :data:`MARKS_SCHEMA` columns for the given windows.

    Entry ``i`` is window ``window_offsets[i]`` of excerpt ``row_indices[i]``. Entries must be
    sorted by row index, then by window offset.
    """
    starts, ends, row_indices = merge_spans(
        window_offsets, window_offsets + 1, row_indices
    )
    return {
        "block": excerpts["block"].to_numpy()[row_indices],
        "start": excerpts["start"].to_numpy()[row_indices] + starts,
        "n_windows": ends - starts,
    }


def covered_spans(
    marks: pa.Table, bounds: np.ndarray, length: int
) -> tuple[np.ndarray, ...]:
    """Return the start, end and document of each maximal symbol span covered by a block's marks."""
    start, count, source = (
        marks[name].to_numpy() for name in ("start", "n_windows", "source")
    )
    repeated = np.zeros(bounds[-1], bool)
    is_known_repeat = source == _REPEATED
    repeated[concat_ranges(start[is_known_repeat], count[is_known_repeat])] = True
    duplicates, sources = (
        concat_ranges(offsets[~is_known_repeat], count[~is_known_repeat])
        for offsets in (start, source)
    )
    # Propagate twice: a duplicate's source may be split into windows that are also duplicates.
    for _ in range(2):
        repeated[duplicates] = repeated[sources]
    run_starts, run_ends = find_true_runs(repeated, bounds)
    return merge_spans(
        run_starts, run_ends + length - 1, segment_ids(bounds, run_starts)
    )


class _Anchors:
    """A block's anchors: windows in ``[first[i], end[i])`` share the anchor at ``place[i]``."""

    def __init__(self, windows: WindowConfig, documents: pa.Table) -> None:
        self.windows = windows
        self.doc_ids = (
            documents["doc_id"].cast(pa.int64()).fill_null(2**63 - 1).to_numpy()
        )
        self.symbols = symbols = windows.read(documents["text"])
        starts, ends, anchor_positions = _minimizers(symbols.codes, windows)
        doc_indices = segment_ids(symbols.bounds, anchor_positions)
        starts = np.maximum(starts, symbols.bounds[doc_indices])
        ends = np.minimum(ends, symbols.bounds[doc_indices + 1] - windows.length + 1)
        non_empty = starts < ends
        self.first = starts[non_empty]
        self.end = ends[non_empty]
        self.place = anchor_positions[non_empty]
        self.keys = np.zeros(len(self.place), np.uint64)
        last_offset = windows.anchor - symbols.stride
        for offset in [*range(0, last_offset, symbols.stride), last_offset]:
            self.keys = mix64(self.keys + symbols.codes[self.place + offset])

    def excerpts(self, counts: np.ndarray, crowd: int) -> Columns:
        """Return the block's distinct excerpts with recurring anchors, then their duplicates."""
        is_recurring = counts > 1
        starts = self.first[is_recurring]
        ends = self.end[is_recurring]
        anchor_positions = self.place[is_recurring]
        is_first, full_excerpts, duplicates = self._distinct(
            starts, ends, anchor_positions, self.windows.anchor
        )
        is_hot = counts[is_recurring] > crowd
        hot_starts = concat_ranges(
            starts[is_first & is_hot], (ends - starts)[is_first & is_hot]
        )
        _, split_excerpts, split_duplicates = self._distinct(
            hot_starts, hot_starts + 1, hot_starts, self.windows.length
        )
        tables = [
            full_excerpts.filter(~is_hot[is_first]),
            split_excerpts,
            split_duplicates,
            duplicates,
        ]
        combined = pa.concat_tables(tables, promote_options="default")
        return dict(zip(combined.column_names, combined.columns, strict=True))

    def _distinct(
        self,
        starts: np.ndarray,
        ends: np.ndarray,
        anchor_positions: np.ndarray,
        anchor_length: int,
    ) -> tuple[np.ndarray, pa.Table, pa.Table]:
        """Deduplicate excerpts into a first-occurrence mask, distinct rows and duplicate rows."""
        symbols = self.symbols
        byte_starts = symbols.byte_offsets(starts)
        byte_ends = symbols.byte_offsets(ends + self.windows.length - 1)
        bodies, first_indices = _distinct_slices(symbols.data, byte_starts, byte_ends)
        doc_indices = segment_ids(symbols.bounds, starts)
        is_first = first_indices == np.arange(len(starts))
        doc_ids = self.doc_ids[doc_indices]
        distinct = {
            "start": starts[is_first],
            "n_windows": (ends - starts)[is_first],
            "doc_id": doc_ids[is_first],
            "lead": (anchor_positions - starts)[is_first],
            "lead_bytes": (symbols.byte_offsets(anchor_positions) - byte_starts)[
                is_first
            ],
            "reach": np.full(len(bodies), anchor_length),
            "body": bodies,
        }
        is_known_repeat = (
            ~is_first
            if self.windows.within_document
            else doc_ids > doc_ids[first_indices]
        )
        inherits_marks = ~is_first & ~is_known_repeat
        repeat_starts, repeat_ends, _ = merge_spans(
            starts[is_known_repeat], ends[is_known_repeat], doc_indices[is_known_repeat]
        )
        duplicates = {
            "start": np.append(repeat_starts, starts[inherits_marks]),
            "n_windows": np.append(
                repeat_ends - repeat_starts, (ends - starts)[inherits_marks]
            ),
            "source": np.append(
                np.full_like(repeat_starts, _REPEATED),
                starts[first_indices[inherits_marks]],
            ),
        }
        return is_first, pa.table(distinct), pa.table(duplicates)


def _minimizers(codes: np.ndarray, windows: WindowConfig) -> tuple[np.ndarray, ...]:
    """Return the start, end and anchor position of each run of windows that share an anchor.

    Document boundaries are ignored.
    """
    n_windows = len(codes) - windows.length + 1
    n_candidates = windows.length - windows.anchor + 1
    start_chunks = [np.empty(0, np.int32)]
    anchor_chunks = [np.empty(0, np.int32)]
    for tile_start in range(0, n_windows, _TILE_SIZE):
        tile_end = min(tile_start + _TILE_SIZE, n_windows) + n_candidates - 1
        # Packing the position into the low 32 bits breaks ties to the left and yields the argmin.
        hashes = codes[
            tile_start:tile_end
        ] * GOLDEN_RATIO_64 & ~_POSITION_MASK | np.arange(
            tile_start, tile_end, dtype=np.uint64
        )
        width = 1
        while width < n_candidates:
            step = min(width, n_candidates - width)
            hashes = np.minimum(hashes[:-step], hashes[step:])
            width += step
        run_starts = np.flatnonzero(run_start_mask(hashes))
        start_chunks.append((run_starts + tile_start).astype(np.int32))
        anchor_chunks.append((hashes[run_starts] & _POSITION_MASK).astype(np.int32))
    starts = np.concatenate(start_chunks)
    anchor_positions = np.concatenate(anchor_chunks)
    is_run_start = run_start_mask(anchor_positions)
    return (
        starts[is_run_start],
        np.append(starts[is_run_start], np.int32(n_windows))[1:],
        anchor_positions[is_run_start],
    )


def _distinct_slices(
    data: bytes, starts: np.ndarray, ends: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct slices in input order and the index of each slice's first occurrence."""
    seen: dict[bytes, int] = {}
    spans = enumerate(zip(memoryview(starts), memoryview(ends), strict=True))
    first_index_iter = (
        seen.setdefault(data[start:end], index) for index, (start, end) in spans
    )
    first_indices = np.fromiter(first_index_iter, np.int32, len(starts))
    return pa.array(list(seen), pa.binary()), first_indices
