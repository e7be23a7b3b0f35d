"""Deduplicate word sequences using prefix-partitioned suffix trees.

The full corpus tree is never built. Variable-length prefixes partition the suffixes into groups
that fit in a task, and each subtree is built independently (Mansour et al., 2011). The tree is
sparse: it only indexes suffixes that start at anchors, and every window contains an anchor. A deep
internal node is a right-maximal repeat. Extending it by the shared left context of its leaves gives
a maximal repeat, whose windows are marked if it meets the minimum length.
"""

import math
from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    pmod,
    substr,
    substring_index,
    when,
    xxhash64,
)

from lanewise.llm.arrays import (
    SPANS_TYPE,
    binary_column,
    lengths_to_offsets,
    spans_to_mask,
    to_span_lists,
)
from lanewise.llm.blocks import BLOCK_BYTES, DocumentBlocks
from lanewise.llm.excerpts import (
    MARKS_SCHEMA,
    SymbolSequence,
    WindowConfig,
    as_marks,
    covered_spans,
    mark_repeats,
)
from lanewise.llm.staging import broadcast_if_small, store, temporary_store
from lanewise.llm.tasks import Columns, map_groups
from lanewise.llm.words import WHITE_SPACE, TokenizedTexts, build_normalization_table

MIN_WORDS = 20
SUFFIXES_PER_TREE = 40_000

_NORMALIZATION_TABLE = build_normalization_table(WHITE_SPACE, lower_case=False)
_TERMINATOR = -1


def remove_repeated_words(
    documents: DataFrame,
    min_words: int = MIN_WORDS,
    keep: Sequence[str] = ("doc_id",),
    suffixes_per_tree: int = SUFFIXES_PER_TREE,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove sequences of at least ``min_words`` words that have an earlier occurrence.

    An occurrence is earlier if it has a lower ``doc_id`` or starts earlier in the same text. Words
    are split on ASCII whitespace and matched exactly against the original texts, before any
    removal. Returns the ``keep`` columns, then ``n_words``, ``n_removed``, the removed ``spans``
    as word offsets, and ``kept_text``, the remaining words joined by single spaces.

    Null text has no words. Ties on ID are broken by read order, so a duplicate row has its windows
    removed. Null IDs sort last. Other columns are ignored, and empty input returns no rows.
    ``suffixes_per_tree`` and ``block_bytes`` limit task memory and do not affect the result.
    """
    if min_words < 1:
        raise ValueError("min_words must be at least 1")
    windows = WindowConfig(
        _read_words, min_words, math.ceil(min_words / 3), within_document=True
    )

    def find_repeats(excerpts: DataFrame) -> DataFrame:
        n_forests = max(math.ceil(excerpts.count() / suffixes_per_tree), 1)
        # Most subtrees are tiny, so batch many of them into one task's arrays.
        forest_id = pmod("prefix", lit(n_forests)).alias("forest")
        leaves = with_prefixes(excerpts, suffixes_per_tree)
        groups = leaves.select(
            forest_id, "block", "start", "doc_id", "lead", "body"
        ).groupBy("forest")
        return map_groups(
            groups, partial(_mark_repeated_windows, windows=windows), MARKS_SCHEMA
        )

    blocks = DocumentBlocks.of(documents, keep, block_bytes, store)
    return blocks.map_with(
        mark_repeats(blocks, windows, suffixes_per_tree, find_repeats),
        partial(_remove_marked_spans, length=min_words),
        f"n_words long, n_removed long, spans {SPANS_TYPE}, kept_text string",
        per_document=True,
    )


def with_prefixes(excerpts: DataFrame, max_suffixes: int) -> DataFrame:
    """Add ``prefix``, a hash of the shortest word prefix shared by at most ``max_suffixes`` rows.

    Each iteration extends only the hot prefixes by one word and recounts their suffixes. Prefix
    length is capped at the suffix's ``reach``, where few suffixes in any block still share it.
    """
    suffix = substr("body", col("lead_bytes") + 1).cast("string")

    def hash_prefix(text: Column | str, length: int) -> Column:
        return xxhash64(substring_index(text, " ", length))

    prefixed = excerpts.withColumn("prefix", hash_prefix(suffix, 1))
    pending, length = excerpts.select("reach", suffix.alias("suffix")), 1
    with temporary_store(excerpts.sparkSession) as materialize:
        while True:
            can_extend = col("reach") > length
            pending = pending.filter(can_extend).withColumn(
                "prefix", hash_prefix("suffix", length)
            )
            hot_keys = store(
                pending.groupBy("prefix").count().filter(col("count") > max_suffixes)
            )
            if hot_keys.isEmpty():
                return prefixed
            hot_keys, length = broadcast_if_small(hot_keys), length + 1
            pending = materialize(
                pending.join(hot_keys, "prefix", "left_semi").drop("prefix")
            )
            extended = when(
                col("count").isNotNull() & can_extend, hash_prefix(suffix, length)
            )
            prefixed = prefixed.join(hot_keys, "prefix", "left")
            prefixed = prefixed.withColumn("prefix", coalesce(extended, "prefix")).drop(
                "count"
            )


class SuffixTree:
    """Compressed trie over the rows of ``paths``, each a sequence of word IDs terminated by -1.

    It is stored as its ``leaves`` in left-to-right order and the string depth at which each
    adjacent pair branches (the LCP array). A node's leaves form a run with no shallower branch.
    """

    def __init__(self, paths: np.ndarray) -> None:
        self.leaves = np.argsort(paths.view(f"V{paths.strides[0]}").ravel())
        sorted_paths = paths[self.leaves]
        diverges = (sorted_paths[1:] != sorted_paths[:-1]) | (
            sorted_paths[1:] == _TERMINATOR
        )
        self.branch_depths = diverges.argmax(axis=1)

    def nodes_at(self, depth: int) -> np.ndarray:
        """Return the ID of each row's shallowest node at least ``depth`` deep, or else its leaf."""
        nodes = np.empty_like(self.leaves)
        nodes[self.leaves] = lengths_to_offsets(self.branch_depths < depth)
        return nodes


def _read_words(texts: pa.ChunkedArray) -> SymbolSequence:
    words = TokenizedTexts.of(texts, _NORMALIZATION_TABLE)
    data, offsets = words.spaced
    return SymbolSequence(data, words.bounds, words.hashes, 1, offsets)


def _mark_repeated_windows(excerpts: pa.Table, windows: WindowConfig) -> Columns:
    """Mark the windows of each sufficiently long maximal repeat, except its first occurrence."""
    excerpts = excerpts.sort_by(
        [(name, "ascending") for name in ("doc_id", "block", "start")]
    )
    word_lists = pc.split_pattern(excerpts["body"].combine_chunks(), b" ")
    word_ids = word_lists.flatten().dictionary_encode().indices.to_numpy().copy()
    # Each body's trailing space produces an empty word that separates it from the next body.
    bounds = word_lists.offsets.to_numpy()
    left_sentinels = bounds[:-1, None] - 1
    right_sentinels = bounds[1:, None] - 1
    word_ids[right_sentinels] = _TERMINATOR
    lead = excerpts["lead"].to_numpy()
    anchors = (bounds[:-1] + lead)[:, None]
    max_lead = windows.length - windows.anchor

    right_indices = np.minimum(
        anchors + np.arange(windows.length, dtype=np.int32), right_sentinels
    )
    left_indices = np.maximum(
        anchors - 1 - np.arange(max_lead, dtype=np.int32), left_sentinels
    )
    suffixes = SuffixTree(word_ids[np.hstack([right_indices, right_sentinels])])
    contexts = SuffixTree(word_ids[np.hstack([left_indices, left_sentinels])])

    is_repeated = np.ones((max_lead + 1, len(lead)), bool)
    for flags, n_left in zip(is_repeated, range(max_lead, -1, -1), strict=True):
        window_ids = suffixes.nodes_at(windows.length - n_left) * len(
            lead
        ) + contexts.nodes_at(n_left)
        flags[np.unique(window_ids, return_index=True)[1]] = False
    rows, shifts = np.nonzero(is_repeated.T)
    return as_marks(excerpts, rows, lead[rows] - max_lead + shifts)


def _remove_marked_spans(documents: pa.Table, marks: pa.Table, length: int) -> Columns:
    words = TokenizedTexts.of(documents["text"], _NORMALIZATION_TABLE)
    data, offsets = words.spaced
    starts, ends, doc_indices = covered_spans(marks, words.bounds, length)

    def sum_by_document(values: np.ndarray) -> np.ndarray:
        return np.bincount(doc_indices, values, len(documents)).astype(np.int64)

    is_removed = spans_to_mask(offsets[starts], offsets[ends], len(data))
    bounds = offsets[words.bounds] - lengths_to_offsets(
        sum_by_document(offsets[ends] - offsets[starts])
    )
    remaining = binary_column(np.frombuffer(data, np.uint8)[~is_removed], bounds)
    return {
        "n_words": words.counts,
        "n_removed": sum_by_document(ends - starts),
        "spans": to_span_lists(starts, ends, words.bounds),
        "kept_text": pc.binary_slice(remaining, 0, -1).view(pa.large_string()),
    }
