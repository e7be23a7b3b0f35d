"""Detect and remove benchmark contamination in training documents.

The benchmark's word n-grams are broadcast as a hash index. Every document n-gram is looked up in
the index, and each hit is verified against the actual words. The corpus is not shuffled.
"""

import math
import string
from collections.abc import Sequence
from fractions import Fraction
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    lit,
    octet_length,
    pmod,
    sha2,
    struct,
    xxhash64,
)

from lanewise.llm.arrays import (
    SPANS_TYPE,
    binary_column,
    flatten_bytes,
    find_true_runs,
    lengths_to_offsets,
    segment_ids,
    segment_sums,
    concat_ranges,
    spans_to_mask,
    to_span_lists,
)
from lanewise.llm.carrying import PAYLOAD_COLUMNS, packed, unpack_payload
from lanewise.llm.staging import store, temporary_store
from lanewise.llm.tasks import Columns, map_column
from lanewise.llm.words import TokenizedTexts, build_normalization_table

WINDOW_WORDS = 13
CONTAMINATION_THRESHOLD = 0.05
# Indexing this much benchmark text takes about 60 MB.
BENCHMARK_BYTES_PER_PASS = 8 << 20

_ALPHANUMERIC = (string.ascii_letters + string.digits).encode()
_NORMALIZATION_TABLE = build_normalization_table(
    bytes(range(128)).translate(None, _ALPHANUMERIC), lower_case=True
)
_HITS_SCHEMA = f"n_words long, n_hit long, spans {SPANS_TYPE}, item_ids array<string>"
_MAX_PREFILTER_BITS = 24


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    contamination_threshold: float = CONTAMINATION_THRESHOLD,
    cut_spans: bool = False,
    keep: Sequence[str] = ("doc_id",),
    bytes_per_pass: int = BENCHMARK_BYTES_PER_PASS,
) -> DataFrame:
    """Report the n-gram overlap between each document's ``text`` and the benchmark (item_id, text).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. An
    n-gram is ``window_words`` consecutive words of an item, or the whole item if it is shorter.
    Every document word inside a matching n-gram is a hit. The result has the ``keep`` columns, then
    ``n_words``, ``n_hit``, the matched ``spans`` as word offsets, the matched ``item_ids`` as sorted
    strings, and ``contaminated``, which is true if the fraction of words hit is nonzero and at
    least ``contamination_threshold``. ``cut_spans`` adds ``clean_text``, the original text with the
    matched spans removed.

    A benchmark larger than ``bytes_per_pass`` is broadcast in shards of about that size, with one
    pass over the corpus per shard. Only the hits are then shuffled and joined.

    Null text has no words in either input. An item with a null id still matches but is not listed,
    and duplicate items count once. Document rows are evaluated independently, regardless of their
    id and other columns. An empty corpus returns no rows, and an empty benchmark yields no hits.
    """
    items = benchmark.select(col("item_id").cast("string"), "text").dropna(
        subset="text"
    )
    items = items.distinct()
    total_bytes = (
        items.agg(F.sum(octet_length(concat_ws(" ", "item_id", "text")))).first()[0]
        or 0
    )
    n_shards = max(math.ceil(total_bytes / bytes_per_pass), 1)
    shard_id = pmod(xxhash64("item_id", "text"), lit(n_shards))
    *previous_shards, last_shard = [
        items.filter(shard_id == index) for index in range(n_shards)
    ]

    corpus = documents.select(*dict.fromkeys([*keep, "text"]))
    if previous_shards:
        hits = _hits_by_text(corpus, previous_shards, window_words)
        corpus = corpus.join(hits, sha2(corpus.text, 256) == hits.digest, "left").drop(
            hits.digest
        )
    report = _scan_for_hits(
        corpus,
        last_shard,
        window_words,
        keep,
        cut_spans,
        ["earlier_hits"] if previous_shards else [],
    )
    numerator, denominator = (
        Fraction(contamination_threshold).limit_denominator(10_000).as_integer_ratio()
    )
    n_hit = col("n_hit")
    return report.withColumn(
        "contaminated",
        (n_hit > 0) & (denominator * n_hit >= numerator * col("n_words")),
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, **options: float
) -> DataFrame:
    """Drop the rows flagged by :func:`find_contamination` and return the rest unchanged."""
    report = find_contamination(
        packed(documents), benchmark, keep=PAYLOAD_COLUMNS, **options
    )
    return unpack_payload(report.filter(~col("contaminated")), documents)


def _hits_by_text(
    corpus: DataFrame, shards: list[DataFrame], window_words: int
) -> DataFrame:
    """Collect hits by text ``digest``, with one entry per benchmark shard that matches the text."""
    hit = struct("spans", "item_ids").alias("hit")
    with temporary_store(corpus.sparkSession) as materialize:
        all_hits = None
        for shard in shards:
            hits = _scan_for_hits(
                corpus, shard, window_words, ["text"], False, []
            ).filter(col("n_hit") > 0)
            shard_hits = materialize(
                hits.select(sha2("text", 256).alias("digest"), hit).distinct()
            )
            all_hits = shard_hits if all_hits is None else all_hits.union(shard_hits)
        return store(
            all_hits.groupBy("digest").agg(collect_list("hit").alias("earlier_hits"))
        )


def _scan_for_hits(
    corpus: DataFrame,
    items: DataFrame,
    window_words: int,
    keep: Sequence[str],
    cut_spans: bool,
    previous_hit_columns: list[str],
) -> DataFrame:
    broadcast_index = corpus.sparkSession.sparkContext.broadcast(
        _BenchmarkIndex(items.toArrow(), window_words)
    )

    def scan_batch(batch: pa.Table) -> Columns:
        words = TokenizedTexts.of(batch["text"], _NORMALIZATION_TABLE)
        hit_mask, item_ids = broadcast_index.value.occurrences(words)
        for column in previous_hit_columns:
            _merge_previous_hits(
                batch[column].to_pylist(), words.bounds, hit_mask, item_ids
            )
        starts, ends = find_true_runs(hit_mask, words.bounds)
        report = {
            "n_words": words.counts,
            "n_hit": segment_sums(hit_mask, words.bounds),
            "spans": to_span_lists(starts, ends, words.bounds),
            "item_ids": [sorted(ids - {None}) for ids in item_ids],
        }
        if cut_spans:
            # Word offsets include one padding space for each preceding text.
            padding = segment_ids(words.bounds, starts)
            byte_starts = words.starts[starts] - padding
            byte_ends = words.ends[ends - 1] - padding
            report["clean_text"] = _remove_spans(batch["text"], byte_starts, byte_ends)
        return report

    return map_column(
        corpus,
        "text",
        scan_batch,
        _HITS_SCHEMA + ", clean_text string" * cut_spans,
        keep,
        previous_hit_columns,
    )


def _merge_previous_hits(
    previous_hits: list, bounds: np.ndarray, hit_mask: np.ndarray, item_ids: list[set]
) -> None:
    for text_hits, offset, ids in zip(
        previous_hits, bounds[:-1], item_ids, strict=True
    ):
        for hit in text_hits or ():
            ids.update(hit["item_ids"])
            for span in hit["spans"]:
                hit_mask[offset + span["start"] : offset + span["end"]] = True


def _remove_spans(
    texts: pa.ChunkedArray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    data, bounds = flatten_bytes(texts)
    keep_mask = ~spans_to_mask(starts, ends, len(data))
    remaining = binary_column(
        np.frombuffer(data, np.uint8)[keep_mask], lengths_to_offsets(keep_mask)[bounds]
    )
    return remaining.view(pa.large_string())


class _BenchmarkIndex:
    """Index of benchmark n-grams, sorted by hash, with a prefilter on the high bits of the hash."""

    def __init__(self, items: pa.Table, length: int) -> None:
        words = TokenizedTexts.of(items["text"], _NORMALIZATION_TABLE)
        hashes, bounds = words.shingles(length)
        lengths = np.minimum(words.counts, length)
        order = np.argsort(hashes)
        self._lengths = np.unique(lengths[lengths > 0]).tolist()
        self._item_ids = items["item_id"].to_pylist()
        self._hashes = hashes[order]
        self._items = segment_ids(bounds, order).astype(np.int32)
        self._text, offsets = words.spaced
        ngram_starts = concat_ranges(words.bounds[:-1], np.diff(bounds))[order]
        self._starts = offsets[ngram_starts].astype(np.int32)
        self._ends = offsets[ngram_starts + lengths[self._items]].astype(np.int32) - 1
        self._shift = 64 - min(len(hashes).bit_length() + 7, _MAX_PREFILTER_BITS)
        self._sieve = np.zeros(1 << 64 - self._shift, bool)
        self._sieve[hashes >> self._shift] = True

    def occurrences(self, words: TokenizedTexts) -> tuple[np.ndarray, list[set]]:
        """Return a mask of the words in matching n-grams, and the matched item ids per text."""
        hit_mask = np.zeros(len(words.starts), bool)
        item_ids = [set() for _ in words.counts]
        lookup_item_ids = cache(self._holders)
        for length in self._lengths:
            hashes = words.gram_hashes(length)
            positions = np.flatnonzero(
                self._sieve[(hashes >> self._shift).view(np.int64)]
            )
            lows = np.searchsorted(self._hashes, hashes[positions], "left")
            highs = np.searchsorted(self._hashes, hashes[positions], "right")
            text_indices = segment_ids(words.bounds, positions)
            is_candidate = (lows < highs) & (
                positions + length <= words.bounds[text_indices + 1]
            )
            for position, text_index, low, high in np.stack(
                [positions, text_indices, lows, highs], 1
            )[is_candidate].tolist():
                ngram = words.data[
                    words.starts[position] : words.ends[position + length - 1]
                ]
                if ids := lookup_item_ids(b" ".join(ngram.split()), low, high):
                    hit_mask[position : position + length] = True
                    item_ids[text_index] |= ids
        return hit_mask, item_ids

    def _holders(self, ngram: bytes, low: int, high: int) -> set:
        """Return the item ids of the entries in ``[low, high)`` that match ``ngram`` exactly."""
        return {
            self._item_ids[self._items[entry]]
            for entry in range(low, high)
            if self._text[self._starts[entry] : self._ends[entry]] == ngram
        }
