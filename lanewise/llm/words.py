"""Vectorized word tokenization of text batches into arrays of offsets and hashes."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lanewise.llm.arrays import (
    GOLDEN_RATIO_64,
    flatten_bytes,
    find_true_runs,
    sliding_uint64,
    lengths_to_offsets,
    concat_ranges,
    mix64,
)

SPACE = ord(" ")
WHITE_SPACE = b" \t\n\v\f\r"

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def build_normalization_table(separators: bytes, lower_case: bool) -> bytes:
    """Build a ``bytes.translate`` table mapping separators to spaces and optionally A-Z to a-z."""
    table = bytes.maketrans(separators, b" " * len(separators))
    return table.lower() if lower_case else table


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of texts split into words.

    Word ``i`` is ``data[starts[i]:ends[i]]``, and text ``t`` begins at word ``bounds[t]`` and byte
    ``origins[t]``. ``data`` contains the normalized texts, each followed by a space.
    """

    data: bytes
    origins: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray, table: bytes) -> TokenizedTexts:
        """Tokenize with a table from :func:`build_normalization_table`. Null text has no words."""
        filled = texts.cast(pa.binary()).fill_null(b"")
        data, text_offsets = flatten_bytes(
            pc.binary_join_element_wise(filled, b"", b" ")
        )
        data = data.translate(table)
        starts, ends = find_true_runs(np.frombuffer(data, np.uint8) != SPACE)
        return cls(
            data, text_offsets, starts, ends, np.searchsorted(starts, text_offsets)
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, computed from its length and all of its bytes."""
        chunks = sliding_uint64(self.data)
        lengths = self.ends - self.starts

        def hash_chunk(starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            chunk = chunks[starts] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            return mix64(chunk + remaining.view(np.uint64) * GOLDEN_RATIO_64)

        hashes = hash_chunk(self.starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        n_tail_chunks = (lengths[long_words] - 1) // 8
        indices = np.repeat(long_words, n_tail_chunks)
        offsets = 8 * concat_ranges(1, n_tail_chunks)
        tail_hashes = hash_chunk(
            self.starts[indices] + offsets, lengths[indices] - offsets
        )
        hashes[long_words] = mix64(
            hashes[long_words]
            + np.add.reduceat(tail_hashes, lengths_to_offsets(n_tail_chunks)[:-1])
        )
        return hashes

    def gram_hashes(self, length: int) -> np.ndarray:
        """Hash the ``length``-gram starting at each word. Only those within one text are valid."""
        ngrams = self.hashes.copy()
        for offset in range(1, length):
            ngrams *= GOLDEN_RATIO_64
            ngrams[:-offset] += self.hashes[offset:]
        return ngrams

    def shingles(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all ``length``-word shingles, in order, and their per-text bounds.

        A non-empty text with fewer than ``length`` words produces one shingle of all its words.
        """
        counts = self.counts
        n_shingles = np.maximum(counts - length + 1, counts > 0)
        hashes = self.gram_hashes(length)[concat_ranges(self.bounds[:-1], n_shingles)]
        bounds = lengths_to_offsets(n_shingles)
        short_texts = np.flatnonzero((counts > 0) & (counts < length))
        hashes[bounds[short_texts]] = 0
        for offset in range(length - 1):
            short_texts = short_texts[counts[short_texts] > offset]
            indices = bounds[short_texts]
            hashes[indices] = (
                hashes[indices] * GOLDEN_RATIO_64
                + self.hashes[self.bounds[short_texts] + offset]
            )
        return hashes, bounds

    @cached_property
    def spaced(self) -> tuple[bytes, np.ndarray]:
        """A buffer of all words, each followed by exactly one space, and their start offsets."""
        values = np.frombuffer(self.data, np.uint8)
        keep_mask = values != SPACE
        keep_mask[self.ends] = True
        return values[keep_mask].tobytes(), lengths_to_offsets(
            self.ends - self.starts + 1
        )
