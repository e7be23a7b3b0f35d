"""Language-agnostic document statistics for distinguishing prose from low-quality text."""

import string

import numpy as np
import pyarrow as pa

from lanewise.llm.arrays import (
    flatten_bytes,
    segment_sums,
    run_start_mask,
    sort_segments,
)
from lanewise.llm.words import WHITE_SPACE, TokenizedTexts, build_normalization_table

_PROSE_PUNCTUATION = ".,;:?'\"()-"
_BYTE_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "prose_marks": _PROSE_PUNCTUATION,
    "symbols": set(string.punctuation) - set(_PROSE_PUNCTUATION),
    "line_breaks": "\n",
    "control_codes": set(map(chr, range(32))) - set(string.whitespace),
}
STATISTICS = (
    *_BYTE_CLASSES,
    "short_words",
    "overlong_words",
    "stuttered_words",
    "repeated_phrases",
)

_BYTE_CLASS_MATRIX = np.array(
    [[chr(byte) in chars for chars in _BYTE_CLASSES.values()] for byte in range(256)]
)
_NORMALIZATION_TABLE = build_normalization_table(WHITE_SPACE, lower_case=True)
_SHORT_WORD = 3
_OVERLONG_WORD = 30
_PHRASE_WORDS = 3
# Smoothing terms added to the denominators so a single occurrence cannot dominate a short text.
_SPARE_BYTES, _SPARE_WORDS = 50, 8


def compute_text_statistics(texts: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return :data:`STATISTICS` per text as square roots of ratios, treating null text as empty."""
    data, bounds = flatten_bytes(texts)
    byte_arrays = np.split(np.frombuffer(data, np.uint8), bounds[1:-1])
    byte_counts = (
        np.array([np.bincount(text, minlength=256) for text in byte_arrays])
        @ _BYTE_CLASS_MATRIX
    )

    words = TokenizedTexts.of(texts, _NORMALIZATION_TABLE)
    lengths = words.ends - words.starts
    shingles, shingle_bounds = words.shingles(_PHRASE_WORDS)
    sort_segments(shingles, shingle_bounds)
    word_counts = [
        segment_sums(lengths <= _SHORT_WORD, words.bounds),
        segment_sums(lengths >= _OVERLONG_WORD, words.bounds),
        segment_sums(~run_start_mask(words.hashes, words.bounds), words.bounds),
        segment_sums(~run_start_mask(shingles, shingle_bounds), shingle_bounds),
    ]

    n_bytes = np.diff(bounds) + _SPARE_BYTES
    n_words = words.counts + _SPARE_WORDS
    return np.sqrt(
        np.column_stack([*(byte_counts.T / n_bytes), *(word_counts / n_words)])
    )
