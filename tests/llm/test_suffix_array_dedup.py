"""Test suffix array deduplication against a brute-force lookup of earlier byte substrings."""

import hashlib
import random
import re
from itertools import groupby

import pytest

from lanewise.llm import queries
from lanewise.llm.suffix_array_dedup import (
    remove_repeated_text,
    remove_repeated_bytes,
    build_suffix_array,
)
from tests.llm.support import documents, make_overlapping_documents, random_text
from tests.support.records import read_stored_rows


def brute_force(rows, length):
    seen = set()
    for doc_id, group in groupby(
        sorted(rows, key=lambda row: row[0]), lambda row: row[0]
    ):
        texts = [(text or "").encode() for _, text in group]
        for text in texts:
            removal_mask = bytearray(len(text))
            for start in range(len(text) - length + 1):
                if text[start : start + length] in seen:
                    removal_mask[start : start + length] = b"\1" * length
            spans = [run.span() for run in re.finditer(b"\1+", removal_mask)]
            remaining = bytes(
                value
                for value, is_removed in zip(text, removal_mask, strict=True)
                if not is_removed
            )
            yield doc_id, len(text), sum(removal_mask), spans, remaining
        for text in texts:
            seen.update(
                text[start : start + length] for start in range(len(text) - length + 1)
            )


@pytest.mark.parametrize("alphabet", [b"a", b"ab", b"\0\1\xff", bytes(range(256))])
@pytest.mark.parametrize(("size", "depth"), [(1, 8), (300, 300), (40_000, 50)])
def test_suffixes_are_sorted_to_requested_depth(alphabet, size, depth):
    rng = random.Random(size)
    data = (bytes(rng.choices(alphabet, k=size // 3 + 1)) * 3)[:size]

    suffix_array = build_suffix_array(data, depth).tolist()

    prefixes = [
        data[start : start + depth].ljust(depth, b"\0") for start in suffix_array
    ]
    assert sorted(suffix_array) == list(range(size))
    assert prefixes == sorted(prefixes)


@pytest.mark.parametrize(
    ("length", "sizes"),
    [
        (50, {}),
        (50, {"block_bytes": 3000, "excerpts_per_array": 25}),
        (9, {"block_bytes": 9000}),
    ],
    ids=["standard", "small_blocks_and_crowded_anchors", "short_strings"],
)
def test_deduplication_matches_brute_force(spark, length, sizes):
    rows = make_overlapping_documents(length, 70)
    rows += rows[:5]

    result = remove_repeated_bytes(documents(spark, rows), length, **sizes)

    assert sorted(result.collect()) == sorted(brute_force(rows, length))


def test_stored_documents_match_brute_force(spark, sample_dir):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_stored_rows(sample_dir, "documents")
    ]

    result = queries.repeated_byte_removal(spark, sample_dir)

    assert sorted(result.collect()) == [
        (*id_and_counts, len(spans), hashlib.sha256(remaining).hexdigest())
        for *id_and_counts, spans, remaining in brute_force(rows, 50)
    ]


def test_substrings_do_not_span_documents_and_null_ids_sort_last(spark):
    long_text = random_text(1, 150_000)
    rows = [
        (1, "x" * 30),
        (2, "x" * 30),
        (3, "x" * 200),
        (None, long_text),
        (9, long_text),
        (None, None),
    ]

    result = remove_repeated_bytes(documents(spark, rows)).filter("n_removed > 0")

    assert result.select("doc_id", "n_removed").collect() == [
        (None, len(long_text.encode()))
    ]


def test_deduplication_preserves_valid_utf8_and_other_columns(spark):
    shared = "-" * 60
    input_df = documents(
        spark, [(1, f"{shared}é"), (2, f"<{shared}è>"), (3, None), (4, shared)]
    )

    result = remove_repeated_text(input_df)

    assert result.columns == input_df.columns
    assert sorted(result.drop("text").collect()) == input_df.drop("text").collect()
    assert [row.text for row in sorted(result.collect())] == [
        f"{shared}é",
        "<>",
        None,
        "",
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_bytes(documents(spark, [])).collect() == []
