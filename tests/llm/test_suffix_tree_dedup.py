"""Test suffix tree deduplication against a brute-force lookup of earlier word n-grams."""

import re

import numpy as np
import pytest

from lanewise.llm import queries
from lanewise.llm.suffix_tree_dedup import (
    SuffixTree,
    remove_repeated_words,
    with_prefixes,
)
from tests.llm.support import (
    assert_agrees_with_sql,
    documents,
    make_overlapping_documents,
    random_text,
)


def brute_force(rows, length):
    seen = set()
    for doc_id, text in sorted(rows):
        words = (text or "").encode().split()
        removal_mask = bytearray(len(words))
        for start in range(len(words) - length + 1):
            ngram = tuple(words[start : start + length])
            if ngram in seen:
                removal_mask[start : start + length] = b"\1" * length
            seen.add(ngram)
        spans = [run.span() for run in re.finditer(b"\1+", removal_mask)]
        remaining = b" ".join(
            word
            for word, is_removed in zip(words, removal_mask, strict=True)
            if not is_removed
        )
        yield doc_id, len(words), sum(removal_mask), spans, remaining.decode()


def test_leaves_share_ancestors_up_to_common_prefix_length():
    tree = SuffixTree(
        np.array([[1, 2, 3, -1], [4, -1, -1, -1], [1, 2, 5, -1], [4, -1, -1, -1]])
    )

    n_nodes = [len(set(tree.nodes_at(depth))) for depth in range(4)]

    assert n_nodes == [1, 2, 3, 4]
    assert tree.nodes_at(2)[0] == tree.nodes_at(2)[2]


def test_only_frequent_prefixes_are_extended(spark):
    bodies = [f"of the {i} x " for i in range(6)]
    bodies += ["of a b c ", "of a d e ", "to x y z ", "to b c d "]
    excerpts = spark.createDataFrame(
        [(body.encode(), 0, 4) for body in bodies],
        "body binary, lead_bytes int, reach int",
    )

    prefix_counts = with_prefixes(excerpts, max_suffixes=2).groupBy("prefix").count()

    assert sorted(row["count"] for row in prefix_counts.collect()) == [1] * 6 + [2, 2]


@pytest.mark.parametrize(
    ("length", "sizes"),
    [
        (20, {"block_bytes": 3000}),
        (5, {"block_bytes": 3000, "suffixes_per_tree": 20}),
        (1, {}),
    ],
    ids=["small_blocks", "crowded_anchors", "single_words"],
)
def test_deduplication_matches_brute_force(spark, length, sizes):
    rows = make_overlapping_documents(length, 90)

    result = remove_repeated_words(documents(spark, rows), length, **sizes)

    assert sorted(result.collect()) == list(brute_force(rows, length))


def test_stored_documents_match_reference_sql(spark, sample_dir):
    assert_agrees_with_sql(spark, sample_dir, queries.repeated_word_removal)


def test_duplicate_row_is_emptied_and_null_ids_sort_last(spark):
    long_text = random_text(1, 150_000)
    short_text = random_text(2, 20)
    rows = [
        (None, long_text),
        (9, long_text),
        (3, short_text),
        (3, short_text),
        (None, None),
        (4, "w" * 100_000),
    ]

    result = remove_repeated_words(documents(spark, rows)).filter("n_removed > 0")

    assert dict(result.select("doc_id", "n_removed").collect()) == {
        None: 150_000,
        3: 20,
    }
    assert result.count() == 2


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_words(documents(spark, [])).collect() == []
