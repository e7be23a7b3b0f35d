"""Test the filtered Jaccard similarity join against a brute-force pairwise comparison."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations, pairwise

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from lanewise.llm import jaccard_join, queries
from lanewise.llm.jaccard_join import (
    drop_near_duplicates,
    count_links,
    has_min_overlap,
    similar_documents,
    find_similar_pairs,
)
from lanewise.llm.linkage import smallest_reachable
from lanewise.llm.staging import store
from tests.llm.support import (
    assert_agrees_with_sql,
    documents,
    random_text,
    min_id_components,
)

TOKEN_SETS = st.sets(st.integers(0, 60), min_size=1)


def sets_and_links(rows, threshold, length):
    shingles = {}
    for doc_id, text in rows:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - length + 1, bool(words)))
        shingles[doc_id] = {tuple(words[start : start + length]) for start in starts}
    edges = [
        (a, b)
        for (a, x), (b, y) in combinations(shingles.items(), 2)
        if x and len(x & y) >= Fraction(str(threshold)) * len(x | y)
    ]
    return shingles, edges


def brute_force(rows, threshold, length):
    shingles, edges = sets_and_links(rows, threshold, length)
    component_ids = min_id_components(shingles, edges)
    return sorted(
        (doc_id, len(shingles[doc_id]), component_ids[doc_id]) for doc_id in shingles
    )


def apply_random_edits(rng, text, n_edits):
    words = text.split()
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randrange(2)] = rng.choices(
            ["so", "ok", "no"], k=rng.randrange(2)
        )
    return " ".join(words)


@given(TOKEN_SETS, TOKEN_SETS, st.integers(1, 30))
def test_suffix_filter_matches_exact_overlap_check(x, y, min_overlap):
    result = has_min_overlap(np.array(sorted(x)), np.array(sorted(y)), min_overlap)

    assert result == (len(x & y) >= min_overlap)


@pytest.mark.parametrize(("threshold", "length"), [(0.8, 5), (0.9, 2)])
def test_near_duplicate_groups_match_brute_force(spark, monkeypatch, threshold, length):
    monkeypatch.setattr(jaccard_join, "_PAIRS_PER_POSTING", 0)
    rng = random.Random(length)
    texts = [random_text(seed, 30 + 20 * seed) for seed in range(5)]
    for _ in range(250):
        texts.append(apply_random_edits(rng, rng.choice(texts), rng.randrange(4)))
    rows = list(zip(rng.sample(range(-100, 900), len(texts)), texts, strict=True))

    result = similar_documents(
        documents(spark, rows), threshold, length, block_bytes=20_000
    )

    expected = brute_force(rows, threshold, length)
    assert 10 < len({component for *_, component in expected}) < 200
    assert sorted(result.collect()) == expected


def test_pairs_and_link_counts_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "_POSTINGS_PER_TILE", 16)
    rng = random.Random(7)
    texts = [random_text(seed, 60 + 20 * seed) for seed in range(4)]
    for _ in range(300):
        texts.append(apply_random_edits(rng, rng.choice(texts), rng.randrange(3)))
    texts += [None, "", "", "two words", "Two  words", *[random_text(9, 30_000)] * 2]
    rows = list(zip(rng.sample(range(-100, 900), len(texts)), texts, strict=True))

    pairs = find_similar_pairs(documents(spark, [*rows, *rows[:20], (None, texts[0])]))

    shingles, edges = sets_and_links(rows, 0.8, 5)
    degrees = Counter(doc_id for edge in edges for doc_id in edge)
    canonical = {
        a: min(b for b in degrees if shingles[a] == shingles[b]) for a in degrees
    }
    exact_pairs = {
        (canonical[doc_id], doc_id, True)
        for doc_id in canonical
        if canonical[doc_id] != doc_id
    }
    near_pairs = {
        (*sorted([canonical[a], canonical[b]]), False)
        for a, b in edges
        if canonical[a] != canonical[b]
    }
    assert len(exact_pairs) > 20 and len(near_pairs) > 100
    assert sorted(pairs.collect()) == sorted(exact_pairs | near_pairs)
    assert sorted(count_links(pairs).collect()) == sorted(
        (a, canonical[a], degrees[a]) for a in canonical
    )


def test_stored_documents_match_reference_sql(spark, sample_dir):
    assert_agrees_with_sql(spark, sample_dir, queries.similar_document_groups)


def test_large_near_duplicate_group_avoids_all_pairs_comparison(spark, monkeypatch):
    text = random_text(1, 120)
    pair_counts = []
    original_verify = jaccard_join._PairVerifier._verified
    rows = [(doc_id, f"{text} {doc_id}") for doc_id in range(1500)]

    def verify_spy(verifier, pairs):
        pair_counts.append(pairs.count())
        return original_verify(verifier, pairs)

    monkeypatch.setattr(jaccard_join._PairVerifier, "_verified", verify_spy)
    result = similar_documents(documents(spark, rows))

    assert {row.component_id for row in result.collect()} == {0}
    assert sum(pair_counts) < 2 * len(rows)


def test_prunes_templated_page_pairs_below_threshold(spark, monkeypatch):
    template = random_text(-1, 170)
    candidate_counts = []
    original_check = jaccard_join._PairVerifier.check
    rows = [
        (doc_id, f"{template} {random_text(doc_id, 30)}") for doc_id in range(2, 500)
    ]

    def check_spy(verifier, candidates):
        candidate_counts.append(candidates.count())
        original_check(verifier, candidates)

    monkeypatch.setattr(jaccard_join._PairVerifier, "check", check_spy)
    result = similar_documents(documents(spark, rows))

    assert sorted(result.collect()) == brute_force(rows, 0.8, 5)
    assert sum(candidate_counts) < len(rows)


def test_tiles_are_bounded_and_cover_each_unconnected_pair_once(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "_POSTINGS_PER_TILE", 10)
    postings = spark.range(120).selectExpr(
        *["7 token", "0 position", "id doc_id", "id set_id", "50 + id % 7 size"],
        *["greatest(id, 59) component_id", "id % 3 = 0 in_front"],
    )
    joined_df = postings.join(jaccard_join._multi_component_tokens(postings), "token")

    candidates = jaccard_join._unconnected_pairs(joined_df).collect()

    assert sorted((row.x.set_id, row.y.set_id) for row in candidates) == [
        (x, y)
        for x in range(0, 120, 3)
        for y in range(120)
        if max(x, y) > 59 and x % 7 <= y % 7
    ]
    assert (
        max(Counter((row.row, row.column) for row in candidates).values())
        < len(candidates) / 10
    )


def test_links_missed_by_leader_comparison_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "_POSTINGS_PER_TILE", 16)
    rng = random.Random(3)
    words = random_text(3, 20).split()
    rows = [
        (doc_id, " ".join(rng.sample(words, rng.randint(8, 14))))
        for doc_id in range(500)
    ]

    result = similar_documents(documents(spark, rows), shingle_words=1)

    expected = brute_force(rows, 0.8, 1)
    assert 300 < len({component for *_, component in expected}) < 480
    assert sorted(result.collect()) == expected


def test_deduplication_handles_edge_cases_and_exact_threshold(spark):
    words = random_text(1, 9).split()
    long_text = random_text(2, 60_000)
    rows = [
        *[(1, " ".join(words)), (2, " ".join(words[:8])), (3, " ".join(words[:7]))],
        *[(4, "Short TEXT"), (5, "short\ttext\n"), (6, "É"), (7, "é")],
        *[(8, ""), (9, " "), (10, None), (None, "short text")],
        *[(11, long_text), (11, long_text), (12, long_text + " end")],
    ]
    input_df = documents(spark, rows)

    deduplicated_df = drop_near_duplicates(input_df)

    assert deduplicated_df.columns == input_df.columns
    ids = sorted(row.doc_id or 0 for row in deduplicated_df.collect())
    assert ids == [0, 1, 3, 4, 6, 7, 8, 9, 10, 11]


def test_empty_input_returns_no_rows(spark):
    assert similar_documents(documents(spark, [])).collect() == []
    assert count_links(find_similar_pairs(documents(spark, []))).collect() == []


@pytest.mark.parametrize("max_task_links", [0, 1000])
def test_single_task_and_distributed_components_match(spark, max_task_links):
    chain = random.Random(1).sample(range(200), 200)
    edges = spark.createDataFrame(
        [*pairwise(chain), (501, 500), (7, 7)], "a long, b long"
    )

    components = smallest_reachable(edges, store, max_task_links)

    assert dict(components.collect()) == dict.fromkeys(range(1, 200), 0) | {501: 500}
