"""Test that LSH collision counting finds the same near-duplicates as an all-pairs comparison."""

import math

import numpy as np
import pyarrow as pa
import pytest

from lanewise.llm import embedding_dedup, queries
from lanewise.llm.embedding_dedup import LshSearch, find_near_duplicate_vectors
from tests.llm.support import min_id_components, make_df_with_clashing_columns
from tests.support.records import read_stored_rows


def embeddings(spark, rows):
    types = {
        "vec_id": pa.int64(),
        "embedding": pa.list_(pa.float64()),
        "label": pa.int32(),
    }
    columns = enumerate(types.items())
    arrays = {
        name: pa.array([row[n] for row in rows], dtype) for n, (name, dtype) in columns
    }
    return make_df_with_clashing_columns(spark, arrays)


def unit(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def brute_force(rows):
    ids, vectors, labels = map(np.array, zip(*rows, strict=True))
    adjacency = (unit(vectors) @ unit(vectors).T >= 0.93) & (labels[:, None] == labels)
    components = min_id_components(ids, ids[np.argwhere(adjacency)])
    degrees = zip(ids, adjacency.sum(axis=1) - 1, strict=True)
    return sorted(
        (key, degree, components[key], components[key] == key)
        for key, degree in degrees
    )


def test_lsh_recalls_pairs_at_threshold_with_few_false_positives():
    rng = np.random.default_rng(1)
    queries = unit(rng.normal(size=(2000, 64)))
    noise = rng.normal(size=(2000, 64))
    orthogonal = unit(noise - queries * np.vecdot(noise, queries)[:, None])
    neighbours = 0.93 * queries + math.sqrt(1 - 0.93**2) * orthogonal

    def find_candidates(search):
        return np.hstack(
            [np.stack(pairs) for pairs in search.candidates(queries, neighbours)]
        )

    high_recall = find_candidates(LshSearch())
    low_recall = find_candidates(LshSearch(recall=0.8))

    assert (high_recall[0] == high_recall[1]).sum() == 2000
    assert high_recall.shape[1] < 2500
    assert 1800 <= (low_recall[0] == low_recall[1]).sum() < 2000


@pytest.mark.parametrize(
    "vectors_per_cell", [8192, 120, 50], ids=["whole", "tiles", "cells"]
)
def test_near_duplicates_match_brute_force(spark, monkeypatch, vectors_per_cell):
    rows_per_wave = []
    original_map_groups = embedding_dedup.map_groups

    def map_groups_spy(tiles, *args):
        rows_per_wave.append(sum(row["count"] for row in tiles.count().collect()))
        return original_map_groups(tiles, *args)

    monkeypatch.setattr(embedding_dedup, "map_groups", map_groups_spy)
    monkeypatch.setattr(embedding_dedup, "_LEAST_WAVE_ROWS", 3000)
    rng = np.random.default_rng(2)
    centroids = rng.normal(size=(40, 24))[np.maximum(rng.integers(-30, 40, 600), 0)]
    vectors = centroids + rng.normal(size=centroids.shape) * rng.uniform(
        0.05, 0.4, (600, 1)
    )
    vectors[500:] = vectors[rng.integers(0, 5, 100)]
    labels = (rng.random(600) < 0.1).astype(int)
    rows = list(
        zip(
            rng.permutation(600).tolist(),
            vectors.tolist(),
            labels.tolist(),
            strict=True,
        )
    )

    result = find_near_duplicate_vectors(
        embeddings(spark, rows), vectors_per_cell=vectors_per_cell
    )

    assert sorted(result.collect()) == brute_force(rows)
    assert max(rows_per_wave) < 4500
    assert (len(rows_per_wave) > 1) == (vectors_per_cell == 50)


def test_sample_vectors_match_brute_force(spark, sample_dir):
    rows = [tuple(row.values()) for row in read_stored_rows(sample_dir, "embeddings")]

    assert sorted(queries.embedding_groups(spark, sample_dir).collect()) == brute_force(
        rows
    )


def test_invalid_or_incompatible_rows_have_no_duplicates(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors)]
    rows += [(20, [1.0, 1.0], None), (21, [1.0, 1.0], None), (22, [1.0, 1.0], 2)]
    rows += [(23, [1.0, 1.0, 0.0], 1), (None, [1.0, 1.0], 1)]
    duplicates = [
        (30, [1e300, 1e300], 1),
        (31, [1e-300, 1e-300], 1),
        (31, [1e-300, 1e-300], 1),
    ]

    result = find_near_duplicate_vectors(embeddings(spark, rows + duplicates)).collect()

    expected = [(row[0], 0, row[0], True) for row in rows]
    expected += [(30, 2, 30, True), (31, 2, 30, False), (31, 2, 30, False)]
    assert sorted(map(tuple, result), key=repr) == sorted(expected, key=repr)


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_vectors(embeddings(spark, [])).collect() == []
