"""Test that shards are balanced, contiguous Hilbert curve ranges, clustered in every dimension."""

import random
import zlib
from collections import Counter
from itertools import pairwise, product

import pyarrow as pa
import pytest

from lanewise.llm import queries
from lanewise.llm.hilbert_shards import (
    assign_hilbert_shards,
    with_hilbert_index,
    write_shards,
)
from lanewise.sources.paths import SharedPath
from tests.llm.support import documents, make_df_with_clashing_columns
from tests.support.records import read_stored_rows


def assert_balanced_contiguous_shards(rows, n_shards):
    sorted_rows = sorted(rows, key=lambda row: (row.shard, row.slot))
    sizes = Counter(row.shard for row in rows)
    expected_slots = [
        (shard, slot) for shard in range(n_shards) for slot in range(sizes[shard])
    ]
    assert [(row.shard, row.slot) for row in sorted_rows] == expected_slots
    assert max(sizes.values()) - min(sizes[shard] for shard in range(n_shards)) <= 1
    assert all(a.curve_index <= b.curve_index for a, b in pairwise(sorted_rows))


@pytest.mark.parametrize(("n_axes", "bits"), [(1, 4), (2, 1), (2, 5), (3, 3), (4, 2)])
def test_curve_visits_every_cell_in_unit_steps(spark, n_axes, bits):
    axes = [f"x{axis}" for axis in range(n_axes)]
    cells = [(list(cell), *cell) for cell in product(range(2**bits), repeat=n_axes)]

    indexed_df = with_hilbert_index(
        spark.createDataFrame(cells, ["cell", *axes]), axes, bits
    )

    path = sorted(indexed_df.collect(), key=lambda row: row.curve_index)
    assert [row.curve_index for row in path] == list(range(len(cells)))
    for prev_cell, next_cell in pairwise(row.cell for row in path):
        assert sum(abs(a - b) for a, b in zip(prev_cell, next_cell, strict=True)) == 1


def test_written_shards_are_squares_of_the_quantile_grid(spark, tmp_path, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    grid = [(f"name {x:02}", y**5) for x in range(32) for y in range(32)]
    random.Random(1).shuffle(grid)
    df = spark.createDataFrame(
        [(n, *cell) for n, cell in enumerate(grid)], ["doc_id", "x", "y"]
    )

    sharded_df = assign_hilbert_shards(df, ["x", "y"], 16)
    manifest = write_shards(
        sharded_df, ["x", "y"], SharedPath(spark, tmp_path / "shards")
    )

    assert_balanced_contiguous_shards(sharded_df.collect(), 16)
    assert sorted(manifest.drop("shard").collect()) == [
        (64, f"name {x:02}", f"name {x + 7:02}", y**5, (y + 7) ** 5)
        for x, y in product(range(0, 32, 8), repeat=2)
    ]


def test_assigns_slots_to_nulls_ties_and_duplicates(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    columns = {
        "doc_id": [None, None, 1, 1, *range(2, 99)],
        "source": [None, "rare"] + ["hot"] * 99,
        "lang": pa.nulls(101, pa.string()),
        "shard": ["stale"] * 101,
    }
    input_df = make_df_with_clashing_columns(spark, columns)

    result = assign_hilbert_shards(input_df, ["source", "lang"], 8)

    assert_balanced_contiguous_shards(result.collect(), 8)
    output_rows = result.drop("curve_index", "shard", "slot").collect()
    assert Counter(output_rows) == Counter(input_df.drop("shard").collect())


@pytest.mark.parametrize("n_rows", [0, 3])
def test_fewer_rows_than_shards(spark, n_rows):
    rows = [(doc_id, "x" * 500_000 * doc_id) for doc_id in range(n_rows)]

    result = assign_hilbert_shards(documents(spark, rows), ["doc_id"], 8).collect()

    assert len({row.shard for row in result}) == n_rows
    assert all(row.slot == 0 for row in result)


def test_assigns_every_sample_document_to_a_shard(spark, sample_dir):
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in read_stored_rows(sample_dir, "documents")
    }

    rows = queries.document_shards(spark, sample_dir).collect()

    assert_balanced_contiguous_shards(rows, 8)
    expected = [
        (key, len(text) + 1, zlib.crc32(text), "rows") for key, text in texts.items()
    ]
    assert sorted(row[:4] for row in rows) == sorted(expected)
