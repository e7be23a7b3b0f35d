"""Test that each block receives corpus-wide counts for its keys, directly or through relays."""

import random
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pytest

from lanewise.llm import blocks
from lanewise.llm.arrays import mix64
from lanewise.llm.staging import store
from tests.llm.support import documents

N_BLOCKS = 100


def make_block_texts():
    """Generate one text of random numbers per block, a third of them a hot key; one is null."""
    rng = random.Random(1)
    samples = (
        [*rng.choices(range(20_000), k=400), *[7] * 200] for _ in range(N_BLOCKS - 1)
    )
    return [*(" ".join(map(str, sample)) for sample in samples), None]


def count_numbers(spark, texts):
    def extract_keys(block):
        words = " ".join(block["text"].drop_null().to_pylist()).split()
        numbers = np.array(list(map(int, words)), np.uint64)
        return SimpleNamespace(numbers=numbers, keys=mix64(numbers.copy()))

    def to_columns(extracted, counts):
        return {"number": extracted.numbers, "n": counts}

    doc_blocks = blocks.DocumentBlocks.of(
        documents(spark, list(enumerate(texts))), (), 1, store
    )
    return doc_blocks.map_with_counts(
        extract_keys, to_columns, "number long, n long"
    ).drop("block")


@pytest.mark.parametrize(("max_direct", "most_rows"), [(N_BLOCKS, N_BLOCKS), (10, 10)])
def test_counts_are_exact_and_relays_limit_fan_in(
    spark, monkeypatch, max_direct, most_rows
):
    texts = make_block_texts()
    rows_per_counter = Counter()
    original_answered = blocks._answered

    def answered_spy(requests_df):
        rows_per_counter.update(dict(requests_df.groupBy("counter").count().collect()))
        return original_answered(requests_df)

    monkeypatch.setattr(blocks, "MAX_DIRECT_BLOCKS", max_direct)
    monkeypatch.setattr(blocks, "_answered", answered_spy)
    result = count_numbers(spark, texts).groupBy("number", "n").count()

    expected = Counter(
        int(word) for text in filter(None, texts) for word in text.split()
    )
    assert sorted(result.collect()) == sorted(
        (number, n, n) for number, n in expected.items()
    )
    assert most_rows / 2 < max(rows_per_counter.values()) <= most_rows
