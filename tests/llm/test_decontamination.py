"""Test that benchmark passages are detected after normalization, with no false positives."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from lanewise.llm import decontamination, queries
from lanewise.llm.decontamination import drop_contaminated, find_contamination
from lanewise.llm.words import TokenizedTexts
from tests.llm.support import (
    assert_agrees_with_sql,
    documents,
    make_overlapping_documents,
    random_text,
)


def benchmark(spark, rows):
    return spark.createDataFrame(rows, "item_id long, text string")


def brute_force(rows, items):
    def tokenize(text):
        return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())

    ngram_index = {}
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - 12, bool(words))):
            ngram_index.setdefault(tuple(words[start : start + 13]), set()).add(item_id)
    for doc_id, text in rows:
        words = tokenize(text)
        hits = set()
        matched_ids = set()
        for start in range(len(words)):
            for end in range(start + 1, min(start + 13, len(words)) + 1):
                if item_ids := ngram_index.get(tuple(words[start:end])):
                    hits.update(range(start, end))
                    matched_ids.update(map(str, item_ids - {None}))
        yield doc_id, len(words), len(hits), sorted(matched_ids), 20 * len(hits) >= len(
            words
        ) > 0


@pytest.mark.parametrize(
    "bytes_per_pass", [10**6, 400], ids=["one_pass", "several_passes"]
)
def test_hits_match_brute_force(spark, bytes_per_pass):
    rng = random.Random(1)
    passage = random_text(-1, 60).split()
    items = [
        (n, ", ".join(passage[n:][: rng.randrange(25)]).title())
        for n in range(0, 40, 4)
    ]
    items += [
        items[3],
        (100, items[3][1]),
        (None, "La-la"),
        (7, None),
        (8, "?!"),
        (9, "B a b"),
    ]
    rows = make_overlapping_documents(1, 80)
    rows += rows[:3]

    report = find_contamination(
        documents(spark, rows), benchmark(spark, items), bytes_per_pass=bytes_per_pass
    )

    assert sorted(report.drop("spans").collect()) == sorted(brute_force(rows, items))


def test_sample_documents_match_reference_sql(spark, sample_dir):
    assert_agrees_with_sql(spark, sample_dir, queries.benchmark_overlap)


def test_hash_collisions_do_not_cause_false_positives(monkeypatch):
    monkeypatch.setattr(
        TokenizedTexts,
        "hashes",
        property(lambda words: np.ones_like(words.starts, "u8")),
    )
    items = pa.table({"item_id": ["1", "2"], "text": ["a b", "c d"]})
    index = decontamination._BenchmarkIndex(items, 13)

    hit_mask, item_ids = index.occurrences(
        TokenizedTexts.of(pa.array(["b a c d"]), decontamination._NORMALIZATION_TABLE)
    )

    assert (hit_mask.tolist(), item_ids) == ([False, False, True, True], [{"2"}])


def test_spans_are_removed_from_original_text_and_never_cross_documents(spark):
    rows = [
        (1, "É: Red, FOX! red fox? Yes red"),
        (2, "fox red fox"),
        (3, "red fox."),
        (None, None),
    ]

    input_df = documents(spark, rows).coalesce(1)
    report = find_contamination(
        input_df, benchmark(spark, [(5, "red fox")]), cut_spans=True
    )

    assert report.select("spans", "clean_text").collect() == [
        ([(1, 5)], "É: ? Yes red"),
        ([(1, 3)], "fox "),
        ([(0, 2)], "."),
        ([], ""),
    ]


def test_drops_documents_with_at_least_five_percent_overlap(spark):
    item = random_text(1, 13)
    rows = [(n, f"{item} {random_text(2, n - 13)}") for n in (260, 261, 200_000)] + [
        (None, None)
    ]
    input_df = documents(spark, rows)

    clean_df = drop_contaminated(input_df, benchmark(spark, [(1, item)]))

    assert clean_df.collect() == input_df.collect()[1:]


def test_empty_tables(spark):
    report = find_contamination(documents(spark, [(1, "a b")]), benchmark(spark, []))

    assert report.collect() == [(1, 2, 0, [], [], False)]
    assert (
        find_contamination(documents(spark, []), benchmark(spark, [(1, "a")])).collect()
        == []
    )
