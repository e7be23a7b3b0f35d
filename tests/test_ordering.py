"""Test that operators that avoid sorting a whole group match a single window over the group."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, row_number, when

from lanewise.operators.accounts import streaks
from lanewise.operators.ordering import (
    with_row_numbers,
    with_range_slices,
    running_total,
)
from tests.support.records import make_df, match, player


@pytest.fixture(autouse=True)
def many_slices(configure):
    """Disable AQE partition coalescing, which would merge the small test data into one task."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})


@pytest.fixture
def skewed(spark):
    """Return a DataFrame with half its rows on key 0, across many positive and negative bands."""
    return spark.range(4000).select(
        when(col("id") % 2 == 0, 0).otherwise(col("id") % 101).alias("key"),
        ((col("id") - 2000) * 997).alias("position"),
        (col("id") % 7 - 3).alias("amount"),
    )


def test_hot_key_is_split_into_bounded_slices(skewed):
    slice_counts_df = (
        with_range_slices(skewed, "key", ["position"]).groupBy("key", "slice").count()
    )

    assert max(row["count"] for row in slice_counts_df.collect()) < 700


def test_rows_are_numbered_across_slices(skewed):
    window = Window.partitionBy("key")
    row_no = row_number().over(window.orderBy(desc("position"))) - 1
    expected_df = skewed.select("*", count("*").over(window), row_no)

    numbered_df = with_row_numbers(skewed, "key", [desc("position")])

    assert sorted(numbered_df.collect()) == sorted(expected_df.collect())


def test_running_totals_accumulate_across_bands(skewed):
    window = Window.partitionBy("key")
    total = F.sum("amount")
    expected_df = skewed.select(
        "*", total.over(window), total.over(window.orderBy("position"))
    )

    totals_df = running_total(skewed, ["key"], "position", "amount")

    assert sorted(totals_df.collect()) == sorted(expected_df.collect())


@pytest.mark.parametrize(
    ("results", "expected"),
    [
        ("W" * 40, (40, 0, 40)),
        ("L" * 40, (0, 40, -40)),
        ("WL" * 20, (1, 1, -1)),
        ("LL" + "W" * 17 + "LW" + "L" * 12 + "W" * 7, (17, 12, 7)),
    ],
)
def test_streaks_span_slice_boundaries(spark, results, expected):
    matches = [
        match(match_id, [player(0, account=5)], radiant_win=result == "W")
        for match_id, result in enumerate(results)
    ]

    assert streaks(make_df(spark, "match_archive", matches)).collect() == [
        (5, 40, *expected)
    ]
