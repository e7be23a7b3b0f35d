"""Deterministic assignment of matches to training sets, test sets and folds.

The assignment is a hash of the seed and ``match_id``. All rows of a match therefore land in the
same split, regardless of partitioning, task retries or newly added matches.
"""

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, pmod, xxhash64

SPLIT_SEED = 1234
TEST_PERCENT = 30


def match_fold(n_folds: int, seed: int = SPLIT_SEED) -> Column:
    """Assign each match a uniformly distributed fold index in ``[0, n_folds)``."""
    return pmod(xxhash64(lit(seed), col("match_id")), lit(n_folds)).cast("int")


def is_test_match(seed: int = SPLIT_SEED, test_percent: int = TEST_PERCENT) -> Column:
    """Check whether a match belongs to the held-out test set."""
    return match_fold(100, seed) < test_percent
