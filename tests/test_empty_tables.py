"""Test that every job runs when the crawler has not stored any matches yet."""

import pytest

from lanewise.jobs import all_jobs
from lanewise.schemas import ARCHIVE_LINE, TABLES
from tests.support.records import make_catalogue, write_tables

# These jobs return one row per hero, item, role or run even without matches.
EMPTY_INPUT_ROW_COUNTS = {
    "hero_win_rates": 2,
    "hero_strength_ratings": 2,
    "item_win_rates": 1,
    "item_importance": 2,
    "refine_role_centres": 3,
    "run_from_json_files": 1,
}


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    tables = dict.fromkeys(TABLES, ()) | {
        "heroes": make_catalogue(1, 2),
        "shop_items": make_catalogue(3),
    }
    data_dir = write_tables(tmp_path_factory.mktemp("empty"), **tables)
    spark.createDataFrame([], ARCHIVE_LINE).write.parquet(
        f"{data_dir}/archive_records.parquet"
    )
    return data_dir


@pytest.mark.parametrize("name", all_jobs())
@pytest.mark.parametrize("data", ["empty_dir"])
def test_job_handles_empty_tables(job_results, name, data):
    assert job_results[name, data].result().num_rows == EMPTY_INPUT_ROW_COUNTS.get(
        name, 0
    )
