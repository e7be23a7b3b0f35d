"""Tests for scratch directories on shared storage, broadcast size limits and session defaults."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from lanewise.operators.vocabulary import (
    MAX_CATALOGUE_SIZE,
    MAX_CATALOGUE_SIZE_SETTING,
    Vocabulary,
)
from lanewise.session import DEFAULT_SETTINGS, get_session, settings
from lanewise.sources.workspace import ScratchFolder, broadcast_if_small, new_folder


def make_stub_session(master, checkpoint_dir):
    """Return a mock SparkSession on which ``setCheckpointDir`` has not been called."""
    session = Mock()
    session.conf.get.return_value = checkpoint_dir
    context = session.sparkContext
    context.master = master
    context.getCheckpointDir.return_value = None
    context.setCheckpointDir = lambda folder: context.getCheckpointDir.configure_mock(
        return_value=folder
    )
    return session


def test_scratch_folders_use_configured_checkpoint_dir():
    cluster_session = make_stub_session("yarn", "hdfs:///shared")

    first_path, second_path = (
        str(new_folder(cluster_session, "scratch")) for _ in range(2)
    )

    assert first_path.startswith("hdfs:///shared/lanewise-scratch-")
    assert first_path != second_path


def test_only_local_session_falls_back_to_temp_dir():
    assert Path(
        str(new_folder(make_stub_session("local[2]", None), "scratch"))
    ).parent.is_dir()
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        new_folder(make_stub_session("yarn", None), "scratch")


@pytest.mark.parametrize(("max_rows", "is_broadcast"), [(100, True), (99, False)])
def test_lookup_is_broadcast_only_within_row_limit(
    spark, configure, capsys, max_rows, is_broadcast
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})

    joined_df = spark.range(1000).join(
        broadcast_if_small(spark.range(100), max_rows), "id"
    )

    joined_df.explain()
    assert ("BroadcastHashJoin" in capsys.readouterr().out) == is_broadcast
    assert joined_df.count() == 100


def test_vocabulary_rejects_oversized_catalogue(spark):
    with pytest.raises(ValueError, match="at most"):
        Vocabulary.of(spark.range(MAX_CATALOGUE_SIZE + 1))


def test_catalogue_size_limit_is_configurable(spark):
    with settings(spark, {MAX_CATALOGUE_SIZE_SETTING: "20000"}):
        assert len(Vocabulary.of(spark.range(20_000))) == 20_000

    assert spark.conf.get(MAX_CATALOGUE_SIZE_SETTING, None) is None


def test_scratch_folder_is_deleted_on_exception(spark):
    with pytest.raises(InterruptedError), ScratchFolder(spark) as folder:
        assert (folder / "table").replace_parquet(spark.range(3)).count() == 3
        raise InterruptedError

    assert not folder.exists()


def test_explicit_settings_override_defaults(spark):
    original_conf = spark.conf.getAll
    try:
        session = get_session(spark.sparkContext.appName)

        assert session.conf.get("spark.sql.session.timeZone") == "Pacific/Auckland"
        assert session.conf.get("spark.sql.adaptive.forceOptimizeSkewedJoin") == "true"
    finally:
        for key in DEFAULT_SETTINGS.keys() - original_conf.keys():
            spark.conf.unset(key)
