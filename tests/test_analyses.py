"""Test the five core analyses on raw files through the library API and the CLI."""

import json
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lanewise.analyses import ANALYSES, run_analysis
from lanewise.cli import main
from lanewise.jobs import all_jobs
from lanewise.plans.files import run_from_json_files, run_from_parquet_archive
from lanewise.schemas import ARCHIVE_LINE, MATCH
from lanewise.sources.archive import read_parquet_archive
from tests.support.compare import read_report_rows
from tests.support.decoding import (
    PayloadRejectedError,
    parse_json_object,
    cast_to_schema,
)
from tests.support.learning import (
    catalogue_ids,
    counts,
    fit_logistic_weights,
    players_with_slots,
    split_by_side,
)
from tests.support.records import (
    make_catalogue,
    match,
    player,
    served,
    read_stored_rows,
    write_tables,
)


@pytest.fixture
def raw_files(tmp_path):
    """Write two malformed lines and 60 synthetic 1v1 matches, all won by hero 1 with item 9."""
    matches = [
        match(
            2_400_000_000.0 + i,
            [
                player(0, 1, item_0=9, gold_per_min=600),
                player(128, 2 + i % 2, gold_per_min=200 + 200 * (i % 2)),
            ],
        )
        for i in range(60)
    ]
    lines = [
        json.dumps({"matches": [served(m) for m in matches[n::3]]}) for n in range(3)
    ]
    contents = {
        "matches.json": "\n".join([lines[0], '{"matches": [', "<html>", *lines[1:]]),
        "heroes.json": json.dumps({"result": {"heroes": make_catalogue(3, 1, 2, 1)}}),
        "items.json": json.dumps({"result": {"items": make_catalogue(9)}}),
    }
    for name, content in contents.items():
        (tmp_path / name).write_text(content)
    return [str(tmp_path / name) for name in contents]


@pytest.mark.parametrize(
    "analysis", [name for name in ANALYSES if name.startswith("win_by")]
)
def test_win_models_report_input_sizes_and_accuracy(
    spark, raw_files, tmp_path, analysis
):
    (row,) = run_analysis(spark, *raw_files, tmp_path / "out", analysis).collect()

    assert row[:4] == (60, 4, 1, 120)
    assert 0 < row.n_test == row.n_correct < 120
    assert read_report_rows(tmp_path / "out", "accuracy") == [
        row.asDict() | {"accuracy": 1}
    ]
    assert spark.read.parquet(f"{tmp_path}/out/unreadable_lines").count() == 2


@pytest.fixture(params=["json", "parquet"])
def analyse(request, spark, raw_files, tmp_path):
    """Return a function that runs an analysis and collects its rows, for each archive format."""
    archive_path, *catalogue_paths = raw_files
    if request.param == "parquet":
        spark.read.json(archive_path).write.parquet(
            archive_path := str(tmp_path / "matches.parquet")
        )

    def run(analysis, *columns):
        paths = (archive_path, *catalogue_paths, tmp_path / "out")
        result = run_analysis(spark, *paths, analysis, request.param)
        return result.select(*columns).collect()

    return run


@pytest.mark.parametrize("analysis", ["hero_roles", "hero_roles_nine_stats"])
def test_hero_roles_predicts_named_roles_from_raw_files(analyse, tmp_path, analysis):
    role_shares = analyse(analysis, "hero_id", "predicted_role", "percentage")

    assert role_shares == [(1, "carry", 100), (2, "support", 100), (3, "ganker", 100)]
    centre = read_report_rows(tmp_path / "out", "role_centres")[0]
    assert ("centre_hero_damage" in centre) == (analysis == "hero_roles_nine_stats")


def test_winner_hero_roles_excludes_losers(analyse):
    assert analyse("winner_hero_roles", "hero_id", "hero_points") == [(1, 60)]


def test_cluster_count_can_equal_hero_count(analyse):
    assert analyse("hero_count_clusters", "hero_id", "group_no") == [
        (1, 2),
        (2, 0),
        (3, 1),
    ]


def test_lineups_are_exported_from_raw_files(analyse, tmp_path):
    lineups = analyse("paired_lineups", "winner_team", "loser_team")

    assert sorted(lineups) == [([1], [2])] * 30 + [([1], [3])] * 30
    assert list((tmp_path / "out/paired_lineups").glob("*.json"))


def test_parquet_archive_doubles_are_truncated_or_null(spark, tmp_path):
    durations = [7.9, -7.9, float("nan"), 2.0**63, -1e30]
    matches = [{"engine": 1, "duration": value, "match_id": 5} for value in durations]
    pq.write_table(
        pa.table({"matches": [[*matches, None], [], None]}), tmp_path / "records"
    )

    matches_df = read_parquet_archive(spark, str(tmp_path / "records"))

    assert matches_df.schema.simpleString() == MATCH.simpleString()
    assert [row.duration for row in matches_df.collect()] == [
        7,
        -7,
        None,
        None,
        None,
        None,
    ]


def test_stored_parquet_records_are_analysed(spark, large_dir):
    records = read_stored_rows(large_dir, "archive_records")
    matches = [m for record in records for m in record["matches"] or []]
    teams = defaultdict(lambda: ([], []))
    for match_row in matches:
        if match_row and match_row["radiant_win"] and match_row["match_id"] is not None:
            for player_row in players_with_slots(match_row):
                if abs(player_row["player_slot"]) < 2**63:
                    teams[match_row["match_id"]][
                        player_row["player_slot"] >= 128
                    ].append(player_row["hero_id"])
    hero_ids = catalogue_ids(large_dir)

    rows = run_from_parquet_archive(spark, large_dir).collect()

    sizes = [
        (key, won, len(a + b))
        for key, (a, b) in teams.items()
        if a and b
        for won in (0, 1)
    ]
    assert sorted(row[:3] for row in rows) == sorted(sizes)
    assert {row.n_matches for row in rows} == {len(matches)}
    features = np.array(
        [counts(hero_ids, *teams[row.match_id][:: 2 * row.label - 1]) for row in rows]
    )
    labels, is_test, predictions = np.array(
        [(r.label, r.is_test, r.prediction) for r in rows], bool
    ).T
    weights = fit_logistic_weights(features[~is_test], labels[~is_test])
    baseline_accuracy = ((features @ weights > 0) == labels)[is_test].mean()
    assert (predictions == labels)[is_test].mean() >= baseline_accuracy - 0.15


def test_parquet_archive_with_inferred_schema_matches_json(spark, raw_files, tmp_path):
    json_path, *catalogue_paths = raw_files
    parquet_path = str(tmp_path / "matches.parquet")
    spark.read.json(json_path).write.parquet(parquet_path)

    from_json = run_analysis(
        spark, json_path, *catalogue_paths, tmp_path / "a", "most_played_heroes"
    )
    from_parquet = run_analysis(
        spark,
        parquet_path,
        *catalogue_paths,
        tmp_path / "b",
        "most_played_heroes",
        "parquet",
    )

    expected = [(1, "Entry 1", 60, 50), (2, "Entry 2", 30, 25), (3, "Entry 3", 30, 25)]
    assert from_json.collect() == from_parquet.collect() == expected


def test_unknown_analysis_fails_fast(spark, tmp_path):
    with pytest.raises(ValueError, match="choose from most_played_heroes"):
        run_analysis(spark, "matches", "heroes", "items", tmp_path, "luck")


def test_stored_payloads_are_analysed_as_json_files(spark, data_dir):
    def get_latest_catalogue_size(kind):
        files = [
            row
            for row in read_stored_rows(data_dir, "catalogue_files")
            if row["kind"] == kind
        ]
        for file in sorted(files, key=lambda row: (row["issued_on"], row["file_name"]))[
            ::-1
        ]:
            try:
                entries = parse_json_object(file["payload"])["result"].get(kind)
            except PayloadRejectedError:
                continue
            if isinstance(entries, list):
                return len(entries)

    matches = []
    for line in read_stored_rows(data_dir, "archive_lines"):
        try:
            document = parse_json_object(line["payload"])
            matches += cast_to_schema(
                document, ARCHIVE_LINE, lambda name: name != "matches"
            )["matches"]
        except PayloadRejectedError:
            continue
    radiant_wins = [m for m in matches if m and m["radiant_win"]]
    radiant, dire = (
        {m["match_id"] for m in radiant_wins if split_by_side(m)[n]} for n in (0, 1)
    )

    (row,) = run_from_json_files(spark, data_dir).collect()

    sizes = (
        len(matches),
        get_latest_catalogue_size("heroes"),
        get_latest_catalogue_size("items"),
    )
    assert row[:4] == (*sizes, 2 * len(radiant & dire - {None}))
    assert row.n_test / row.n_examples == pytest.approx(0.3, abs=0.2)
    assert row.accuracy == row.n_correct / row.n_test


def test_accuracy_is_null_without_heroes(spark, sample_dir, tmp_path):
    lines = read_stored_rows(sample_dir, "archive_lines")
    data_dir = write_tables(tmp_path, archive_lines=lines, catalogue_files=[])

    (row,) = run_from_json_files(spark, data_dir).collect()

    assert (row.n_heroes, row.n_items, row.n_correct, row.accuracy) == (0, 0, 0, None)
    assert row.n_examples > row.n_test > 0


@pytest.fixture
def command_line(spark, monkeypatch, capsys):
    """Return a function that runs a CLI command in the test Spark session and returns stdout."""
    monkeypatch.setattr("lanewise.cli.get_session", lambda app_name: spark)

    def run(*args):
        main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run


def test_cli_lists_all_jobs(command_line):
    assert [line.split()[0] for line in command_line("jobs").splitlines()] == list(
        all_jobs()
    )


def test_cli_saves_job_result(spark, command_line, sample_dir, tmp_path):
    save_path = tmp_path / "top"

    stdout = command_line(
        "run", "most_played_heroes", "--data", sample_dir, "--save", save_path
    )

    assert "localized_name" in stdout
    assert spark.read.parquet(str(save_path)).count() == 10
    with pytest.raises(SystemExit, match="use --save"):
        command_line(
            "run", "most_played_heroes", "--data", sample_dir, "--output", tmp_path
        )


def test_cli_analyses_raw_files(command_line, raw_files, tmp_path):
    matches, heroes, items = raw_files
    args = [
        "--matches",
        matches,
        "--heroes",
        heroes,
        "--items",
        items,
        "--output",
        tmp_path / "o",
    ]

    assert "Entry 1" in command_line(
        "analyse", *args, "--analysis", "most_played_heroes"
    )
    with pytest.raises(SystemExit, match="is not empty"):
        command_line("analyse", *args)
