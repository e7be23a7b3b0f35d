"""Tests for win prediction model quality and train/test isolation."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.wrapper import JavaEstimator
from pyspark.sql import Observation
from pyspark.sql.functions import count

from lanewise.models.classifiers import accuracy, naive_bayes
from lanewise.models.matchups import MatchupModel, suggest_picks
from lanewise.models.prediction import predict_by_items
from lanewise.operators.lineups import decided_drafts
from lanewise.plans import features, heroes, prediction
from lanewise.schemas import ITEM_SLOTS
from lanewise.sources.paths import SharedPath
from lanewise.sources.tables import read_tables
from tests.support.compare import assert_same_rows, read_report_rows, collect_rows
from tests.support.learning import (
    naive_bayes_probability,
    catalogue_ids,
    filter_decided_two_sided,
    counts,
    read_latest_versions,
    fit_logistic_weights,
    mirrored_examples,
    players_with_slots,
    split_by_side,
    sigmoid,
)
from tests.support.records import (
    make_catalogue,
    make_match,
    match,
    player,
    read_stored_rows,
    write_tables,
)

PERCEPTRON_PARAMS = {"maxIter": 100, "tol": 1e-4, "seed": 1234, "blockSize": 64}


def get_win_label(match_row, player_row):
    return int(match_row["radiant_win"] == (player_row["player_slot"] < 128))


def group_heroes_by_match_and_label(data_dir, outcomes=(True, False)):
    """Return hero IDs grouped by (match_id, label)."""
    teams = defaultdict(list)
    for row in read_stored_rows(data_dir, "match_archive"):
        for player_row in (
            players_with_slots(row) if row["radiant_win"] in outcomes else []
        ):
            teams[row["match_id"], get_win_label(row, player_row)].append(
                player_row["hero_id"]
            )
    return teams


def expected_matchup_vectors(data_dir):
    teams = group_heroes_by_match_and_label(data_dir, [True])
    hero_ids = catalogue_ids(data_dir)
    return {
        (match_id, label): counts(hero_ids, team, teams[match_id, 1 - label])
        for (match_id, label), team in teams.items()
        if (match_id, 1 - label) in teams
    }


def column(rows, name):
    return np.array([row[name] for row in rows])


def assert_holdout_split_and_model_quality(rows, vectors, output_dir, margin):
    """Assert that the split is by match and accuracy is near a logistic regression baseline or better."""
    is_test = column(rows, "is_test")
    labels = column(rows, "label")
    match_splits = {(row["match_id"], row["is_test"]) for row in rows}
    assert len(match_splits) == len(dict(match_splits))
    assert np.mean([in_test_set for _, in_test_set in match_splits]) == pytest.approx(
        0.3, abs=0.04
    )

    design_matrix = np.column_stack([vectors, np.ones(len(rows))])
    weights = fit_logistic_weights(design_matrix[~is_test], labels[~is_test])
    baseline_accuracy = ((design_matrix @ weights > 0) == labels)[is_test].mean()
    model_accuracy = (column(rows, "prediction") == labels)[is_test].mean()
    assert model_accuracy >= max(baseline_accuracy - margin, 0.55)

    (reported,) = read_report_rows(output_dir, "accuracy")
    assert reported["n_test"] == is_test.sum()
    assert reported["accuracy"] == pytest.approx(model_accuracy)
    assert reported["error"] == pytest.approx(1 - model_accuracy)


@pytest.fixture
def fits(monkeypatch):
    """Record the estimator params and sorted training match IDs of every MLlib fit call."""
    fit_calls, original_fit = [], JavaEstimator._fit

    def spy_fit(estimator, df):
        params = {
            param.name: value for param, value in estimator.extractParamMap().items()
        }
        fit_calls.append(
            (params, sorted(df.select("match_id").toArrow()[0].to_pylist()))
        )
        return original_fit(estimator, df)

    monkeypatch.setattr(JavaEstimator, "_fit", spy_fit)
    return fit_calls


def assert_one_fit_on_all_training_rows(fit_calls, rows, **expected_params):
    ((params, match_ids),) = fit_calls
    assert {name: params[name] for name in expected_params} == expected_params
    assert match_ids == sorted(row["match_id"] for row in rows if not row["is_test"])


@pytest.mark.parametrize(
    ("data", "margin"), [("sample_dir", 0.11), ("large_dir", 0.06)]
)
def test_single_lineup_predicts_wins(request, spark, tmp_path, fits, data, margin):
    data_dir = request.getfixturevalue(data)
    teams = group_heroes_by_match_and_label(data_dir)
    hero_ids = catalogue_ids(data_dir)

    rows = collect_rows(prediction.win_by_team(spark, data_dir, tmp_path))

    team_sizes = sorted(
        (row["match_id"], row["label"], row["n_players"]) for row in rows
    )
    assert team_sizes == sorted((*key, len(team)) for key, team in teams.items())
    vectors = [counts(hero_ids, teams[row["match_id"], row["label"]]) for row in rows]
    assert_holdout_split_and_model_quality(rows, vectors, tmp_path, margin)
    assert_one_fit_on_all_training_rows(
        fits, rows, layers=[len(hero_ids), 10, 10, 2], **PERCEPTRON_PARAMS
    )


@pytest.mark.parametrize(
    ("data", "margin"), [("sample_dir", 0.11), ("large_dir", 0.08)]
)
def test_both_lineups_predict_wins(request, spark, tmp_path, fits, data, margin):
    data_dir = request.getfixturevalue(data)
    matchups = expected_matchup_vectors(data_dir)
    n_heroes = len(catalogue_ids(data_dir))

    rows = collect_rows(prediction.win_by_both_teams(spark, data_dir, tmp_path))

    keys = [(row["match_id"], row["label"]) for row in rows]
    assert sorted(keys) == sorted(matchups)
    assert_holdout_split_and_model_quality(
        rows, [matchups[key] for key in keys], tmp_path, margin
    )
    assert_one_fit_on_all_training_rows(
        fits, rows, layers=[2 * n_heroes, 15, 2], **PERCEPTRON_PARAMS
    )


def test_items_predict_wins(spark, sample_dir, tmp_path, fits):
    item_ids = [0, *catalogue_ids(sample_dir, "shop_items")]
    examples = sorted(
        (
            (
                row["match_id"],
                player_row["player_slot"],
                get_win_label(row, player_row),
            ),
            counts(item_ids, [player_row[slot] for slot in ITEM_SLOTS]).tolist(),
        )
        for row in read_stored_rows(sample_dir, "match_archive")
        for player_row in players_with_slots(row)
        if row["radiant_win"] is not None
    )
    key_columns = ["match_id", "player_slot", "label"]

    rows = (
        prediction.win_by_items(spark, sample_dir, tmp_path)
        .orderBy(key_columns)
        .collect()
    )

    assert [row[:3] for row in rows] == [key for key, _ in examples]
    assert_holdout_split_and_model_quality(
        rows, [vector for _, vector in examples], tmp_path, margin=0.06
    )
    assert_one_fit_on_all_training_rows(
        fits, rows, numTrees=256, maxDepth=10, impurity="gini"
    )


def test_naive_bayes_fits_only_on_training_matches(spark, data_dir):
    matchups = expected_matchup_vectors(data_dir)

    rows = collect_rows(prediction.win_by_both_teams_bayes(spark, data_dir))

    assert len(rows) == len(matchups)
    vectors = np.array([matchups[row["match_id"], row["label"]] for row in rows])
    is_training = ~column(rows, "is_test")
    expected = naive_bayes_probability(
        vectors[is_training], column(rows, "label")[is_training], vectors
    )
    assert column(rows, "win_probability") == pytest.approx(expected)
    is_unambiguous = abs(expected - 0.5) > 1e-9
    assert (column(rows, "prediction") == (expected > 0.5))[is_unambiguous].all()


def test_feature_importance_ranks_predictive_item_first(spark, tmp_path):
    def make_players(match_id):
        noise = {"item_1": 3 * (match_id % 2), "item_2": 5}
        return [player(0, item_0=9, **noise), player(128, item_0=match_id % 3, **noise)]

    matches = [match(match_id, make_players(match_id)) for match_id in range(200)]
    data_dir = write_tables(
        tmp_path, match_archive=matches, shop_items=make_catalogue(1, 2, 3, 5, 9)
    )
    # Using an Observation makes the session non-serializable; the random forest must still work.
    spark.range(1).observe(Observation(), count("*")).collect()

    rows = prediction.item_importance(spark, data_dir, tmp_path / "out").collect()

    assert [row.place for row in rows] == [1, 2, 3, 4, 5, 6]
    assert (rows[0].item_id, rows[0].name) == (9, "entry_9")
    assert (rows[-1].item_id, rows[-1].importance) == (5, 0)
    assert sum(row.importance for row in rows) == pytest.approx(1)
    assert read_report_rows(tmp_path / "out", "accuracy")[0]["accuracy"] == 1


def test_max_training_rows_samples_whole_matches_and_scores_all_rows(
    spark, sample_dir, fits
):
    tables = read_tables(spark, sample_dir, "match_archive", "shop_items")
    forest = RandomForestClassifier(numTrees=32, maxDepth=10, seed=1)

    result = predict_by_items(*tables, forest, max_training_rows=5000)

    ((_, match_ids),) = fits
    train_row_counts = dict(
        result.predictions.filter("NOT is_test").groupBy("match_id").count().collect()
    )
    assert sum(train_row_counts.values()) > 15_000
    assert len(match_ids) == pytest.approx(5000, rel=0.15)
    assert Counter(match_ids).items() <= train_row_counts.items()
    assert accuracy(result.predictions.filter("is_test")).first().accuracy > 0.65


@pytest.mark.parametrize(
    ("data", "margin"), [("sample_dir", 0.15), ("large_dir", 0.08)]
)
def test_cross_validation_uses_out_of_fold_predictions(
    request, spark, tmp_path, data, margin
):
    data_dir = request.getfixturevalue(data)
    matches = {
        row["match_id"]: row
        for row in filter_decided_two_sided(read_latest_versions(data_dir))
    }
    hero_ids = catalogue_ids(data_dir)

    rows = collect_rows(
        prediction.win_model_cross_validation(spark, data_dir, tmp_path)
    )

    assert sorted(column(rows, "match_id")) == sorted(matches)
    reported = {
        (r["model"], r["fold"]): r for r in read_report_rows(tmp_path, "fold_accuracy")
    }
    mean_accuracy = Counter()
    for fold in range(3):
        test_rows = [row for row in rows if row["fold"] == fold]
        train_matches = [
            matches[row["match_id"]] for row in rows if row["fold"] != fold
        ]
        vectors = np.array(
            [
                counts(hero_ids, *split_by_side(matches[row["match_id"]]))
                for row in test_rows
            ]
        )
        expected = naive_bayes_probability(
            *mirrored_examples(train_matches, hero_ids), vectors
        )
        assert len(test_rows) == pytest.approx(len(rows) / 3, rel=0.1)
        assert column(test_rows, "bayes_probability") == pytest.approx(expected)
        for model in ("bayes", "perceptron"):
            predicted_win = column(test_rows, f"{model}_probability") >= 0.5
            fold_accuracy = (predicted_win == column(test_rows, "radiant_win")).mean()
            assert reported[model, fold]["accuracy"] == pytest.approx(fold_accuracy)
            mean_accuracy[model] += fold_accuracy / 3
    assert mean_accuracy["perceptron"] >= mean_accuracy["bayes"] - margin
    assert read_report_rows(tmp_path, "best_model")[0]["model"] == max(
        mean_accuracy, key=mean_accuracy.get
    )


def test_calibration_bins_cover_test_set(spark, sample_dir, tmp_path):
    rows = collect_rows(prediction.win_model_calibration(spark, sample_dir, tmp_path))

    test_rows = collect_rows(
        spark.read.parquet(f"{tmp_path}/predictions").filter("is_test")
    )
    probabilities = column(test_rows, "win_probability")
    labels = column(test_rows, "label")
    assert column(rows, "n_examples").sum() == len(test_rows)
    # A probability of exactly 1 belongs to the top bin.
    bins = np.minimum(np.floor(probabilities * 10), 9) / 10
    for row in rows:
        in_bin = bins == row["from_probability"]
        assert row["predicted_rate"] == pytest.approx(probabilities[in_bin].mean())
        assert row["win_rate"] == pytest.approx(labels[in_bin].mean())


def test_predicted_and_observed_win_rates_correlate_on_large_dataset(spark, large_dir):
    rows = collect_rows(prediction.win_model_calibration(spark, large_dir))

    assert (
        np.corrcoef(column(rows, "predicted_rate"), column(rows, "win_rate"))[0, 1]
        > 0.9
    )


@pytest.mark.parametrize(
    ("data", "agreement"), [("sample_dir", 0.25), ("large_dir", 0.7)]
)
def test_open_matches_are_scored_by_saved_model(
    request, spark, tmp_path, data, agreement
):
    data_dir = request.getfixturevalue(data)
    hero_ids = catalogue_ids(data_dir)
    archive = read_stored_rows(data_dir, "match_archive")
    decided_ids = {row["match_id"] for row in archive if row["radiant_win"] is not None}
    drafts = sorted(
        (row["match_id"], row["start_time"], *split_by_side(row))
        for row in read_latest_versions(data_dir, "match_summaries")
        if all(split_by_side(row)) and row["match_id"] not in decided_ids
    )

    rows = (
        prediction.score_open_matches(spark, data_dir, tmp_path)
        .orderBy("match_id")
        .collect()
    )

    assert [row[:2] for row in rows] == [draft[:2] for draft in drafts]
    weights = fit_logistic_weights(
        *mirrored_examples(
            filter_decided_two_sided(read_latest_versions(data_dir)), hero_ids
        )
    )
    baseline = [sigmoid(counts(hero_ids, *draft[2:]) @ weights) for draft in drafts]
    assert (
        np.corrcoef(column(rows, "radiant_win_probability"), baseline)[0, 1]
        >= agreement
    )

    reordered_df = spark.createDataFrame(
        [
            (match_id, start, radiant[::-1], dire[::-1])
            for match_id, start, radiant, dire in drafts
        ],
        "match_id long, start_time long, radiant array<long>, dire array<long>",
    )
    loaded_model = MatchupModel.load(SharedPath(spark, tmp_path / "win_model"))
    assert loaded_model.heroes.ids == tuple(hero_ids)
    assert loaded_model.score_drafts(reordered_df).collect() == rows


def read_incomplete_drafts(data_dir):
    """Yield (key, allies, opponents, available heroes) for each side with a pending pick."""
    hero_ids = catalogue_ids(data_dir)
    for row in read_latest_versions(data_dir, "match_summaries"):
        picked_ids = {p["hero_id"] for p in row["players"] or [] if p}
        for is_radiant, (allies, opponents) in (
            (True, split_by_side(row)),
            (False, split_by_side(row)[::-1]),
        ):
            if 0 in allies:
                yield (row["match_id"], is_radiant), allies, opponents, sorted(
                    set(hero_ids) - picked_ids
                )


def test_suggests_top_available_heroes_by_win_probability(spark, data_dir):
    tables = read_tables(spark, data_dir, "match_archive", "heroes", "match_summaries")
    model = MatchupModel.fit(decided_drafts(tables[0]), tables[1], naive_bayes())
    hero_ids = catalogue_ids(data_dir)
    train_data = mirrored_examples(
        filter_decided_two_sided(read_latest_versions(data_dir)), hero_ids
    )

    result = suggest_picks(model, tables[2])

    expected = []
    for key, allies, opponents, available in read_incomplete_drafts(data_dir):
        vectors = np.array(
            [counts(hero_ids, [*allies, hero], opponents) for hero in available]
        )
        top_picks = sorted(
            zip(
                naive_bayes_probability(*train_data, vectors).tolist(),
                available,
                strict=True,
            )
        )[:-4:-1]
        for rank, (probability, hero) in enumerate(top_picks, start=1):
            values = (*key, rank, len(available), hero, probability)
            expected.append(dict(zip(result.columns, values, strict=True)))
    assert_same_rows(collect_rows(result), expected)


def test_perceptron_suggests_heroes_with_high_win_rates(spark, large_dir):
    win_rates = dict(
        heroes.hero_win_rates(spark, large_dir).select("hero_id", "win_rate").collect()
    )

    rows = prediction.next_pick_suggestions(spark, large_dir).collect()

    keys = [key for key, *_ in read_incomplete_drafts(large_dir)]
    assert sorted(row[:3] for row in rows) == sorted(
        (*key, rank) for key in keys for rank in (1, 2, 3)
    )
    assert np.mean([win_rates[row.hero_id] or 0.5 for row in rows]) > 0.52


def test_hero_strengths_match_reference_logistic_regression(spark, data_dir):
    matches = filter_decided_two_sided(read_stored_rows(data_dir, "match_archive"))
    hero_ids = catalogue_ids(data_dir)
    radiant, dire = (
        np.array([counts(hero_ids, split_by_side(row)[side]) for row in matches])
        for side in (0, 1)
    )
    weights = fit_logistic_weights(radiant - dire, column(matches, "radiant_win"))

    rows = heroes.hero_strength_ratings(spark, data_dir).orderBy("hero_id").collect()

    assert [row[:2] for row in rows] == list(
        zip(hero_ids, (radiant + dire).sum(0), strict=True)
    )
    assert column(rows, "odds_factor") == pytest.approx(np.exp(weights), rel=1e-10)


def test_hero_strengths_stay_finite_when_one_hero_always_wins(spark, tmp_path):
    matches = [make_match(1, [1] * 40, [2])] * 50 + [
        make_match(2, [3], [1], radiant_win=False)
    ]
    data_dir = write_tables(
        tmp_path, match_archive=matches, heroes=make_catalogue(1, 2, 3, 4)
    )

    rows = heroes.hero_strength_ratings(spark, data_dir).orderBy("hero_id").collect()

    weights = np.log(column(rows, "odds_factor"))
    design_matrix = np.array([[40, -1, 0, 0]] * 50 + [[-1, 0, 1, 0]])
    labels = column(matches, "radiant_win")
    assert (
        sigmoid(design_matrix @ weights) - labels
    ) @ design_matrix + weights == pytest.approx(0, abs=1e-8)
    assert rows[3] == (4, 0, 1.0)


def test_train_test_split_depends_only_on_match_id_and_seed(
    spark, sample_dir, tmp_path
):
    archive = read_stored_rows(sample_dir, "match_archive")
    subset_dir = write_tables(tmp_path, match_archive=archive[::-3])

    rows = features.train_test_split(spark, sample_dir).collect()

    assert {row.match_id: row.n_rows for row in rows} == Counter(
        column(archive, "match_id")
    )
    assert abs(column(rows, "is_train").mean() - 0.7) <= 2 / len(rows) ** 0.5
    match_splits = {(row.match_id, row.is_train) for row in rows}
    assert (
        set(features.train_test_split(spark, subset_dir).drop("n_rows").collect())
        < match_splits
    )
    assert (
        set(features.train_test_split(spark, sample_dir, 5).drop("n_rows").collect())
        != match_splits
    )
