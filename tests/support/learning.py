"""NumPy reference implementations for validating the distributed models."""

import numpy as np

from tests.support.records import read_stored_rows


def read_latest_versions(data_dir, table="match_archive"):
    versions = sorted(
        read_stored_rows(data_dir, table), key=lambda row: row["fetched_at"]
    )
    return list({row["match_id"]: row for row in versions}.values())


def players_with_slots(match):
    return [
        player
        for player in match["players"] or []
        if player and player["player_slot"] is not None
    ]


def split_by_side(match, field="hero_id"):
    radiant = [
        player[field]
        for player in players_with_slots(match)
        if player["player_slot"] < 128
    ]
    dire = [
        player[field]
        for player in players_with_slots(match)
        if player["player_slot"] >= 128
    ]
    return radiant, dire


def filter_decided_two_sided(matches):
    return [
        match
        for match in matches
        if match["radiant_win"] is not None and all(split_by_side(match))
    ]


def catalogue_ids(data_dir, table="heroes"):
    return sorted(row["id"] for row in read_stored_rows(data_dir, table))


def counts(ids, *teams):
    """Return the teams' count vectors over ``ids``, concatenated in team order."""
    return np.array([team.count(id_) for team in teams for id_ in ids], float)


def mirrored_examples(matches, ids):
    """Return features and labels with two examples per match: original and with sides swapped."""
    features = [
        counts(ids, *split_by_side(match)[::step])
        for match in matches
        for step in (1, -1)
    ]
    labels = [
        match["radiant_win"] == radiant_first
        for match in matches
        for radiant_first in (True, False)
    ]
    return np.array(features), np.array(labels, int)


def sigmoid(log_odds):
    return 1 / (1 + np.exp(-log_odds))


def fit_logistic_weights(features, labels):
    """Fit logistic regression weights, minimising log loss plus half their squared L2 norm."""
    weights = np.zeros(features.shape[1])
    for _ in range(25):
        probs = sigmoid(features @ weights)
        hessian = (features.T * (probs * (1 - probs))) @ features + np.identity(
            len(weights)
        )
        weights -= np.linalg.solve(hessian, (probs - labels) @ features + weights)
    return weights


def naive_bayes_probability(features, labels, test_features):
    """Predict P(label = 1) by multinomial naive Bayes with Laplace smoothing and uniform priors."""
    totals = np.array([features[labels == label].sum(0) + 1 for label in (0, 1)])
    log_probs = np.log(totals / totals.sum(1, keepdims=True))
    return sigmoid(test_features @ (log_probs[1] - log_probs[0]))


def nearest_centres(points, centres):
    """Return the index of each point's nearest centre and the squared distance to it."""
    squared_distances = np.array(
        [((points - centre) ** 2).sum(1) for centre in centres]
    )
    return squared_distances.argmin(0), squared_distances.min(0)


def kmeans_step(points, centres):
    """Run one k-means iteration and return the updated centres."""
    assignments, _ = nearest_centres(points, centres)
    return np.array(
        [
            points[assignments == i].mean(0) if i in assignments else centres[i]
            for i in range(len(centres))
        ]
    )


def assert_converged(points, centres):
    _, errors = nearest_centres(points, centres)
    _, next_errors = nearest_centres(points, kmeans_step(points, centres))
    assert next_errors.sum() >= 0.99 * errors.sum()
