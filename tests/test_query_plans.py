"""Tests that physical plans include the optimizations needed for large inputs."""

import re

import pytest

from lanewise.jobs import all_jobs
from lanewise.operators.lineups import pooled_matchups
from lanewise.schemas import DETAIL_PLAYER, PLAYER

# Jobs that consist of a single lazy query, mapped to the player fields left after schema pruning.
PLAYER_FIELDS_READ = {
    "most_played_heroes": "hero_id",
    "top_heroes_by_cluster": "hero_id",
    "weekly_hero_trends": "hero_id",
    "hero_win_rates": "player_slot hero_id",
    "hero_pair_synergy": "player_slot hero_id",
    "hero_counters": "player_slot hero_id",
    "similar_lineup_records": "player_slot hero_id",
    "matchup_vectors": "player_slot hero_id",
    "team_lineup_bags": "player_slot hero_id",
    "item_bags": "player_slot item_0 item_1 item_2 item_3 item_4 item_5",
    "item_win_rates": "player_slot item_0 item_1 item_2 item_3 item_4 item_5",
    "skill_openings": "player_slot hero_id ability_upgrades level",
    "account_careers": "account_id player_slot hero_id kills deaths assists",
    "account_streaks": "account_id player_slot",
    "frequent_teammates": "account_id player_slot",
    "play_sessions": "account_id",
    "approx_active_accounts": "account_id",
    "reconcile_summaries": "account_id player_slot hero_id",
    "leaver_impact": "player_slot leaver_status",
    "cluster_peak_concurrency": "",
    "league_standings": "",
    "sequence_gaps": "",
    "side_balance": "",
}


@pytest.fixture
def plan_of(spark, sample_dir, capsys):
    def explain(job_name):
        all_jobs()[job_name](spark, sample_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(("name", "fields"), PLAYER_FIELDS_READ.items())
def test_plans_prune_fields_and_avoid_python_udfs_and_cross_joins(
    plan_of, name, fields
):
    plan = plan_of(name)

    scanned_fields = set(
        re.findall(r"\w+", " ".join(re.findall(r"ReadSchema: .*", plan)))
    )
    assert scanned_fields & {*PLAYER.names, *DETAIL_PLAYER.names} == set(fields.split())
    assert not re.search("Python|InArrow|CartesianProduct|NestedLoopJoin", plan)


@pytest.mark.parametrize(
    "name",
    [
        "most_played_heroes",
        "weekly_hero_trends",
        "hero_pair_synergy",
        "matchup_vectors",
        "item_win_rates",
    ],
)
def test_ratio_and_mirroring_jobs_scan_archive_once(plan_of, name):
    assert len(re.findall(r"Location: .*match_archive", plan_of(name))) == 1


@pytest.mark.parametrize("name", ["top_item_builds", "skill_openings"])
def test_top_k_applies_partial_limit_before_shuffle(plan_of, name):
    assert re.search(r"row_number\(\), \d+, Partial", plan_of(name))


def test_match_deduplication_uses_partial_aggregation(plan_of):
    assert "partial_max_by" in plan_of("account_careers")


@pytest.mark.parametrize("name", ["matchup_vectors", "team_lineup_bags"])
def test_lineups_shuffle_once_before_exploding_players(plan_of, name):
    plan_nodes = re.split(r"\n\(\d+\) ", plan_of(name))[1:]

    first_shuffle_index = next(
        i for i, node in enumerate(plan_nodes) if node.startswith("Exch")
    )
    assert not any(
        node.startswith("Generate") for node in plan_nodes[:first_shuffle_index]
    )
    assert sum(node.startswith("Exchange") for node in plan_nodes) == 1


def test_heavily_duplicated_match_is_aggregated_before_shuffle(spark, capsys):
    def make_player_expr(slot, hero):
        return f"named_struct('player_slot', {slot}, 'hero_id', {hero})"

    matches_df = spark.range(1_000_001).selectExpr(
        "id div 1000000 AS match_id",
        "true AS radiant_win",
        f"array({make_player_expr(0, 'id % 2')}, {make_player_expr(1, 'NULL')}, {make_player_expr(128, 'id % 4')}) AS players",
    )

    matchups_df = pooled_matchups(matches_df)

    matchups_df.explain()
    assert re.search(
        r"keys=\[match_id\S+ won\S+ hero_id.*partial_count", capsys.readouterr().out
    )
    assert [
        (dict(row.winners), dict(row.losers)) for row in sorted(matchups_df.collect())
    ] == [
        ({0: 500_000, 1: 500_000, None: 1_000_000}, dict.fromkeys(range(4), 250_000)),
        ({0: 1, None: 1}, {0: 1}),
    ]


def test_flattening_players_needs_no_shuffle(plan_of):
    assert "Exchange" not in plan_of("player_outcomes")


@pytest.mark.parametrize(
    "name", ["hero_counters", "level_timings", "history_paging_faults"]
)
def test_expensive_expressions_are_not_duplicated_in_filters(plan_of, name):
    assert not re.search(r"Condition : .*(lambdafunction|from_json)", plan_of(name))
