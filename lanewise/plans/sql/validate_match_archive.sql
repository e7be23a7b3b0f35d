-- One row per match and rule that its latest copy breaks.
WITH latest AS (
    SELECT * FROM match_archive
    QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY fetched_at DESC) = 1
),
entries AS (SELECT match_id, p.* FROM (SELECT match_id, unnest(players) AS p FROM latest))
SELECT match_id, 'no_outcome' AS rule FROM latest WHERE radiant_win IS NULL
UNION
SELECT match_id, 'null_match_field' FROM latest
WHERE list_count([
    duration, pre_game_duration, tower_status_radiant, tower_status_dire, barracks_status_radiant,
    barracks_status_dire, cluster, first_blood_time, lobby_type, human_players, leagueid,
    positive_votes, negative_votes, game_mode, flags, radiant_score, dire_score
]) < 17
UNION
SELECT match_id, 'no_players' FROM latest WHERE coalesce(len(players), 0) = 0
UNION
SELECT match_id, 'null_player_field' FROM entries
WHERE list_count([
    player_slot, hero_id, item_0, item_1, item_2, item_3, item_4, item_5, kills, deaths, assists,
    last_hits, denies, gold_per_min, xp_per_min, level
]) < 16
UNION
SELECT match_id, 'not_five_a_side' FROM entries GROUP BY match_id
HAVING count(*) FILTER (player_slot < 128) <> 5 OR count(*) FILTER (player_slot >= 128) <> 5
UNION
SELECT match_id, 'repeated_slot' FROM entries WHERE player_slot IS NOT NULL
GROUP BY match_id, player_slot HAVING count(*) > 1
UNION
SELECT match_id, 'repeated_hero' FROM entries WHERE hero_id <> 0
GROUP BY match_id, hero_id HAVING count(*) > 1
UNION
SELECT match_id, 'unknown_hero' FROM entries
WHERE hero_id IS NOT NULL AND hero_id NOT IN (SELECT id FROM heroes)
