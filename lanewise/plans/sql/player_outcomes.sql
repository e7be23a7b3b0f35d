-- One row per stored player, with their side and whether they won.
SELECT
    match_id, start_time, p.player_slot < 128 AS is_radiant,
    radiant_win = (p.player_slot < 128) AS winner, p.*
FROM (SELECT match_id, start_time, radiant_win, unnest(players) AS p FROM match_archive)
