-- Picks and win rate of every catalogued hero, overall and on each side.
WITH played AS (
    SELECT
        p.hero_id, p.player_slot < 128 AS is_radiant,
        (radiant_win = (p.player_slot < 128))::INTEGER AS won
    FROM (SELECT radiant_win, unnest(players) AS p FROM match_archive)
)
SELECT
    id AS hero_id, localized_name, count(played.hero_id) AS picks, count(won) AS decided,
    count(*) FILTER (won = 1) AS wins, avg(won) AS win_rate,
    avg(won) FILTER (is_radiant) AS radiant_win_rate,
    avg(won) FILTER (NOT is_radiant) AS dire_win_rate
FROM heroes LEFT JOIN played ON played.hero_id = id
GROUP BY id, localized_name
