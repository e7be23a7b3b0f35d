-- The winning and the losing heroes of every Radiant win, repeated rows pooled.
WITH seats AS (
    SELECT match_id, p.hero_id, p.player_slot < 128 AS won
    FROM (SELECT match_id, unnest(players) AS p FROM match_archive WHERE radiant_win)
)
SELECT
    match_id,
    coalesce(string_agg(hero_id, ',' ORDER BY hero_id) FILTER (won), '') AS winner_team,
    coalesce(string_agg(hero_id, ',' ORDER BY hero_id) FILTER (NOT won), '') AS loser_team
FROM seats
GROUP BY match_id
HAVING count(DISTINCT won) = 2
