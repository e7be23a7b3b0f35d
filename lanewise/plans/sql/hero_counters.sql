-- Each hero's record against each other hero that it has met.
WITH numbered AS (
    SELECT row_number() OVER () AS row_no, radiant_win, players FROM match_archive
    WHERE radiant_win IS NOT NULL
),
members AS (
    SELECT DISTINCT
        row_no, p.player_slot < 128 AS is_radiant, radiant_win = (p.player_slot < 128) AS won,
        p.hero_id
    FROM (SELECT row_no, radiant_win, unnest(players) AS p FROM numbered)
    WHERE p.player_slot IS NOT NULL AND p.hero_id IN (SELECT id FROM heroes)
)
SELECT
    a.hero_id, b.hero_id AS opponent_id, count(*) AS games, count(*) FILTER (a.won) AS wins,
    avg(a.won::INTEGER) AS win_rate
FROM members AS a JOIN members AS b USING (row_no)
WHERE a.is_radiant <> b.is_radiant AND a.hero_id <> b.hero_id
GROUP BY a.hero_id, b.hero_id
