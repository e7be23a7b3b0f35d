-- The record of each pair of allied heroes, beside the mean of their separate win rates.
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
),
rated AS (SELECT *, avg(won::INTEGER) OVER (PARTITION BY hero_id) AS own_rate FROM members)
SELECT
    a.hero_id AS hero_a, b.hero_id AS hero_b, count(*) AS games, count(*) FILTER (a.won) AS wins,
    avg(a.won::INTEGER) AS win_rate, any_value(a.own_rate + b.own_rate) / 2 AS expected_rate
FROM rated AS a JOIN rated AS b USING (row_no, is_radiant)
WHERE a.hero_id < b.hero_id
GROUP BY a.hero_id, b.hero_id
