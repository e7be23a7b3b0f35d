-- The trios that at least one in a thousand teams of three or more heroes holds.
WITH numbered AS (SELECT row_number() OVER () AS row_no, players FROM match_archive),
members AS (
    SELECT DISTINCT row_no, p.player_slot < 128 AS is_radiant, p.hero_id
    FROM (SELECT row_no, unnest(players) AS p FROM numbered)
    WHERE p.player_slot IS NOT NULL AND p.hero_id IN (SELECT id FROM heroes)
),
teams AS (SELECT row_no, is_radiant FROM members GROUP BY ALL HAVING count(*) >= 3)
SELECT
    a.hero_id AS hero_a, b.hero_id AS hero_b, c.hero_id AS hero_c, count(*) AS n_teams,
    (SELECT count(*) FROM teams) AS all_teams
FROM members AS a
JOIN members AS b USING (row_no, is_radiant)
JOIN members AS c USING (row_no, is_radiant)
WHERE a.hero_id < b.hero_id AND b.hero_id < c.hero_id
GROUP BY a.hero_id, b.hero_id, c.hero_id
HAVING 1000 * count(*) >= (SELECT count(*) FROM teams)
