-- The three commonest orders in which each hero learns its first six abilities.
WITH latest AS (
    SELECT * FROM match_details
    QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY fetched_at DESC) = 1
),
numbered AS (
    SELECT row_number() OVER () AS player_no, radiant_win, p
    FROM (SELECT radiant_win, unnest(players) AS p FROM latest)
    WHERE p.hero_id IS NOT NULL
),
upgrades AS (
    SELECT
        player_no, p.hero_id, radiant_win = (p.player_slot < 128) AS won,
        unnest(p.ability_upgrades) AS u
    FROM numbered
),
openings AS (
    SELECT
        hero_id, won,
        array_to_string(list(u.ability ORDER BY u.level, u.time, u.ability)[:6], ',') AS opening
    FROM upgrades
    WHERE u.ability IS NOT NULL AND u.time IS NOT NULL AND u.level IS NOT NULL
    GROUP BY player_no, hero_id, won
    HAVING count(*) >= 6
)
SELECT
    hero_id,
    row_number() OVER (PARTITION BY hero_id ORDER BY count(*) DESC, opening)::INTEGER AS place,
    opening, count(*) AS games, count(*) FILTER (won) AS wins
FROM openings
GROUP BY hero_id, opening
QUALIFY place <= 3
