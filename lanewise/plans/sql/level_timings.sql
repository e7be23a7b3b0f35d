-- The fastest, mean and median time at which each hero reaches each level.
WITH latest AS (
    SELECT * FROM match_details
    QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY fetched_at DESC) = 1
),
numbered AS (
    SELECT row_number() OVER () AS player_no, p FROM (SELECT unnest(players) AS p FROM latest)
),
reached AS (
    SELECT hero_id, u.level AS hero_level, min(u.time) AS reached_at
    FROM (SELECT player_no, p.hero_id, unnest(p.ability_upgrades) AS u FROM numbered)
    WHERE hero_id IS NOT NULL AND u.level IS NOT NULL AND u.time IS NOT NULL
    GROUP BY player_no, hero_id, u.level
)
SELECT
    hero_id, hero_level, count(*) AS n_players, min(reached_at) AS fastest_time,
    avg(reached_at) AS mean_time, median(reached_at::DOUBLE) AS median_time
FROM reached
GROUP BY hero_id, hero_level
