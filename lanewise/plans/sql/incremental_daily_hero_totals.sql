-- Picks and wins per start date and hero, over the latest copy of each match.
WITH latest AS (
    SELECT * FROM match_archive
    QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY fetched_at DESC) = 1
)
SELECT
    DATE '1970-01-01' + floor(start_time / 86400)::INTEGER AS start_date, p.hero_id,
    count(*) AS picks, count(radiant_win = (p.player_slot < 128)) AS decided,
    count(*) FILTER (radiant_win = (p.player_slot < 128)) AS wins
FROM (SELECT start_time, radiant_win, unnest(players) AS p FROM latest)
WHERE p.hero_id IS NOT NULL
GROUP BY ALL
