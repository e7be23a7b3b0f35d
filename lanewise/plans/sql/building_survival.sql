-- For each building of each side, how often it stood at the end and what its fall meant.
WITH latest AS (
    SELECT * FROM match_archive
    QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY fetched_at DESC) = 1
),
statuses AS (
    SELECT
        radiant_win,
        unnest(['tower', 'tower', 'barracks', 'barracks']) AS building,
        unnest([true, false, true, false]) AS is_radiant,
        unnest([
            tower_status_radiant, tower_status_dire, barracks_status_radiant, barracks_status_dire
        ]) AS status
    FROM latest
),
buildings AS (
    SELECT *, (radiant_win = is_radiant)::INTEGER AS won, (status >> bit_no) & 1 AS stood
    FROM (SELECT *, unnest(range(if(building = 'tower', 11, 6))) AS bit_no FROM statuses)
    WHERE radiant_win IS NOT NULL AND status IS NOT NULL
)
SELECT
    building, is_radiant, bit_no::INTEGER AS "position", count(*) AS n_matches,
    avg(stood) AS survival_rate, avg(won) FILTER (stood = 1) AS win_rate_if_standing,
    avg(won) FILTER (stood = 0) AS win_rate_if_fallen
FROM buildings
GROUP BY ALL
