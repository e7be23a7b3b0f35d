-- The pairs of named accounts that shared a side at least three times.
WITH latest AS (
    SELECT * FROM match_archive
    QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY fetched_at DESC) = 1
),
seats AS (
    SELECT match_id, start_time, radiant_win, p.account_id, min(p.player_slot) < 128 AS is_radiant
    FROM (SELECT match_id, start_time, radiant_win, unnest(players) AS p FROM latest)
    WHERE p.account_id <> 4294967295 AND p.player_slot IS NOT NULL
    GROUP BY ALL
)
SELECT
    a.account_id AS account_a, b.account_id AS account_b, count(*) AS games,
    count(*) FILTER (a.radiant_win = is_radiant) AS wins, max(a.start_time) AS last_start_time
FROM seats AS a JOIN seats AS b USING (match_id, is_radiant)
WHERE a.account_id < b.account_id
GROUP BY a.account_id, b.account_id
HAVING count(*) >= 3
