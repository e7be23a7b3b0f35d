-- The groups of accounts that regular teammates link, by following every link.
WITH RECURSIVE latest AS (
    SELECT * FROM match_archive
    QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY fetched_at DESC) = 1
),
seats AS (
    SELECT match_id, start_time, radiant_win, p.account_id, min(p.player_slot) < 128 AS is_radiant
    FROM (SELECT match_id, start_time, radiant_win, unnest(players) AS p FROM latest)
    WHERE p.account_id <> 4294967295 AND p.player_slot IS NOT NULL
    GROUP BY ALL
),
links AS (
    SELECT a.account_id, b.account_id AS teammate
    FROM seats AS a JOIN seats AS b USING (match_id, is_radiant)
    WHERE a.account_id <> b.account_id
    GROUP BY a.account_id, b.account_id
    HAVING count(*) >= 3
),
reached (account_id, origin) AS (
    SELECT account_id, account_id FROM links
    UNION
    SELECT teammate, origin FROM reached JOIN links USING (account_id) WHERE origin < teammate
)
SELECT account_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached
GROUP BY account_id
