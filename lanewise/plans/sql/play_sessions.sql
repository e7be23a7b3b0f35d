-- Each named account's sittings: matches without a break of more than an hour.
WITH latest AS (
    SELECT * FROM match_archive
    QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY fetched_at DESC) = 1
),
played AS (
    SELECT DISTINCT
        p.account_id, match_id, start_time,
        start_time + greatest(coalesce(duration, 0), 0) AS end_time
    FROM (SELECT match_id, start_time, duration, unnest(players) AS p FROM latest)
    WHERE p.account_id <> 4294967295
),
marked AS (
    SELECT *, coalesce(start_time - max(end_time) OVER earlier > 3600, true)::INTEGER AS opens
    FROM played
    WINDOW earlier AS (
        PARTITION BY account_id ORDER BY start_time, match_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
),
numbered AS (
    SELECT *, sum(opens) OVER (PARTITION BY account_id ORDER BY start_time)::INTEGER AS session_no
    FROM marked
)
SELECT
    account_id, session_no, min(start_time) AS session_start, max(end_time) AS session_end,
    count(*) AS n_matches
FROM numbered
GROUP BY account_id, session_no
