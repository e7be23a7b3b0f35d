-- The sighted matches that have no stored outcome.
WITH stored AS (
    SELECT match_id, radiant_win FROM match_archive
    UNION ALL
    SELECT match_id, radiant_win FROM match_details
)
SELECT
    match_id, if(match_id IN (SELECT match_id FROM stored), 'undecided', 'absent') AS reason,
    count(DISTINCT fetched_at) AS n_sightings, min(fetched_at) AS first_seen,
    arg_max(start_time, fetched_at) AS start_time
FROM match_summaries
WHERE match_id NOT IN (SELECT match_id FROM stored WHERE radiant_win IS NOT NULL)
GROUP BY match_id
