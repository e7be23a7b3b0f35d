-- Distinct matches per cluster and hour, among the rows fetched within a day of their start.
SELECT
    cluster, floor(start_time / 3600)::BIGINT * 3600 AS hour_start,
    count(DISTINCT match_id) AS n_matches, max(duration) AS longest_duration
FROM match_archive
WHERE cluster IS NOT NULL AND epoch_us(fetched_at) <= (start_time + 86400) * 1000000
GROUP BY ALL
