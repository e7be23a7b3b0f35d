-- Per start date, how many matches were first fetched within each time of their start.
WITH firsts AS (
    SELECT start_time, floor(epoch(fetched_at))::BIGINT - start_time AS delay FROM match_archive
    QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY fetched_at) = 1
)
SELECT
    DATE '1970-01-01' + floor(start_time / 86400)::INTEGER AS start_date, count(*) AS n_matches,
    count(*) FILTER (delay <= 2 * 3600) AS within_2_hours,
    count(*) FILTER (delay <= 6 * 3600) AS within_6_hours,
    count(*) FILTER (delay <= 24 * 3600) AS within_24_hours,
    count(*) FILTER (delay <= 168 * 3600) AS within_168_hours,
    max(delay) AS longest_delay
FROM firsts
GROUP BY ALL
