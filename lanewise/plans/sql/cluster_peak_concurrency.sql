-- The most matches running at once on each cluster and day, counted at every start.
WITH latest AS (
    SELECT * FROM match_archive
    QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY fetched_at DESC) = 1
),
played AS (
    SELECT match_id, cluster, start_time, start_time + duration AS end_time
    FROM latest WHERE cluster IS NOT NULL AND duration > 0
),
at_starts AS (
    SELECT a.cluster, a.start_time, count(*) AS running
    FROM played AS a JOIN played AS b USING (cluster)
    WHERE b.start_time <= a.start_time AND a.start_time < b.end_time
    GROUP BY a.match_id, a.cluster, a.start_time
)
SELECT
    cluster, DATE '1970-01-01' + floor(start_time / 86400)::INTEGER AS start_date,
    count(*) AS n_started, max(running) AS peak_matches,
    first(start_time ORDER BY running DESC, start_time) AS peak_time
FROM at_starts
GROUP BY ALL
