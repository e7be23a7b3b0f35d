-- The latest copy of each match, with how often the match was stored and fetched.
SELECT
    match_id, DATE '1970-01-01' + floor(start_time / 86400)::INTEGER AS start_date, fetched_at,
    radiant_win, cluster, positive_votes, coalesce(len(players), 0)::INTEGER AS n_players,
    count(*) OVER (PARTITION BY match_id) AS n_rows,
    count(DISTINCT fetched_at) OVER (PARTITION BY match_id) AS n_fetches
FROM match_archive
QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY fetched_at DESC) = 1
