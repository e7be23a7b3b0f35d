-- Radiant's win rate and the mean match length by cluster, lobby type and mode, with subtotals.
WITH labelled AS (
    SELECT
        coalesce(cluster::VARCHAR, 'unknown') AS site,
        coalesce(lobby_type::VARCHAR, 'unknown') AS lobby,
        coalesce(game_mode::VARCHAR, 'unknown') AS rules, radiant_win, duration
    FROM match_archive WHERE radiant_win IS NOT NULL
)
SELECT
    coalesce(site, 'all') AS cluster, coalesce(lobby, 'all') AS lobby_type,
    coalesce(rules, 'all') AS game_mode, count(*) AS n_matches,
    count(*) FILTER (radiant_win) AS radiant_wins, avg(radiant_win::INTEGER) AS radiant_win_rate,
    avg(duration) AS mean_duration
FROM labelled
GROUP BY CUBE (site, lobby, rules)
HAVING count(*) > 0
