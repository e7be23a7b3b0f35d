-- Each side's games, wins and games on the same hero that ended before its match began.
WITH latest AS (
    SELECT * FROM match_archive
    QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY fetched_at DESC) = 1
), seats AS (
    SELECT match_id, start_time, start_time + greatest(coalesce(duration, 0), 0) AS end_time,
           p.account_id, nullif(p.hero_id, 0) AS hero, p.player_slot < 128 AS is_radiant,
           radiant_win = is_radiant AS won
    FROM (SELECT *, unnest(players) AS p FROM latest)
    WHERE p.account_id <> 4294967295 AND p.player_slot IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY match_id, p.account_id
                               ORDER BY p.player_slot, p.hero_id NULLS LAST) = 1
)
SELECT now.match_id, now.is_radiant, count(DISTINCT now.account_id) AS n_accounts,
       count(past.won) AS prior_games, count(*) FILTER (past.won) AS prior_wins,
       count(past.won) FILTER (past.hero = now.hero) AS hero_games
FROM seats now
LEFT JOIN seats past ON past.account_id = now.account_id AND past.end_time < now.start_time
GROUP BY now.match_id, now.is_radiant
