-- Each named account's longest runs of wins and of losses, and its final run.
WITH latest AS (
    SELECT * FROM match_archive
    QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY fetched_at DESC) = 1
),
seats AS (
    SELECT match_id, start_time, radiant_win, p.account_id, min(p.player_slot) < 128 AS is_radiant
    FROM (SELECT match_id, start_time, radiant_win, unnest(players) AS p FROM latest)
    WHERE p.account_id <> 4294967295 AND p.player_slot IS NOT NULL
    GROUP BY ALL
),
numbered AS (
    SELECT
        account_id, radiant_win = is_radiant AS won,
        row_number() OVER (PARTITION BY account_id ORDER BY start_time, match_id) AS game_no,
        row_number() OVER (PARTITION BY account_id, won ORDER BY start_time, match_id) AS alike_no
    FROM seats WHERE radiant_win IS NOT NULL
),
runs AS (
    SELECT account_id, won, count(*) AS n, max(game_no) AS last_game
    FROM numbered GROUP BY account_id, won, game_no - alike_no
)
SELECT
    account_id, sum(n)::BIGINT AS games, coalesce(max(n) FILTER (won), 0) AS longest_win_streak,
    coalesce(max(n) FILTER (NOT won), 0) AS longest_loss_streak,
    arg_max(if(won, n, -n), last_game) AS current_streak
FROM runs
GROUP BY account_id
