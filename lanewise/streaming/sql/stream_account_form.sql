-- Each named account's last ten results once every row has arrived.
WITH results AS (
    SELECT p.account_id, start_time, match_id, radiant_win = (p.player_slot < 128) AS won
    FROM (SELECT * EXCLUDE (players), unnest(players) AS p FROM match_archive)
    WHERE p.account_id <> 4294967295 AND radiant_win IS NOT NULL AND p.player_slot IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY p.account_id, start_time, match_id ORDER BY fetched_at DESC, p.player_slot
    ) = 1
),
last_ten AS (
    SELECT * FROM results
    QUALIFY row_number() OVER (
        PARTITION BY account_id ORDER BY start_time DESC, match_id DESC
    ) <= 10
)
SELECT
    account_id, string_agg(if(won, 'W', 'L'), '' ORDER BY start_time, match_id) AS form,
    (count(*) FILTER (won))::INTEGER AS wins,
    last(match_id ORDER BY start_time, match_id) AS last_match_id
FROM last_ten
GROUP BY account_id
