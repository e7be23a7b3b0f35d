-- Win rate and match length of teams by how many players left on each side.
WITH latest AS (
    SELECT * FROM match_archive
    QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY fetched_at DESC) = 1
),
teams AS (
    SELECT
        match_id, duration, radiant_win = (p.player_slot < 128) AS won,
        (count(*) FILTER (p.leaver_status >= 2))::INTEGER AS leavers
    FROM (SELECT match_id, duration, radiant_win, unnest(players) AS p FROM latest)
    GROUP BY ALL
)
SELECT
    own.leavers AS own_leavers, other.leavers AS opposing_leavers, count(*) AS teams,
    count(*) FILTER (own.won) AS wins, avg(own.won::INTEGER) AS win_rate,
    avg(own.duration) AS mean_duration
FROM teams AS own JOIN teams AS other USING (match_id)
WHERE own.won <> other.won
GROUP BY ALL
