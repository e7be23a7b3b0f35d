-- Career totals and favourite hero of every account.
WITH latest AS (
    SELECT * FROM match_archive
    QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY fetched_at DESC) = 1
),
entries AS (
    SELECT match_id, start_time, radiant_win, p.*
    FROM (SELECT match_id, start_time, radiant_win, unnest(players) AS p FROM latest)
    WHERE p.account_id IS NOT NULL
),
favourites AS (
    SELECT account_id, hero_id AS favourite_hero
    FROM entries WHERE hero_id <> 0
    GROUP BY account_id, hero_id
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY count(*) DESC, hero_id) = 1
)
SELECT
    account_id, account_id = 4294967295 AS is_anonymous, count(*) AS appearances,
    count(DISTINCT match_id) AS n_matches,
    count(*) FILTER (radiant_win = (player_slot < 128)) AS wins,
    coalesce(sum(kills), 0)::BIGINT AS kills, coalesce(sum(deaths), 0)::BIGINT AS deaths,
    coalesce(sum(assists), 0)::BIGINT AS assists, count(DISTINCT nullif(hero_id, 0)) AS n_heroes,
    favourite_hero, min(start_time) AS first_start_time, max(start_time) AS last_start_time
FROM entries LEFT JOIN favourites USING (account_id)
GROUP BY account_id, favourite_hero
