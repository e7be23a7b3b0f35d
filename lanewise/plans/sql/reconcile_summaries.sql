-- The matches whose latest summary and latest full record differ in header or players.
WITH summary AS (
    SELECT * FROM match_summaries
    QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY fetched_at DESC) = 1
),
archive AS (
    SELECT * FROM match_archive
    QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY fetched_at DESC) = 1
),
entries AS (
    SELECT match_id, p.account_id, p.player_slot, p.hero_id, 1 AS sign
    FROM (SELECT match_id, unnest(players) AS p FROM summary)
    UNION ALL
    SELECT match_id, p.account_id, p.player_slot, p.hero_id, -1
    FROM (SELECT match_id, unnest(players) AS p FROM archive)
),
balances AS (
    SELECT match_id, sum(sign) AS surplus
    FROM entries GROUP BY match_id, account_id, player_slot, hero_id
),
compared AS (
    SELECT
        match_id,
        summary.match_seq_num <> archive.match_seq_num OR summary.start_time <> archive.start_time
            OR summary.lobby_type IS DISTINCT FROM archive.lobby_type AS header_differs,
        coalesce(sum(surplus) FILTER (surplus > 0), 0)::BIGINT AS only_in_summary,
        coalesce(sum(-surplus) FILTER (surplus < 0), 0)::BIGINT AS only_in_archive
    FROM summary JOIN archive USING (match_id) LEFT JOIN balances USING (match_id)
    GROUP BY ALL
)
SELECT * FROM compared WHERE header_differs OR only_in_summary > 0 OR only_in_archive > 0
