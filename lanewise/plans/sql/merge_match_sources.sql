-- One row per match of any source, each field from the fullest source that has a value.
WITH a AS (
    SELECT * FROM match_archive
    QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY fetched_at DESC) = 1
),
d AS (
    SELECT * FROM match_details
    QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY fetched_at DESC) = 1
),
s AS (
    SELECT * FROM match_summaries
    QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY fetched_at DESC) = 1
)
SELECT
    match_id, a.fetched_at IS NOT NULL AS in_archive, d.fetched_at IS NOT NULL AS in_details,
    s.fetched_at IS NOT NULL AS in_summaries,
    coalesce(a.start_time, d.start_time, s.start_time) AS start_time,
    coalesce(a.lobby_type, d.lobby_type, s.lobby_type) AS lobby_type,
    coalesce(a.radiant_win, d.radiant_win) AS radiant_win,
    coalesce(a.duration, d.duration) AS duration,
    coalesce(nullif(len(a.players), 0), nullif(len(d.players), 0), len(s.players), 0)::INTEGER
        AS n_players,
    radiant_team_id, dire_team_id,
    CASE WHEN in_details THEN
        coalesce(list_sum(list_transform(d.players, lambda p: len(p.ability_upgrades))), 0)::BIGINT
    END AS n_upgrades
FROM a FULL JOIN d USING (match_id) FULL JOIN s USING (match_id)
