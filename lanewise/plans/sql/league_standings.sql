-- Each registered team's record and place in each league.
WITH results AS (
    SELECT * FROM match_archive
    QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY fetched_at DESC) = 1
),
sightings AS (
    SELECT * FROM match_summaries
    QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY fetched_at DESC) = 1
),
games AS (
    SELECT
        leagueid, unnest([radiant_team_id, dire_team_id]) AS team_id,
        unnest([radiant_win, NOT radiant_win]) AS won
    FROM results JOIN sightings USING (match_id)
    WHERE radiant_win IS NOT NULL AND leagueid <> 0
),
records AS (
    SELECT
        leagueid, team_id, count(*) AS games, count(*) FILTER (won) AS wins,
        count(*) FILTER (NOT won) AS losses
    FROM games WHERE team_id <> 0
    GROUP BY leagueid, team_id
)
SELECT *, rank() OVER (PARTITION BY leagueid ORDER BY wins DESC, losses)::INTEGER AS place
FROM records
