-- Radiant's chance at each sighting, by naive Bayes on the mirrored rows of the archive.
WITH numbered AS (
    SELECT row_number() OVER () AS row_no, radiant_win, players FROM match_archive
    WHERE radiant_win IS NOT NULL
),
training AS (
    SELECT p.hero_id, radiant_win = (p.player_slot < 128) AS won
    FROM (SELECT row_no, radiant_win, unnest(players) AS p FROM numbered)
    QUALIFY count(DISTINCT won) OVER (PARTITION BY row_no) = 2
),
weights AS (
    SELECT hero_id, ln(1 + count(*) FILTER (won)) - ln(1 + count(*) FILTER (NOT won)) AS weight
    FROM training WHERE hero_id IN (SELECT id FROM heroes)
    GROUP BY hero_id
),
sightings AS (
    SELECT match_id, fetched_at, players FROM match_summaries
    QUALIFY row_number() OVER (PARTITION BY match_id, fetched_at) = 1
),
seats AS (
    SELECT match_id, fetched_at, p.hero_id, p.player_slot < 128 AS is_radiant
    FROM (SELECT match_id, fetched_at, unnest(players) AS p FROM sightings)
    WHERE p.player_slot IS NOT NULL
)
SELECT
    match_id, fetched_at,
    1 / (1 + exp(coalesce(sum(if(is_radiant, -weight, weight)), 0))) AS radiant_win_probability
FROM seats LEFT JOIN weights USING (hero_id)
GROUP BY match_id, fetched_at
HAVING count(DISTINCT is_radiant) = 2
