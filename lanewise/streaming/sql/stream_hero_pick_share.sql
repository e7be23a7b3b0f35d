-- The picks, wins and pick share of each picked hero once every row has arrived.
WITH entries AS (SELECT radiant_win, unnest(players) AS p FROM match_archive)
SELECT
    id AS hero_id, localized_name, count(*) AS picks,
    count(*) FILTER (radiant_win = (p.player_slot < 128)) AS wins,
    100 * count(*) / (SELECT count(*) FROM entries) AS "percent"
FROM entries JOIN heroes ON id = p.hero_id
GROUP BY id, localized_name
