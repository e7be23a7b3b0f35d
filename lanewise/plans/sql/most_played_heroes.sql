-- The ten most-picked catalogued heroes, with their share of all picks.
WITH picks AS (SELECT unnest(players).hero_id AS hero_id FROM match_archive)
SELECT
    hero_id, localized_name, count(*) AS picks,
    100 * count(*) / (SELECT count(*) FROM picks) AS "percent"
FROM picks JOIN heroes ON id = hero_id
GROUP BY hero_id, localized_name
ORDER BY count(*) DESC, hero_id
LIMIT 10
