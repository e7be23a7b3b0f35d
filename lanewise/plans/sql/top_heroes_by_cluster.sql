-- The ten most-picked catalogued heroes of each cluster, with their share of its picks.
WITH counts AS (
    SELECT
        cluster, p.hero_id, count(*) AS picks,
        100 * count(*) / sum(count(*)) OVER (PARTITION BY cluster) AS "percent"
    FROM (SELECT cluster, unnest(players) AS p FROM match_archive WHERE cluster IS NOT NULL)
    GROUP BY cluster, p.hero_id
)
SELECT
    cluster,
    row_number() OVER (PARTITION BY cluster ORDER BY picks DESC, hero_id)::INTEGER AS place,
    hero_id, localized_name, picks, "percent"
FROM counts JOIN heroes ON id = hero_id
QUALIFY place <= 10
