-- The hero and item ids in play that their catalogue lacks.
WITH entries AS (SELECT match_id, start_time, unnest(players) AS p FROM match_archive),
uses AS (
    SELECT match_id, start_time, 'hero' AS kind, p.hero_id AS id FROM entries
    UNION ALL
    SELECT
        match_id, start_time, 'item',
        unnest([p.item_0, p.item_1, p.item_2, p.item_3, p.item_4, p.item_5])
    FROM entries
),
known AS (SELECT 'hero' AS kind, id FROM heroes UNION ALL SELECT 'item', id FROM shop_items)
SELECT
    kind, id, count(*) AS n_uses, count(DISTINCT match_id) AS n_matches,
    min(start_time) AS first_start_time, max(start_time) AS last_start_time
FROM uses ANTI JOIN known USING (kind, id)
WHERE id <> 0
GROUP BY kind, id
