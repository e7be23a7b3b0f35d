-- The five commonest final inventories of each catalogued hero.
WITH inventories AS (
    SELECT
        p.hero_id, radiant_win = (p.player_slot < 128) AS won,
        list_filter(
            [p.item_0, p.item_1, p.item_2, p.item_3, p.item_4, p.item_5], lambda id: id <> 0
        ) AS items
    FROM (SELECT radiant_win, unnest(players) AS p FROM match_archive)
),
builds AS (
    SELECT
        hero_id, array_to_string(list_sort(items), ',') AS build, count(*) AS games,
        count(*) FILTER (won) AS wins
    FROM inventories
    WHERE won IS NOT NULL AND len(items) > 0 AND hero_id IN (SELECT id FROM heroes)
    GROUP BY ALL
)
SELECT
    hero_id, row_number() OVER (PARTITION BY hero_id ORDER BY games DESC, build)::INTEGER AS place,
    build, games, wins
FROM builds
QUALIFY place <= 5
