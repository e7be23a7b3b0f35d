-- For each hero, the three items whose hold rate lies furthest above that of all heroes.
WITH decided AS MATERIALIZED (
    SELECT
        row_number() OVER () AS player_no, p.hero_id, radiant_win = (p.player_slot < 128) AS won,
        [p.item_0, p.item_1, p.item_2, p.item_3, p.item_4, p.item_5] AS items
    FROM (SELECT radiant_win, unnest(players) AS p FROM match_archive)
    WHERE radiant_win IS NOT NULL AND p.player_slot IS NOT NULL
        AND p.hero_id IN (SELECT id FROM heroes)
),
holdings AS (
    SELECT DISTINCT *
    FROM (SELECT player_no, hero_id, won, unnest(items) AS item_id FROM decided)
    WHERE item_id IN (SELECT id FROM shop_items)
),
rates AS (
    SELECT
        hero_id, item_id, count(*) AS holders, count(*) FILTER (won) AS wins,
        count(*) / games AS hold_rate,
        sum(count(*)) OVER (PARTITION BY item_id) / (SELECT count(*) FROM decided) AS usual_rate
    FROM holdings JOIN (SELECT hero_id, count(*) AS games FROM decided GROUP BY ALL) USING (hero_id)
    GROUP BY hero_id, item_id, games
)
SELECT
    hero_id,
    row_number() OVER (PARTITION BY hero_id ORDER BY usual_rate - hold_rate, item_id)::INTEGER
        AS place,
    item_id, name, holders, wins, hold_rate, usual_rate
FROM rates JOIN shop_items ON id = item_id
QUALIFY place <= 3
