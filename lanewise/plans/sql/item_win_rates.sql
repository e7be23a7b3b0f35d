-- How many players held each catalogued item, in how many slots, and how many of them won.
WITH decided AS (
    SELECT
        row_number() OVER () AS player_no, radiant_win = (p.player_slot < 128) AS won,
        [p.item_0, p.item_1, p.item_2, p.item_3, p.item_4, p.item_5] AS items
    FROM (SELECT radiant_win, unnest(players) AS p FROM match_archive)
    WHERE radiant_win IS NOT NULL AND p.player_slot IS NOT NULL
),
totals AS (
    SELECT
        id AS item_id, name, count(DISTINCT player_no) AS holders, count(player_no) AS copies,
        count(DISTINCT player_no) FILTER (won) AS wins
    FROM shop_items
    LEFT JOIN (SELECT player_no, won, unnest(items) AS id FROM decided) USING (id)
    GROUP BY id, name
)
SELECT
    *, wins / nullif(holders, 0) AS win_rate,
    holders / nullif((SELECT count(*) FROM decided), 0) AS hold_rate
FROM totals
