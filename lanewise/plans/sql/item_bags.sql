-- Each player's item counts, the empty slot included, labelled with their result.
WITH decided AS MATERIALIZED (
    SELECT
        row_number() OVER () AS player_no, match_id, p.player_slot,
        (radiant_win = (p.player_slot < 128))::INTEGER AS label,
        [p.item_0, p.item_1, p.item_2, p.item_3, p.item_4, p.item_5] AS items
    FROM (SELECT match_id, radiant_win, unnest(players) AS p FROM match_archive)
    WHERE radiant_win IS NOT NULL AND p.player_slot IS NOT NULL
),
vocabulary AS (
    SELECT id, row_number() OVER (ORDER BY id) - 1 AS idx
    FROM (SELECT id FROM shop_items UNION SELECT 0)
),
entries AS (
    SELECT player_no, idx, count(*) AS n
    FROM (SELECT player_no, unnest(items) AS id FROM decided) JOIN vocabulary USING (id)
    GROUP BY ALL
)
SELECT
    match_id, player_slot, label, (SELECT count(*) FROM vocabulary)::INTEGER AS n_features,
    coalesce(string_agg(idx || ':' || n, ',' ORDER BY idx), '') AS features
FROM decided LEFT JOIN entries USING (player_no)
GROUP BY player_no, match_id, player_slot, label
