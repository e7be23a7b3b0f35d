-- Every set of catalogued items in at least one in 500 baskets, by listing all subsets.
WITH numbered AS (
    SELECT
        row_number() OVER () AS player_no,
        [p.item_0, p.item_1, p.item_2, p.item_3, p.item_4, p.item_5] AS items
    FROM (SELECT unnest(players) AS p FROM match_archive)
),
baskets AS (
    SELECT list_sort(list(DISTINCT id)) AS basket
    FROM (SELECT player_no, unnest(items) AS id FROM numbered) JOIN shop_items USING (id)
    GROUP BY player_no
),
subsets AS (
    SELECT list_filter(basket, lambda id, place: (mask >> (place - 1)) & 1 = 1) AS item_set
    FROM (SELECT basket, unnest(range(1, 1 << len(basket))) AS mask FROM baskets)
)
SELECT
    array_to_string(item_set, ',') AS item_ids, len(item_set)::INTEGER AS set_size,
    count(*) AS n_baskets, count(*) / (SELECT count(*) FROM baskets) AS support
FROM subsets
GROUP BY item_set
HAVING 500 * count(*) >= (SELECT count(*) FROM baskets)
