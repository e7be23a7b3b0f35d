-- Each pooled team's lineup and hero counts, labelled with its result.
WITH labelled AS (
    SELECT match_id, (radiant_win = (p.player_slot < 128))::INTEGER AS label, p.hero_id
    FROM (SELECT match_id, radiant_win, unnest(players) AS p FROM match_archive)
    WHERE radiant_win IS NOT NULL AND p.player_slot IS NOT NULL
),
vocabulary AS (SELECT id AS hero_id, row_number() OVER (ORDER BY id) - 1 AS idx FROM heroes),
lineups AS (
    SELECT match_id, label, coalesce(string_agg(hero_id, ',' ORDER BY hero_id), '') AS lineup
    FROM labelled GROUP BY match_id, label
),
entries AS (
    SELECT match_id, label, idx, count(*) AS n
    FROM labelled JOIN vocabulary USING (hero_id) GROUP BY ALL
)
SELECT
    match_id, label, lineup, (SELECT count(*) FROM heroes)::INTEGER AS n_features,
    coalesce(string_agg(idx || ':' || n, ',' ORDER BY idx), '') AS features
FROM lineups LEFT JOIN entries USING (match_id, label)
GROUP BY match_id, label, lineup
