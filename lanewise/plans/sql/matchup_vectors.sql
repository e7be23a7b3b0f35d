-- Both pooled lineups of each decided match as one vector, winners first and losers first.
WITH labelled AS (
    SELECT match_id, (radiant_win = (p.player_slot < 128))::INTEGER AS label, p.hero_id
    FROM (SELECT match_id, radiant_win, unnest(players) AS p FROM match_archive)
    WHERE radiant_win IS NOT NULL AND p.player_slot IS NOT NULL
),
vocabulary AS (SELECT id AS hero_id, row_number() OVER (ORDER BY id) - 1 AS idx FROM heroes),
examples AS (
    SELECT match_id, unnest([0, 1]) AS label
    FROM labelled GROUP BY match_id HAVING count(DISTINCT label) = 2
),
entries AS (
    SELECT match_id, label, place, count(*) AS n
    FROM (
        SELECT
            match_id, examples.label,
            idx + if(labelled.label = examples.label, 0, (SELECT count(*) FROM heroes)) AS place
        FROM examples JOIN labelled USING (match_id) JOIN vocabulary USING (hero_id)
    )
    GROUP BY ALL
)
SELECT
    match_id, label, (SELECT 2 * count(*) FROM heroes)::INTEGER AS n_features,
    coalesce(string_agg(place || ':' || n, ',' ORDER BY place), '') AS features
FROM examples LEFT JOIN entries USING (match_id, label)
GROUP BY match_id, label
