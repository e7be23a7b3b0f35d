-- Accuracy and log loss of naive Bayes in each week, trained on all earlier weeks.
WITH latest AS (
    SELECT * FROM match_archive
    QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY fetched_at DESC) = 1
),
seats AS (
    SELECT
        match_id, radiant_win, p.hero_id, p.player_slot < 128 AS is_radiant,
        date_trunc('week', DATE '1970-01-01' + floor(start_time / 86400)::INTEGER)::DATE
            AS week_start
    FROM (SELECT match_id, start_time, radiant_win, unnest(players) AS p FROM latest)
    WHERE radiant_win IS NOT NULL AND p.player_slot IS NOT NULL
    QUALIFY count(DISTINCT is_radiant) OVER (PARTITION BY match_id) = 2
),
weights AS (
    SELECT
        tested.week_start, hero_id,
        ln(1 + count(*) FILTER (radiant_win = is_radiant))
            - ln(1 + count(*) FILTER (radiant_win <> is_radiant)) AS weight
    FROM (SELECT DISTINCT week_start FROM seats) AS tested
    JOIN seats ON seats.week_start < tested.week_start
    WHERE hero_id IN (SELECT id FROM heroes)
    GROUP BY ALL
),
scored AS (
    SELECT
        week_start, radiant_win,
        1 / (1 + exp(coalesce(sum(if(is_radiant, -weight, weight)), 0))) AS chance
    FROM seats LEFT JOIN weights USING (week_start, hero_id)
    GROUP BY match_id, week_start, radiant_win
)
SELECT
    week_start, (sum(count(*)) OVER (ORDER BY week_start) - count(*))::BIGINT AS n_train,
    count(*) AS n_test, avg(((round(chance, 9) >= 0.5) = radiant_win)::INTEGER) AS accuracy,
    avg(-ln(if(radiant_win, chance, 1 - chance))) AS log_loss
FROM scored
GROUP BY week_start
QUALIFY n_train > 0
