-- Each hero's pick share and rank per week, beside its share in the week before.
WITH picks AS (
    SELECT
        date_trunc('week', DATE '1970-01-01' + floor(start_time / 86400)::INTEGER)::DATE
            AS week_start,
        unnest(players).hero_id AS hero_id
    FROM match_archive
),
shares AS (
    SELECT
        week_start, hero_id, count(*) AS picks,
        100 * count(*) / sum(count(*)) OVER (PARTITION BY week_start) AS "percent"
    FROM picks
    GROUP BY week_start, hero_id
)
SELECT
    this_week.*,
    rank() OVER (PARTITION BY this_week.week_start ORDER BY this_week.picks DESC)::INTEGER
        AS pick_rank,
    CASE WHEN this_week.week_start - 7 IN (SELECT week_start FROM shares)
        THEN coalesce(last_week."percent", 0) END AS previous_percent
FROM shares AS this_week
LEFT JOIN shares AS last_week
    ON last_week.hero_id = this_week.hero_id AND last_week.week_start = this_week.week_start - 7
WHERE this_week.hero_id IN (SELECT id FROM heroes)
