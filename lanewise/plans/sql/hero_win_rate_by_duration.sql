-- Each hero's win rate per ten minutes of match length, beside its rate over all lengths.
WITH bands AS (
    SELECT
        p.hero_id, least(duration // 600 * 10, 60)::INTEGER AS from_minute, count(*) AS games,
        count(*) FILTER (radiant_win = (p.player_slot < 128)) AS wins
    FROM (SELECT radiant_win, duration, unnest(players) AS p FROM match_archive)
    WHERE duration >= 0 AND radiant_win IS NOT NULL AND p.player_slot IS NOT NULL
        AND p.hero_id IN (SELECT id FROM heroes)
    GROUP BY ALL
)
SELECT *, wins / games AS win_rate, sum(wins) OVER hero / sum(games) OVER hero AS overall_rate
FROM bands
WINDOW hero AS (PARTITION BY hero_id)
