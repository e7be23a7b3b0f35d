-- Each performance's gold and experience rate, ranked among all on the same hero.
SELECT
    match_id, p.player_slot, p.hero_id, p.gold_per_min, p.xp_per_min,
    cume_dist() OVER (PARTITION BY p.hero_id ORDER BY p.gold_per_min) AS gold_percentile,
    cume_dist() OVER (PARTITION BY p.hero_id ORDER BY p.xp_per_min) AS xp_percentile
FROM (SELECT match_id, unnest(players) AS p FROM match_archive)
WHERE p.hero_id IN (SELECT id FROM heroes)
    AND p.gold_per_min IS NOT NULL AND p.xp_per_min IS NOT NULL
