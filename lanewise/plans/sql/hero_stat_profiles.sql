-- Range, mean and spread of each role statistic per hero, with winners and losers compared.
WITH stats AS (
    SELECT
        p.hero_id, radiant_win = (p.player_slot < 128) AS won,
        unnest(['kills', 'assists', 'deaths', 'gold_per_min', 'last_hits', 'xp_per_min']) AS stat,
        unnest([p.kills, p.assists, p.deaths, p.gold_per_min, p.last_hits, p.xp_per_min]) AS amount
    FROM (SELECT radiant_win, unnest(players) AS p FROM match_archive)
)
SELECT
    hero_id, stat, count(*) AS n_values, min(amount) AS min_value, max(amount) AS max_value,
    avg(amount) AS mean_value, stddev_samp(amount) AS std_dev,
    avg(amount) FILTER (won) AS winner_mean, avg(amount) FILTER (NOT won) AS loser_mean
FROM stats
WHERE amount IS NOT NULL AND hero_id IN (SELECT id FROM heroes)
GROUP BY hero_id, stat
