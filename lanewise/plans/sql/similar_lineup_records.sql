-- Each five-hero lineup's record, and that of the teams sharing exactly four heroes with it.
WITH numbered AS (
    SELECT row_number() OVER () AS row_no, radiant_win, players FROM match_archive
    WHERE radiant_win IS NOT NULL
),
members AS (
    SELECT DISTINCT
        row_no, p.player_slot < 128 AS is_radiant, radiant_win = (p.player_slot < 128) AS won,
        p.hero_id
    FROM (SELECT row_no, radiant_win, unnest(players) AS p FROM numbered)
    WHERE p.player_slot IS NOT NULL AND p.hero_id IN (SELECT id FROM heroes)
),
teams AS (
    SELECT won, list(hero_id ORDER BY hero_id) AS team
    FROM members GROUP BY row_no, won HAVING count(*) = 5
),
lineups AS (
    SELECT
        row_number() OVER (ORDER BY team) AS lineup_no, team, count(*) AS games,
        count(*) FILTER (won) AS wins
    FROM teams GROUP BY team
),
seats AS (SELECT lineup_no, games, wins, unnest(team) AS hero_id FROM lineups),
neighbours AS (
    SELECT a.lineup_no, b.games, b.wins
    FROM seats AS a JOIN seats AS b USING (hero_id)
    GROUP BY a.lineup_no, b.lineup_no, b.games, b.wins
    HAVING count(*) = 4
)
SELECT
    array_to_string(team, ',') AS lineup, lineups.games, lineups.wins,
    coalesce(sum(neighbours.games), 0)::BIGINT AS near_games,
    coalesce(sum(neighbours.wins), 0)::BIGINT AS near_wins
FROM lineups LEFT JOIN neighbours USING (lineup_no)
GROUP BY team, lineups.games, lineups.wins
