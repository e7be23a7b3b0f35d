-- Each named account's five best unplayed heroes, by their similarity to those it has played.
WITH latest AS (
    SELECT * FROM match_archive
    QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY fetched_at DESC) = 1
), pools AS (
    SELECT *, count(*) OVER (PARTITION BY hero_id) AS n_accounts
    FROM (SELECT DISTINCT p.account_id, p.hero_id
          FROM (SELECT unnest(players) AS p FROM latest)
          WHERE p.account_id <> 4294967295 AND p.hero_id IN (SELECT id FROM heroes))
), alike AS (
    SELECT a.hero_id AS played, b.hero_id AS other,
           count(*) / sqrt(a.n_accounts * b.n_accounts) AS similarity
    FROM pools a JOIN pools b USING (account_id)
    GROUP BY a.hero_id, b.hero_id, a.n_accounts, b.n_accounts
), scores AS (
    SELECT account_id, other AS hero_id, sum(similarity) AS score
    FROM pools JOIN alike ON played = pools.hero_id
    GROUP BY account_id, other
)
SELECT account_id,
       (row_number() OVER (PARTITION BY account_id ORDER BY round(score, 9) DESC, hero_id))::INT
           AS place,
       hero_id, localized_name, score
FROM scores ANTI JOIN pools USING (account_id, hero_id) JOIN heroes ON id = hero_id
QUALIFY place <= 5
