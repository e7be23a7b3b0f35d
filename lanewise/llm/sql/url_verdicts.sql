-- Each page's verdict by the longest site rule that fits, or else by the terms of its URL.
WITH rules (rule, verdict) AS (
    VALUES ('org/', 'allow'), ('example.org/es/', 'block'), ('example.org/en/1', 'block'),
           ('com/fr/', 'allow'), ('com/de/', 'block')
), parts AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path,
           regexp_extract_all(lower(coalesce(try(url_decode(url)), url, '')), '\pL+') AS words
    FROM pages
), weighed AS (
    SELECT *,
           len(list_intersect(words, ['casino', 'cialis', 'hentai', 'keygen', 'porn', 'porno',
                                      'viagra', 'warez', 'xxx']))
           + len(list_intersect(words, ['ads', 'adult', 'bet', 'bets', 'betting', 'bonus', 'cheap',
                                        'crack', 'escort', 'farm', 'free', 'jackpot', 'loans',
                                        'nude', 'payday', 'pills', 'poker', 'replica', 'sex',
                                        'slots', 'spam', 'torrent', 'track', 'webcam', 'win'])) / 2
           AS weight
    FROM parts
)
SELECT page_id, host, path, rule,
       coalesce(verdict, if(weight >= 1, 'block', 'allow')) AS verdict, weight
FROM weighed
LEFT JOIN rules
  ON ends_with('.' || host, '.' || split_part(rule, '/', 1))
 AND starts_with(path, rule[instr(rule, '/'):])
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY len(rule) DESC) = 1
