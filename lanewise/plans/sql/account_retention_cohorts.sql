-- Named accounts by their first week, and how many of them play in or after each later week.
WITH latest AS (
    SELECT players, date_trunc('week', make_timestamp(start_time * 1000000))::DATE AS week
    FROM match_archive
    QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY fetched_at DESC) = 1
), accounts AS (
    SELECT min(week) AS cohort_week, max(week) AS last_week, list(DISTINCT week) AS weeks
    FROM (SELECT week, unnest(players) AS p FROM latest)
    WHERE p.account_id <> 4294967295
    GROUP BY p.account_id
)
SELECT cohort_week, ((week - cohort_week) // 7)::INT AS weeks_since, count(*) AS cohort_size,
       count(*) FILTER (list_contains(weeks, week)) AS active_accounts,
       count(*) FILTER (last_week >= week) AS remaining_accounts,
       active_accounts / cohort_size AS retention
FROM accounts JOIN (SELECT DISTINCT week FROM latest) ON week >= cohort_week
GROUP BY cohort_week, week
