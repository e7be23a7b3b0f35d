-- Each sighting with each full record of its match that was fetched within six hours of it.
SELECT DISTINCT
    match_id, s.fetched_at AS summary_fetched_at, a.fetched_at AS archive_fetched_at,
    radiant_team_id, dire_team_id, radiant_win, duration
FROM match_summaries AS s JOIN match_archive AS a USING (match_id)
WHERE abs(epoch_us(s.fetched_at) - epoch_us(a.fetched_at)) <= 6 * 3600 * 1000000::BIGINT
