-- The runs of sequence numbers, between the least and the greatest, that no row has.
SELECT
    match_seq_num + 1 AS first_missing,
    lead(match_seq_num) OVER (ORDER BY match_seq_num) - 1 AS last_missing,
    last_missing - match_seq_num AS n_missing
FROM (SELECT DISTINCT match_seq_num FROM match_archive)
QUALIFY n_missing > 0
