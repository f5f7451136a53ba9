-- Learning, retention and pegboard scores.
SELECT
    src_row, subj_id, visit_no,
    avlt1 + avlt2 + avlt3 + avlt4 + avlt5 AS learning,
    100 * avlt8 / nullif(greatest(avlt1, avlt2, avlt3, avlt4, avlt5), 0) AS retention,
    pegdomscore + pegnonscore AS pegboard_total
FROM late_covariates
