-- Each visit's row from its latest delivery.
SELECT
    subj_id, visit_no, * EXCLUDE (subj_id, visit_no),
    count(DISTINCT delivered_at) OVER (PARTITION BY subj_id, visit_no) AS n_deliveries
FROM late_covariates
WHERE subj_id IS NOT NULL AND visit_no IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY subj_id, visit_no ORDER BY delivered_at DESC, src_row) = 1
