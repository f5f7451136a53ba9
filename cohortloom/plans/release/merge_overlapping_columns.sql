-- The columns that visits and covariates share, under both overlap rules.
WITH visits AS (
    SELECT * FROM clinic_visits
    QUALIFY row_number() OVER (PARTITION BY subj_id, visit_no ORDER BY src_row) = 1
)
SELECT
    v.subj_id, v.visit_no, c.src_row AS covariate_row,
    v.weightkg AS weightkg_x, c.weightkg AS weightkg_y,
    CASE WHEN c.src_row IS NULL THEN weightkg_x ELSE weightkg_y END AS weightkg,
    nullif(v.sleepiness, '') AS sleepiness_x, nullif(c.sleepiness, '') AS sleepiness_y,
    CASE WHEN c.src_row IS NULL THEN sleepiness_x ELSE sleepiness_y END AS sleepiness
FROM visits v LEFT JOIN late_covariates c
    ON v.subj_id IS NOT DISTINCT FROM c.subj_id AND v.visit_no IS NOT DISTINCT FROM c.visit_no
