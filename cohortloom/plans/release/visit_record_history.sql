-- Each visit's state at every arrival, kept where it differs from the state before.
WITH arrivals AS (
    SELECT subj_id, visit_no, received_at AS valid_from FROM clinic_visits
    UNION SELECT subj_id, visit_no, delivered_at FROM late_covariates
),
states AS (
    SELECT
        *,
        (SELECT min(src_row) FROM clinic_visits v
         WHERE v.subj_id IS NOT DISTINCT FROM a.subj_id
           AND v.visit_no IS NOT DISTINCT FROM a.visit_no AND received_at <= valid_from
        ) AS visit_row,
        (SELECT first(src_row ORDER BY delivered_at DESC, src_row) FROM late_covariates c
         WHERE c.subj_id IS NOT DISTINCT FROM a.subj_id
           AND c.visit_no IS NOT DISTINCT FROM a.visit_no AND delivered_at <= valid_from
        ) AS covariate_row,
        (SELECT min(src_row) FROM drug_flags d
         WHERE d.subj_id IS NOT DISTINCT FROM a.subj_id
           AND d.visit_no IS NOT DISTINCT FROM a.visit_no
        ) AS drug_row
    FROM arrivals a
),
changes AS (
    SELECT * FROM states WHERE visit_row IS NOT NULL
    WINDOW visit AS (PARTITION BY subj_id, visit_no ORDER BY valid_from)
    QUALIFY visit_row IS DISTINCT FROM lag(visit_row) OVER visit
         OR covariate_row IS DISTINCT FROM lag(covariate_row) OVER visit
)
SELECT
    s.subj_id, s.visit_no, valid_from,
    lead(valid_from) OVER (PARTITION BY s.subj_id, s.visit_no ORDER BY valid_from) AS valid_to,
    visit_row, covariate_row, drug_row, age, bmi, crp
FROM changes s
JOIN clinic_visits v ON v.src_row = visit_row
LEFT JOIN late_covariates c ON c.src_row = covariate_row
