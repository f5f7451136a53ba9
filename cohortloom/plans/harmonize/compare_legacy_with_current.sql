-- The cells that the older profile labels and the current one leaves null.
WITH visits AS (
    SELECT * FROM clinic_visits
    QUALIFY row_number() OVER (PARTITION BY subj_id, visit_no ORDER BY src_row) = 1
),
labelled AS (
    SELECT subj_id, visit_no, 'std_age_gt89' AS variable, 'no' AS legacy_value FROM visits
    WHERE age IS NULL
    UNION ALL
    SELECT subj_id, visit_no, 'std_race', 'not reported' FROM visits
    WHERE race IS NULL
    UNION ALL
    SELECT subj_id, visit_no, 'std_ever_smoker', 'not reported' FROM visits
    WHERE coalesce(smoke, '') NOT IN ('Y', 'N')
    UNION ALL
    SELECT subj_id, visit_no, 'std_current_smoker', 'not reported' FROM visits
    WHERE smoke IS DISTINCT FROM 'N' AND coalesce(smoke_curr, '') NOT IN ('Y', 'N')
)
SELECT *, NULL::VARCHAR AS current_value FROM labelled
