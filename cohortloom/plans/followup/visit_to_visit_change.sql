-- Changes since each subject's visit before.
WITH visits AS (
    SELECT * FROM clinic_visits
    WHERE subj_id IS NOT NULL AND visit_no IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY subj_id, visit_no ORDER BY src_row) = 1
)
SELECT
    subj_id, visit_no,
    lag(visit_no) OVER subject AS previous_visit,
    (study_date - lag(study_date) OVER subject) / 365.25 AS years_between,
    bmi - lag(bmi) OVER subject AS bmi_change,
    ahi - lag(ahi) OVER subject AS ahi_change,
    CASE WHEN years_between > 0 THEN ahi_change / years_between END AS ahi_per_year
FROM visits
WINDOW subject AS (PARTITION BY subj_id ORDER BY visit_no)
QUALIFY previous_visit IS NOT NULL
