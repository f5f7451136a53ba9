-- Menopausal status and years since the last period.
WITH visits AS (
    SELECT * FROM clinic_visits
    QUALIFY row_number() OVER (PARTITION BY subj_id, visit_no ORDER BY src_row) = 1
)
SELECT
    subj_id, visit_no,
    CASE periods
        WHEN 'regular' THEN 0 WHEN 'irregular' THEN 1
        WHEN 'none' THEN CASE WHEN reproductive_surg = 'Y' THEN 4 ELSE 2 END
    END AS menopausal_status,
    (study_date - last_period_date) / 365.25 AS years_since_period
FROM visits
