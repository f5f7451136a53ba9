-- Smoking status and pack-years of each visit.
WITH visits AS (
    SELECT * FROM clinic_visits
    QUALIFY row_number() OVER (PARTITION BY subj_id, visit_no ORDER BY src_row) = 1
)
SELECT
    subj_id, visit_no,
    CASE
        WHEN smoke = 'N' THEN 0 WHEN smoke_curr = 'N' THEN 1 WHEN smoke_curr = 'Y' THEN 2
    END AS smoker,
    CASE WHEN smoker = 0 THEN 0 ELSE packs_week * smoke_years END AS pack_years
FROM visits
