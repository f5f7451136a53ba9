-- Combinations of demographics that fewer than five subjects share.
WITH visits AS (
    SELECT * FROM clinic_visits
    WHERE subj_id IS NOT NULL AND visit_no IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY subj_id, visit_no ORDER BY src_row) = 1
)
SELECT
    (floor((CASE WHEN age > 89 THEN 90 ELSE age END) / 5) * 5)::BIGINT AS age_band,
    nullif(sex, '') AS sex, race, (floor(vst_year / 10) * 10)::INTEGER AS decade,
    count(DISTINCT subj_id) AS n_subjects, count(*) AS n_visits
FROM visits
GROUP BY ALL
HAVING n_subjects < 5
