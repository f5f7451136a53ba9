-- The year of each reported diagnosis.
WITH visits AS (
    SELECT * FROM clinic_visits
    QUALIFY row_number() OVER (PARTITION BY subj_id, visit_no ORDER BY src_row) = 1
),
reported AS (
    SELECT
        subj_id, visit_no, 'hypertension' AS diagnosis,
        hypertension_year AS stated, vst_year::BIGINT - hypertension_years_ago AS counted
    FROM visits WHERE hypertension_ynd = 'Y'
    UNION ALL
    SELECT
        subj_id, visit_no, 'diabetes' AS diagnosis,
        diabetes_year AS stated, vst_year::BIGINT - diabetes_years_ago AS counted
    FROM visits WHERE diabetes_ynd = 'Y'
    UNION ALL
    SELECT
        subj_id, visit_no, 'coronary' AS diagnosis,
        coronary_year AS stated, vst_year::BIGINT - coronary_years_ago AS counted
    FROM visits WHERE coronary_ynd = 'Y'
    UNION ALL
    SELECT
        subj_id, visit_no, 'stroke' AS diagnosis,
        stroke_year AS stated, vst_year::BIGINT - stroke_years_ago AS counted
    FROM visits WHERE stroke_ynd = 'Y'
)
SELECT
    subj_id, visit_no, diagnosis, coalesce(stated, counted) AS diagnosis_year,
    CASE
        WHEN stated IS NOT NULL THEN 'stated' WHEN counted IS NOT NULL THEN 'years_ago'
        ELSE 'unknown'
    END AS basis
FROM reported
