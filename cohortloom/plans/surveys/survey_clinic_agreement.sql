-- Each self-reported BMI beside the clinic BMI nearest in time.
WITH visits AS (
    SELECT * FROM clinic_visits
    WHERE subj_id IS NOT NULL AND visit_no IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY subj_id, visit_no ORDER BY src_row) = 1
),
surveys AS (
    SELECT * FROM mailed_surveys
    WHERE subj_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY subj_id ORDER BY src_row) = 1
),
waves AS (
    SELECT
        subj_id, 'S1' AS wave, survey_year_s1 AS survey_year, q23_s1 AS age, q23a_s1 AS sex,
        q21_s1 AS smoker, q24a_s1 AS feet, q24b_s1 AS inches, q25_s1 AS pounds
    FROM surveys
    UNION ALL
    SELECT subj_id, 'S2', survey_year_s2, q25_s2, q25a_s2, q22_s2, q26a_s2, q26b_s2, q27_s2
    FROM surveys
    UNION ALL
    SELECT subj_id, 'S3', survey_year_s3, q37a_s3, q37b_s3, q18_s3, q38a_s3, q38b_s3, q39_s3
    FROM surveys
)
SELECT
    subj_id, wave, visit_no, vst_year::BIGINT - survey_year AS year_gap,
    703 * pounds / pow(nullif(12 * feet + inches, 0), 2) AS survey_bmi, bmi AS clinic_bmi
FROM waves JOIN visits USING (subj_id)
WHERE survey_bmi IS NOT NULL AND bmi IS NOT NULL AND abs(year_gap) <= 2
QUALIFY row_number() OVER (PARTITION BY subj_id, wave ORDER BY abs(year_gap), visit_no) = 1
