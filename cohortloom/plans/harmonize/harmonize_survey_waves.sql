-- Answered questionnaire waves in the standard columns.
WITH surveys AS (
    SELECT * FROM mailed_surveys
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
    subj_id,
    wave AS std_visit,
    0::BIGINT AS visit_no,
    age AS std_age,
    CASE WHEN age > 89 THEN 90 ELSE age END AS age_capped,
    CASE WHEN age > 89 THEN 'yes' WHEN age <= 89 THEN 'no' ELSE 'not reported' END AS std_age_gt89,
    CASE
        WHEN sex = 1 THEN 'male' WHEN sex = 2 THEN 'female' WHEN sex IS NULL THEN 'not reported'
    END AS std_sex,
    'not reported' AS std_race,
    CASE
        WHEN smoker = 1 THEN 'yes' WHEN smoker = 2 THEN 'no' WHEN smoker IS NULL THEN 'not reported'
    END AS std_current_smoker,
    703 * pounds / pow(nullif(12 * feet + inches, 0), 2) AS std_bmi
FROM waves
WHERE coalesce(age, sex, smoker, feet, inches, pounds) IS NOT NULL
