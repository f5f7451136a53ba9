-- The waves that no questionnaire row of a subject answers.
WITH surveys AS (
    SELECT * FROM mailed_surveys WHERE subj_id IS NOT NULL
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
SELECT subj_id, wave FROM waves
GROUP BY ALL
HAVING count(coalesce(age, sex, smoker, feet, inches, pounds)) = 0
