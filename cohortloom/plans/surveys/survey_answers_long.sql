-- One row per questionnaire row and question.
SELECT
    src_row, subj_id, question,
    'S' || question[-1] AS wave,
    CASE
        WHEN question IN ('q23_s1', 'q25_s2', 'q37a_s3') THEN 'age'
        WHEN question IN ('q23a_s1', 'q25a_s2', 'q37b_s3') THEN 'sex'
        WHEN question IN ('q21_s1', 'q22_s2', 'q18_s3') THEN 'current_smoker'
        WHEN question IN ('q24a_s1', 'q26a_s2', 'q38a_s3') THEN 'height_feet'
        WHEN question IN ('q24b_s1', 'q26b_s2', 'q38b_s3') THEN 'height_inches'
        WHEN question IN ('q25_s1', 'q27_s2', 'q39_s3') THEN 'weight_lbs'
    END AS measure,
    response
FROM mailed_surveys
UNPIVOT INCLUDE NULLS (response FOR question IN (COLUMNS('^q')))
