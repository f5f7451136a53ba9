-- The sleep questions per subject and wave, with conflicting cells counted.
WITH waves AS (
    SELECT
        subj_id, 'S1' AS wave, q1_s1 AS snores, q14_s1 AS minutes_to_sleep,
        q15a_s1 AS work_night_hours, q15b_s1 AS free_night_hours, q16j_s1 AS hypertension
    FROM mailed_surveys
    UNION ALL
    SELECT subj_id, 'S2', q1_s2, q13_s2, q14a_s2, q14b_s2, q16j_s2 FROM mailed_surveys
    UNION ALL
    SELECT subj_id, 'S3', q1_s3, q11_s3, q12a_s3, q12b_s3, q14i_s3 FROM mailed_surveys
),
cells AS (
    SELECT subj_id, wave, measure, count(DISTINCT answer) AS n_answers, min(answer) AS answer
    FROM waves
    UNPIVOT INCLUDE NULLS (answer FOR measure IN (COLUMNS(* EXCLUDE (subj_id, wave))))
    WHERE subj_id IS NOT NULL
    GROUP BY ALL
)
SELECT
    subj_id, wave,
    min(answer) FILTER (n_answers = 1 AND measure = 'snores') AS snores,
    min(answer) FILTER (n_answers = 1 AND measure = 'minutes_to_sleep') AS minutes_to_sleep,
    min(answer) FILTER (n_answers = 1 AND measure = 'work_night_hours') AS work_night_hours,
    min(answer) FILTER (n_answers = 1 AND measure = 'free_night_hours') AS free_night_hours,
    min(answer) FILTER (n_answers = 1 AND measure = 'hypertension') AS hypertension,
    count(*) FILTER (n_answers > 1) AS n_conflicts
FROM cells
GROUP BY ALL
