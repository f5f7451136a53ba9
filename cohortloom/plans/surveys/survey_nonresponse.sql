-- Patterns of answered waves by agency.
WITH surveys AS (
    SELECT * FROM mailed_surveys
    WHERE subj_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY subj_id ORDER BY src_row) = 1
),
patterns AS (
    SELECT
        agency,
        concat(
            (coalesce(q21_s1, q23_s1, q23a_s1, q24a_s1, q24b_s1, q25_s1) IS NOT NULL)::INTEGER,
            (coalesce(q22_s2, q25_s2, q25a_s2, q26a_s2, q26b_s2, q27_s2) IS NOT NULL)::INTEGER,
            (coalesce(q18_s3, q37a_s3, q37b_s3, q38a_s3, q38b_s3, q39_s3) IS NOT NULL)::INTEGER
        ) AS waves_answered,
        count(*) AS n_subjects
    FROM surveys
    GROUP BY ALL
)
SELECT *, 100 * n_subjects / sum(n_subjects) OVER (PARTITION BY agency) AS pct FROM patterns
