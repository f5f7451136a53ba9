-- The mailed questionnaires as visit 0, with seasons as months.
SELECT
    subj_id, agency, 0::BIGINT AS visit_no,
    * EXCLUDE (src_row, subj_id, agency) REPLACE (
        CASE q17b_s1 WHEN 21 THEN 4 WHEN 22 THEN 7 WHEN 23 THEN 10 ELSE q17b_s1 END AS q17b_s1
    )
FROM mailed_surveys
