-- The repeated keys of each extract, with their number of distinct contents.
WITH contents AS (
    SELECT
        'clinic_visits' AS table_name, subj_id, visit_no, src_row,
        [UNPACK(coalesce(COLUMNS(* EXCLUDE (src_row, received_at))::VARCHAR, ''))] AS content
    FROM clinic_visits
    UNION ALL
    SELECT
        'drug_flags' AS table_name, subj_id, visit_no, src_row,
        [UNPACK(coalesce(COLUMNS(* EXCLUDE (src_row))::VARCHAR, ''))] AS content
    FROM drug_flags
    UNION ALL
    SELECT
        'late_covariates' AS table_name, subj_id, visit_no, src_row,
        [UNPACK(coalesce(COLUMNS(* EXCLUDE (src_row, delivered_at))::VARCHAR, ''))] AS content
    FROM late_covariates
    UNION ALL
    SELECT
        'mslt_diaries' AS table_name, subj_id, visit_no, src_row,
        [UNPACK(coalesce(COLUMNS(* EXCLUDE (src_row))::VARCHAR, ''))] AS content
    FROM mslt_diaries
    UNION ALL
    SELECT
        'mailed_surveys' AS table_name, subj_id, 0 AS visit_no, src_row,
        [UNPACK(coalesce(COLUMNS(* EXCLUDE (src_row))::VARCHAR, ''))] AS content
    FROM mailed_surveys
)
SELECT
    table_name, subj_id, visit_no, count(*) AS n_rows, count(DISTINCT content) AS n_versions,
    min(src_row) AS first_src_row
FROM contents
GROUP BY ALL
HAVING count(*) > 1
