-- The coded values of the visit rows with their labels.
WITH cells AS (
    SELECT * FROM (
        SELECT src_row AS origin, COLUMNS(*)::VARCHAR
        FROM clinic_visits
    )
    UNPIVOT (cell FOR variable IN (COLUMNS(* EXCLUDE (origin))))
    WHERE cell <> ''
)
SELECT
    src_row, subj_id, visit_no, variable, cell AS code,
    [choice.label FOR choice IN choices IF choice.code = cell][1] AS label
FROM cells JOIN codebook ON var_id = variable JOIN clinic_visits ON src_row = origin
WHERE var_type = 'choices'
