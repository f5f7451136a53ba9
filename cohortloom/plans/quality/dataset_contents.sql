-- Place, type, label and fill of each column of the merged tables.
WITH visits AS (
    SELECT * FROM clinic_visits
    QUALIFY row_number() OVER (PARTITION BY subj_id, visit_no ORDER BY src_row) = 1
),
drugs AS (
    SELECT * FROM drug_flags
    QUALIFY row_number() OVER (PARTITION BY subj_id, visit_no ORDER BY src_row) = 1
),
diaries AS (
    SELECT * FROM mslt_diaries
    QUALIFY row_number() OVER (PARTITION BY subj_id, visit_no ORDER BY src_row) = 1
),
main AS (
    SELECT v.* EXCLUDE (src_row, received_at), d.* EXCLUDE (src_row, subj_id, visit_no)
    FROM visits v LEFT JOIN drugs d
        ON v.subj_id IS NOT DISTINCT FROM d.subj_id AND v.visit_no IS NOT DISTINCT FROM d.visit_no
),
mslt AS (
    SELECT m.* EXCLUDE (src_row), v.sex, v.race
    FROM diaries m LEFT JOIN visits v
        ON m.subj_id IS NOT DISTINCT FROM v.subj_id AND m.visit_no IS NOT DISTINCT FROM v.visit_no
),
cells AS (
    SELECT 'main' AS source, column_name, cell
    FROM (SELECT COLUMNS(*)::VARCHAR FROM main)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'mslt' AS source, column_name, cell
    FROM (SELECT COLUMNS(*)::VARCHAR FROM mslt)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
),
fill AS (
    SELECT source, column_name, count(*) AS n_rows, count(nullif(cell, '')) AS n_filled
    FROM cells GROUP BY ALL
),
layout AS (
    SELECT 'main' AS source, column_name, column_type, row_number() OVER () AS column_no
    FROM (DESCRIBE SELECT * FROM main)
    UNION ALL
    SELECT 'mslt', column_name, column_type, row_number() OVER () FROM (DESCRIBE SELECT * FROM mslt)
)
SELECT
    source AS dataset, column_name, column_no::INTEGER AS column_no,
    CASE column_type
        WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string' ELSE lower(column_type)
    END AS data_type,
    display_name AS label, n_rows, n_filled
FROM layout JOIN fill USING (source, column_name) LEFT JOIN codebook ON var_id = column_name
