-- Statistics of each declared numeric variable at each visit number.
WITH visits AS (
    SELECT * FROM clinic_visits
    QUALIFY row_number() OVER (PARTITION BY subj_id, visit_no ORDER BY src_row) = 1
),
numbers AS (
    SELECT column_name AS variable
    FROM (DESCRIBE clinic_visits) JOIN codebook ON var_id = column_name
    WHERE column_type IN ('INTEGER', 'BIGINT', 'DOUBLE') AND var_type IN ('numeric', 'integer')
),
cells AS (
    SELECT visit, variable, try_cast(cell AS DOUBLE) AS x
    FROM (SELECT visit_no AS visit, COLUMNS(*)::VARCHAR FROM visits)
    UNPIVOT INCLUDE NULLS (cell FOR variable IN (COLUMNS(* EXCLUDE (visit))))
)
SELECT
    variable, visit AS visit_no, count(x) AS n, count(*) - count(x) AS n_missing,
    avg(x) AS mean, median(x) AS median, min(x) AS minimum, max(x) AS maximum
FROM cells JOIN numbers USING (variable)
GROUP BY ALL
