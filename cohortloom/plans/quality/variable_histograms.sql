-- Counts of each declared numeric variable per visit, in twelve equal bins.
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
    UNPIVOT (cell FOR variable IN (COLUMNS(* EXCLUDE (visit))))
),
binned AS (
    SELECT
        variable, visit, min(x) OVER whole AS low, (max(x) OVER whole - low) / 12 AS width,
        if(width = 0, 1, least(floor((x - low) / width) + 1, 12))::INTEGER AS bin_no
    FROM cells JOIN numbers USING (variable)
    WINDOW whole AS (PARTITION BY variable)
)
SELECT
    variable, visit AS visit_no, bin_no,
    low + (bin_no - 1) * width AS bin_from, low + bin_no * width AS bin_to, count(*) AS n
FROM binned
GROUP BY ALL
