-- Every listed or occurring code of the visit extracts, with its count.
WITH cells AS (
    SELECT 'clinic_visits' AS source, column_name, cell
    FROM (SELECT COLUMNS(*)::VARCHAR FROM clinic_visits)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'drug_flags' AS source, column_name, cell
    FROM (SELECT COLUMNS(*)::VARCHAR FROM drug_flags)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'late_covariates' AS source, column_name, cell
    FROM (SELECT COLUMNS(*)::VARCHAR FROM late_covariates)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'mslt_diaries' AS source, column_name, cell
    FROM (SELECT COLUMNS(*)::VARCHAR FROM mslt_diaries)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
),
coded AS (
    SELECT source, column_name AS variable, choices, cell, count(*) AS n
    FROM cells JOIN codebook ON var_id = column_name
    WHERE var_type = 'choices'
    GROUP BY ALL
),
lists AS (
    SELECT DISTINCT
        source, variable, entry.code,
        [choice.label FOR choice IN choices IF choice.code = entry.code][1] AS label, true AS listed
    FROM (SELECT source, variable, choices, unnest(choices) AS entry FROM coded)
),
seen AS (
    SELECT source, variable, cell AS code, n FROM coded WHERE cell <> ''
)
SELECT
    source AS table_name, variable, code, label,
    coalesce(listed, false) AS listed, coalesce(n, 0) AS n
FROM lists FULL JOIN seen USING (source, variable, code)
