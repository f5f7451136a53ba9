-- Per column of the visit extracts, the values that break its declaration.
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
layout AS (
    SELECT 'clinic_visits' AS source, column_name, column_type FROM (DESCRIBE clinic_visits)
    UNION ALL
    SELECT 'drug_flags' AS source, column_name, column_type FROM (DESCRIBE drug_flags)
    UNION ALL
    SELECT 'late_covariates' AS source, column_name, column_type FROM (DESCRIBE late_covariates)
    UNION ALL
    SELECT 'mslt_diaries' AS source, column_name, column_type FROM (DESCRIBE mslt_diaries)
),
counts AS (
    SELECT
        source, column_name,
        if(column_type = 'DOUBLE', regexp_replace(cell, '\.0$', ''), cell) AS plain,
        count(nullif(cell, '')) AS n
    FROM cells JOIN layout USING (source, column_name)
    WHERE column_name NOT IN ('src_row', 'received_at', 'delivered_at')
    GROUP BY ALL
),
judged AS (
    SELECT
        source, column_name, n,
        CASE
            WHEN var_id IS NULL THEN 'undefined'
            WHEN var_type = 'choices' AND coalesce(len(choices), 0) = 0 THEN 'no_domain'
            ELSE 'checked'
        END AS status,
        regexp_full_match(plain, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
            AND isfinite(try_cast(plain AS DOUBLE)) AS is_number,
        CASE
            WHEN var_type = 'choices' THEN list_contains([choice.code FOR choice IN choices], plain)
            WHEN var_type = 'numeric' THEN is_number
            WHEN var_type IN ('integer', 'identifier')
                THEN is_number AND try_cast(plain AS DOUBLE) % 1 = 0
            WHEN var_type = 'time' THEN length(plain) <= 4
                AND regexp_full_match(lpad(plain, 4, '0'), '([01][0-9]|2[0-3])[0-5][0-9]|2400')
            ELSE true
        END AS fits
    FROM counts LEFT JOIN codebook ON var_id = column_name
)
SELECT
    source AS table_name, column_name, status, sum(n)::BIGINT AS n_values,
    CASE WHEN status = 'checked' THEN sum(CASE WHEN fits THEN 0 ELSE n END)::BIGINT END AS n_bad
FROM judged
GROUP BY source, column_name, status
