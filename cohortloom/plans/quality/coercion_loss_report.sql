-- The year and bedtime texts that do not convert.
WITH visits AS (
    SELECT * FROM clinic_visits
    QUALIFY row_number() OVER (PARTITION BY subj_id, visit_no ORDER BY src_row) = 1
),
diaries AS (
    SELECT * FROM mslt_diaries
    QUALIFY row_number() OVER (PARTITION BY subj_id, visit_no ORDER BY src_row) = 1
)
SELECT variable, raw_value, count(*) AS n FROM visits
UNPIVOT (raw_value FOR variable IN (apnea_year, apnea_treatment_year, reproductive_surg_year))
WHERE raw_value <> '' AND NOT (
    regexp_full_match(raw_value, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
    AND coalesce(isfinite(try_cast(raw_value AS DOUBLE)), false)
)
GROUP BY ALL
UNION ALL
SELECT variable, raw_value, count(*) FROM diaries
UNPIVOT (raw_value FOR variable IN (COLUMNS('^bedtime')))
WHERE raw_value <> ''
    AND NOT regexp_full_match(lpad(raw_value, 4, '0'), '([01][0-9]|2[0-3])[0-5][0-9]|2400')
GROUP BY ALL
