-- The nap test diaries with clock times, sex and race.
WITH visits AS (
    SELECT * FROM clinic_visits
    QUALIFY row_number() OVER (PARTITION BY subj_id, visit_no ORDER BY src_row) = 1
),
diaries AS (
    SELECT * FROM mslt_diaries
    QUALIFY row_number() OVER (PARTITION BY subj_id, visit_no ORDER BY src_row) = 1
),
clocked AS (
    SELECT
        subj_id, visit_no, mslt_year, mslt_day,
        nullif(regexp_replace(
            regexp_extract(
                lpad(nullif(COLUMNS('^bedtime.'), ''), 4, '0'),
                '([01][0-9]|2[0-3])[0-5][0-9]|2400'
            ),
            '(..)(..)', '\1:\2:00'
        ), '') AS "\0",
        nullif(regexp_replace(
            regexp_extract(
                lpad(regexp_replace(COLUMNS('^(wake|nap)time.')::VARCHAR, '\.0$', ''), 4, '0'),
                '([01][0-9]|2[0-3])[0-5][0-9]|2400'
            ),
            '(..)(..)', '\1:\2:00'
        ), '') AS "\0",
        nullif(COLUMNS('^naps_yn.'), '') AS "\0",
        COLUMNS('^min_n')
    FROM diaries
)
SELECT m.*, nullif(v.sex, '') AS sex, v.race
FROM clocked m LEFT JOIN visits v
    ON m.subj_id IS NOT DISTINCT FROM v.subj_id AND m.visit_no IS NOT DISTINCT FROM v.visit_no
