-- Each diary's time in bed, sleep and naps.
WITH diaries AS (
    SELECT * FROM mslt_diaries
    QUALIFY row_number() OVER (PARTITION BY subj_id, visit_no ORDER BY src_row) = 1
),
days AS (
    SELECT
        subj_id, visit_no,
        lpad(nullif(unnest(list_value(*COLUMNS('^bedtime'))), ''), 4, '0') AS bed,
        lpad(
            regexp_replace(unnest(list_value(*COLUMNS('^waketime')))::VARCHAR, '\.0$', ''), 4, '0'
        ) AS wake,
        unnest(list_value(*COLUMNS('^min_n'))) AS slept,
        unnest(list_value(*COLUMNS('^naptime'))) AS napped
    FROM diaries
),
timed AS (
    SELECT
        *,
        CASE
            WHEN regexp_full_match(bed || wake, '(([01][0-9]|2[0-3])[0-5][0-9]|2400){2}') THEN (
                60 * (wake[1:2]::INTEGER - bed[1:2]::INTEGER)
                + wake[3:4]::INTEGER - bed[3:4]::INTEGER + 1440
            ) % 1440
        END AS in_bed
    FROM days
)
SELECT
    subj_id, visit_no, count(in_bed) AS n_nights, avg(in_bed) AS mean_in_bed,
    avg(slept) AS mean_slept, sum(napped) AS nap_minutes
FROM timed
GROUP BY ALL
