-- Summary statistics of the continuous harmonized measures.
WITH visits AS (
    SELECT * FROM clinic_visits
    QUALIFY row_number() OVER (PARTITION BY subj_id, visit_no ORDER BY src_row) = 1
),
capped AS (
    SELECT * REPLACE (CASE WHEN age > 89 THEN 90 ELSE age END AS age) FROM visits
),
cells AS (
    SELECT subj_id, visit_no, variable, x FROM capped
    UNPIVOT INCLUDE NULLS (x FOR variable IN (
        age, bmi, sbp_mean, dbp_mean, ahi, ahi3, tst, se, sleep_latency, rem_latency, waso,
        pcttststagen1, pcttststagen2, pcttststage34, pcttstrem
    ))
)
SELECT
    'std_' || variable AS variable, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std_dev,
    min(x) AS minimum, max(x) AS maximum
FROM cells
GROUP BY cells.variable
