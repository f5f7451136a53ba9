-- Measures over three interquartile ranges outside their quartiles.
WITH visits AS (
    SELECT * FROM clinic_visits
    QUALIFY row_number() OVER (PARTITION BY subj_id, visit_no ORDER BY src_row) = 1
),
cells AS (
    SELECT subj_id, visit_no, variable, x FROM visits
    UNPIVOT INCLUDE NULLS (x FOR variable IN (
        age, bmi, sbp_mean, dbp_mean, ahi, ahi3, tst, se, sleep_latency, rem_latency, waso,
        pcttststagen1, pcttststagen2, pcttststage34, pcttstrem
    ))
),
sorted AS (
    SELECT variable, list(x ORDER BY x) AS xs FROM cells WHERE x IS NOT NULL GROUP BY ALL
),
quartiles AS (
    SELECT variable, xs[ceil(len(xs) / 4)::BIGINT] AS q1, xs[ceil(3 * len(xs) / 4)::BIGINT] AS q3
    FROM sorted
)
SELECT
    subj_id, visit_no, variable, x AS observed,
    q1 - 3 * (q3 - q1) AS low_fence, q3 + 3 * (q3 - q1) AS high_fence
FROM cells JOIN quartiles USING (variable)
WHERE low_fence - x > 1e-9 OR x - high_fence > 1e-9
