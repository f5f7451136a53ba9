-- Pairwise-complete correlations of the continuous measures.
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
),
pairs AS (
    SELECT
        a.variable AS variable_a, b.variable AS variable_b,
        CASE WHEN b.x IS NOT NULL THEN a.x END AS x, CASE WHEN a.x IS NOT NULL THEN b.x END AS y
    FROM cells a JOIN cells b
        ON a.subj_id IS NOT DISTINCT FROM b.subj_id AND a.visit_no IS NOT DISTINCT FROM b.visit_no
    WHERE a.variable < b.variable
)
SELECT
    variable_a, variable_b, count(x) AS n,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS r
FROM pairs
GROUP BY ALL
