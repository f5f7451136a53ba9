-- Each night's oxygen saturation during sleep.
WITH epochs AS (
    SELECT DISTINCT *, coalesce(stage IN ('N1', 'N2', 'N3', 'N4', 'R'), false) AS asleep
    FROM sleep_epochs
),
readings AS (
    SELECT subj_id, visit_no, CASE WHEN asleep AND spo2 > 0 AND spo2 <= 100 THEN spo2 END AS x
    FROM epochs
)
SELECT
    subj_id, visit_no, count(x) AS n_readings, avg(x) AS mean_spo2, min(x) AS min_spo2,
    100 * avg((x < 90)::INTEGER) AS pct_under_90
FROM readings
GROUP BY ALL
