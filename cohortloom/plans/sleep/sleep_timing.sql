-- Each night's latencies, wake after onset and efficiency.
WITH epochs AS (
    SELECT DISTINCT *, coalesce(stage IN ('N1', 'N2', 'N3', 'N4', 'R'), false) AS asleep
    FROM sleep_epochs
),
timed AS (
    SELECT *, min(epoch_no) FILTER (asleep) OVER (PARTITION BY subj_id, visit_no) AS onset
    FROM epochs
)
SELECT
    subj_id, visit_no,
    (max(epoch_no) + 1) / 2 AS time_in_bed,
    onset / 2 AS sleep_latency,
    (min(epoch_no) FILTER (stage = 'R') - onset) / 2 AS rem_latency,
    CASE
        WHEN onset IS NOT NULL THEN count(*) FILTER (stage = 'W' AND epoch_no > onset) / 2
    END AS waso,
    CASE WHEN time_in_bed > 0 THEN 50 * count(*) FILTER (asleep) / time_in_bed END AS efficiency
FROM timed
GROUP BY subj_id, visit_no, onset
