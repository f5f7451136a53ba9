-- Each night's resent, lost, unscored and unmeasured epochs.
WITH epochs AS (
    SELECT *, count(*) AS copies FROM sleep_epochs GROUP BY ALL
),
gaps AS (
    SELECT *, greatest(epoch_no - greatest(lag(epoch_no) OVER night, -1) - 1, 0) AS lost_before
    FROM epochs
    WINDOW night AS (PARTITION BY subj_id, visit_no ORDER BY epoch_no)
)
SELECT
    subj_id, visit_no,
    count(*) AS n_epochs,
    sum(copies - 1)::BIGINT AS n_resent,
    sum(lost_before)::BIGINT AS n_lost,
    max(lost_before) AS longest_gap,
    count(*) - count(*) FILTER (stage IN ('W', 'N1', 'N2', 'N3', 'N4', 'R')) AS n_unscored,
    count(*) - count(*) FILTER (spo2 > 0 AND spo2 <= 100) AS n_no_oxygen
FROM gaps
GROUP BY ALL
