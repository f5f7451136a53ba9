-- The mean of the two closest readings of each limb.
WITH readings AS (
    SELECT src_row, split_part(take, '_', 1) AS limb, take, x FROM late_covariates
    UNPIVOT (x FOR take IN (COLUMNS('^(arm|ankle)_left')))
),
closest AS (
    SELECT src_row, limb, (a.x + b.x) / 2 AS pressure
    FROM readings a JOIN readings b USING (src_row, limb)
    WHERE a.take < b.take
    QUALIFY row_number() OVER (PARTITION BY src_row, limb ORDER BY abs(a.x - b.x), a.x + b.x) = 1
)
SELECT
    src_row, subj_id, visit_no,
    min(pressure) FILTER (limb = 'arm') AS arm_mean,
    min(pressure) FILTER (limb = 'ankle') AS ankle_mean
FROM late_covariates LEFT JOIN closest USING (src_row)
GROUP BY ALL
