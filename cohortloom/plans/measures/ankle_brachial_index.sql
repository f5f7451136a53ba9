-- The lower ankle over the higher arm pressure, from each side's latest delivery.
WITH latest AS (
    SELECT * FROM (
        SELECT 'left' AS side, * FROM late_covariates
        UNION ALL BY NAME SELECT 'right' AS side, * FROM right_pressures
    )
    WHERE subj_id IS NOT NULL AND visit_no IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY side, subj_id, visit_no ORDER BY delivered_at DESC, src_row
    ) = 1
),
readings AS (
    SELECT side, src_row, split_part(take, '_', 1) AS limb, take, x FROM latest
    UNPIVOT (x FOR take IN (COLUMNS('^(arm|ankle)_')))
    WHERE x > 0
),
closest AS (
    SELECT side, src_row, limb, (a.x + b.x) / 2 AS pressure
    FROM readings a JOIN readings b USING (side, src_row, limb)
    WHERE a.take < b.take
    QUALIFY row_number() OVER (
        PARTITION BY side, src_row, limb ORDER BY abs(a.x - b.x), a.x + b.x
    ) = 1
),
pressures AS (
    SELECT
        subj_id, visit_no,
        max(coalesce(pressure, x)) FILTER (limb = 'arm') AS arm_pressure,
        min(coalesce(pressure, x)) FILTER (limb = 'ankle') AS ankle_pressure
    FROM latest
    LEFT JOIN readings USING (side, src_row)
    LEFT JOIN closest USING (side, src_row, limb)
    GROUP BY ALL
)
SELECT
    *,
    ankle_pressure / arm_pressure AS abi,
    CASE
        WHEN abi < 0.905 THEN 'abnormal' WHEN abi < 0.995 THEN 'borderline'
        WHEN abi < 1.405 THEN 'normal' WHEN abi >= 1.405 THEN 'noncompressible'
    END AS category
FROM pressures
