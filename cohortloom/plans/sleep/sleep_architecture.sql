-- Each night's minutes of sleep and stage shares.
WITH epochs AS (
    SELECT DISTINCT *, coalesce(stage IN ('N1', 'N2', 'N3', 'N4', 'R'), false) AS asleep
    FROM sleep_epochs
)
SELECT
    subj_id, visit_no,
    count(*) FILTER (asleep) / 2 AS tst,
    count(*) FILTER (stage = 'R') / 2 AS tst_rem,
    tst - tst_rem AS tst_nrem,
    50 * count(*) FILTER (stage = 'N1') / nullif(tst, 0) AS pct_n1,
    50 * count(*) FILTER (stage = 'N2') / nullif(tst, 0) AS pct_n2,
    pct_n1 + pct_n2 AS pct_n12,
    50 * count(*) FILTER (stage IN ('N3', 'N4')) / nullif(tst, 0) AS pct_n34,
    100 * tst_rem / nullif(tst, 0) AS pct_rem
FROM epochs
GROUP BY subj_id, visit_no
