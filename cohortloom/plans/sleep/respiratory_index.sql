-- Each night's apnea-hypopnea index under the 3% and 4% rules.
WITH epochs AS (
    SELECT DISTINCT *, coalesce(stage IN ('N1', 'N2', 'N3', 'N4', 'R'), false) AS asleep
    FROM sleep_epochs
),
scored AS (
    SELECT DISTINCT
        *,
        lower(trim(kind, ' ')) AS label,
        label = 'apnea' OR (label = 'hypopnea' AND desat_pct >= 3) AS meets3,
        label = 'apnea' OR (label = 'hypopnea' AND desat_pct >= 4) AS meets4
    FROM breathing_events
),
nights AS (
    SELECT subj_id, visit_no, count(*) FILTER (asleep) / 120 AS hours FROM epochs GROUP BY ALL
)
SELECT
    subj_id, visit_no,
    count(*) FILTER (meets3) AS n_events3,
    count(*) FILTER (meets4) AS n_events4,
    n_events3 / nullif(hours, 0) AS ahi3,
    n_events4 / nullif(hours, 0) AS ahi4,
    avg(duration_sec) FILTER (meets4) AS mean_duration
FROM nights LEFT JOIN scored USING (subj_id, visit_no)
GROUP BY subj_id, visit_no, hours
