-- Visits with their missing night summaries computed from epochs and events.
WITH visits AS (
    SELECT * FROM clinic_visits
    QUALIFY row_number() OVER (PARTITION BY subj_id, visit_no ORDER BY src_row) = 1
),
epochs AS (
    SELECT DISTINCT *, coalesce(stage IN ('N1', 'N2', 'N3', 'N4', 'R'), false) AS asleep
    FROM sleep_epochs
),
scored AS (
    SELECT DISTINCT * FROM breathing_events
    WHERE lower(trim(kind, ' ')) = 'apnea'
        OR (lower(trim(kind, ' ')) = 'hypopnea' AND desat_pct >= 4)
),
totals AS (
    SELECT
        subj_id, visit_no, count(*) FILTER (asleep) / 2 AS tst,
        min(spo2) FILTER (asleep AND spo2 > 0 AND spo2 <= 100) AS minsao2tst
    FROM epochs
    GROUP BY ALL
),
nights AS (
    SELECT totals.*, 60 * coalesce(n, 0) / nullif(tst, 0) AS ahi
    FROM totals LEFT JOIN (SELECT subj_id, visit_no, count(*) AS n FROM scored GROUP BY ALL)
        USING (subj_id, visit_no)
)
SELECT
    v.subj_id, v.visit_no,
    coalesce(v.tst, n.tst) AS tst,
    coalesce(v.ahi, n.ahi) AS ahi,
    coalesce(v.minsao2tst, n.minsao2tst) AS minsao2tst,
    (v.tst IS NULL AND n.tst IS NOT NULL)::BIGINT
        + (v.ahi IS NULL AND n.ahi IS NOT NULL)::BIGINT
        + (v.minsao2tst IS NULL AND n.minsao2tst IS NOT NULL)::BIGINT AS n_filled
FROM visits v LEFT JOIN nights n USING (subj_id, visit_no)
