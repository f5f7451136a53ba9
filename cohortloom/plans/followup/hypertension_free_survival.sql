-- Kaplan-Meier curves of staying free of hypertension, by apnea severity.
WITH visits AS (
    SELECT * FROM clinic_visits
    WHERE subj_id IS NOT NULL AND visit_no IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY subj_id, visit_no ORDER BY src_row) = 1
),
courses AS (
    SELECT
        subj_id, min(visit_no) AS start_visit,
        min(visit_no) FILTER (hypertension_ynd = 'Y') AS onset,
        coalesce(onset, max(visit_no)) AS end_visit
    FROM visits
    WHERE hypertension_ynd IN ('Y', 'N') AND study_date IS NOT NULL
    GROUP BY subj_id
),
subjects AS (
    SELECT
        CASE
            WHEN a.ahi < 5 THEN 'none' WHEN a.ahi < 15 THEN 'mild' WHEN a.ahi < 30 THEN 'moderate'
            ELSE 'severe'
        END AS severity,
        b.study_date - a.study_date AS follow_up_days,
        onset
    FROM courses c
    JOIN visits a ON a.subj_id = c.subj_id AND a.visit_no = start_visit
    JOIN visits b ON b.subj_id = c.subj_id AND b.visit_no = end_visit
    WHERE a.hypertension_ynd = 'N' AND a.ahi IS NOT NULL AND follow_up_days > 0
),
at_risk AS (
    SELECT *, count(*) OVER (PARTITION BY severity ORDER BY follow_up_days DESC) AS n_at_risk
    FROM subjects
),
drops AS (
    SELECT severity, follow_up_days, n_at_risk, count(*) AS n_events FROM at_risk
    WHERE onset IS NOT NULL
    GROUP BY ALL
)
SELECT
    *,
    product(1 - n_events / n_at_risk) OVER curve AS survival
FROM drops
WINDOW curve AS (PARTITION BY severity ORDER BY follow_up_days)
