-- Prevalent, incident and absent conditions, with the days of follow-up.
WITH visits AS (
    SELECT * FROM clinic_visits
    WHERE subj_id IS NOT NULL AND visit_no IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY subj_id, visit_no ORDER BY src_row) = 1
),
usable AS (
    SELECT subj_id, replace(question, '_ynd', '') AS diagnosis, visit_no, study_date, answer
    FROM visits
    UNPIVOT (answer FOR question IN (hypertension_ynd, diabetes_ynd, coronary_ynd, stroke_ynd))
    WHERE answer IN ('Y', 'N') AND study_date IS NOT NULL
),
courses AS (
    SELECT
        subj_id, diagnosis, min(visit_no) AS start_visit,
        min(visit_no) FILTER (answer = 'Y') AS onset,
        coalesce(onset, max(visit_no)) AS end_visit
    FROM usable
    GROUP BY subj_id, diagnosis
)
SELECT
    c.subj_id, diagnosis,
    CASE
        WHEN onset IS NULL THEN 'free' WHEN onset = start_visit THEN 'prevalent' ELSE 'incident'
    END AS outcome,
    start_visit, end_visit, b.study_date - a.study_date AS follow_up_days
FROM courses c
JOIN visits a ON a.subj_id = c.subj_id AND a.visit_no = start_visit
JOIN visits b ON b.subj_id = c.subj_id AND b.visit_no = end_visit
