-- The first reported number of pregnancies, plus those added since.
WITH visits AS (
    SELECT * FROM clinic_visits
    WHERE subj_id IS NOT NULL AND visit_no IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY subj_id, visit_no ORDER BY src_row) = 1
),
started AS (
    SELECT
        *,
        min(visit_no) FILTER (preg_initial IS NOT NULL) OVER (PARTITION BY subj_id) AS first_report
    FROM visits
)
SELECT
    subj_id, visit_no,
    (sum(CASE
        WHEN visit_no = first_report THEN preg_initial WHEN visit_no > first_report THEN preg_added
    END) OVER (PARTITION BY subj_id ORDER BY visit_no))::BIGINT AS num_pregnancies
FROM started
