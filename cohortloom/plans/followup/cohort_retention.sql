-- Subjects of each entry year who were seen at each visit.
WITH visits AS (
    SELECT * FROM clinic_visits
    WHERE subj_id IS NOT NULL AND visit_no IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY subj_id, visit_no ORDER BY src_row) = 1
),
entered AS (
    SELECT *, first_value(vst_year) OVER (PARTITION BY subj_id ORDER BY visit_no) AS entry_year
    FROM visits
),
sized AS (
    SELECT *, count(DISTINCT subj_id) OVER (PARTITION BY entry_year) AS n_entered FROM entered
)
SELECT entry_year, visit_no, n_entered, count(*) AS n_seen, 100 * n_seen / n_entered AS pct_seen
FROM sized
GROUP BY entry_year, visit_no, n_entered
