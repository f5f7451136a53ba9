-- Subjects whose answers contradict each other across visits.
WITH visits AS (
    SELECT * FROM clinic_visits
    WHERE subj_id IS NOT NULL AND visit_no IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY subj_id, visit_no ORDER BY src_row) = 1
),
compared AS (
    SELECT
        *,
        max(age) OVER earlier AS oldest_before,
        bool_or(smoke = 'Y') OVER earlier AS smoked_before
    FROM visits
    WINDOW earlier AS (
        PARTITION BY subj_id ORDER BY visit_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT
    subj_id,
    count(*) AS n_visits,
    count(DISTINCT sex) FILTER (sex IN ('M', 'F')) = 2 AS sex_changes,
    count(DISTINCT race) > 1 AS race_changes,
    count(*) FILTER (age < oldest_before) > 0 AS age_falls,
    count(*) FILTER (smoke = 'N' AND smoked_before) > 0 AS smoking_reverts
FROM compared
GROUP BY subj_id
HAVING sex_changes OR race_changes OR age_falls OR smoking_reverts
