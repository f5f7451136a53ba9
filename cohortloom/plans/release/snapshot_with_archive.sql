-- The visits in the current table and in each dated copy.
WITH copies(snapshot, cutoff) AS (
    VALUES
        ('20100101', DATE '2010-01-01'), ('20200101', DATE '2020-01-01'),
        ('20260101', DATE '2026-01-01'), ('current', DATE '2026-01-01')
),
visits AS (
    SELECT * FROM clinic_visits JOIN copies ON received_at < cutoff
    QUALIFY row_number() OVER (PARTITION BY snapshot, subj_id, visit_no ORDER BY src_row) = 1
),
drugs AS (
    SELECT * FROM drug_flags
    QUALIFY row_number() OVER (PARTITION BY subj_id, visit_no ORDER BY src_row) = 1
),
taken AS (
    SELECT src_row, drug FROM drugs UNPIVOT (flag FOR drug IN (COLUMNS('^dr[0-9]+$')))
    WHERE flag = 1
),
counts AS (
    SELECT subj_id, visit_no, count(drug) AS n_drugs FROM drugs LEFT JOIN taken USING (src_row)
    GROUP BY ALL
)
SELECT snapshot, v.subj_id, v.visit_no, src_row, age, bmi, n_drugs
FROM visits v LEFT JOIN counts c
    ON v.subj_id IS NOT DISTINCT FROM c.subj_id AND v.visit_no IS NOT DISTINCT FROM c.visit_no
