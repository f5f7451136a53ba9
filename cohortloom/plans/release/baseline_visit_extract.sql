-- First visits with the drugs taken.
WITH visits AS (
    SELECT * FROM clinic_visits
    WHERE visit_no = 1
    QUALIFY row_number() OVER (PARTITION BY subj_id ORDER BY src_row) = 1
),
drugs AS (
    SELECT * FROM drug_flags
    WHERE visit_no = 1
    QUALIFY row_number() OVER (PARTITION BY subj_id ORDER BY src_row) = 1
),
taken AS (
    SELECT src_row, drug FROM drugs UNPIVOT (flag FOR drug IN (COLUMNS('^dr[0-9]+$')))
    WHERE flag = 1
),
lists AS (
    SELECT subj_id, coalesce(string_agg(drug, ';' ORDER BY drug), '') AS names
    FROM drugs LEFT JOIN taken USING (src_row)
    GROUP BY ALL
)
SELECT v.subj_id, study_date, age, nullif(sex, '') AS sex, race, bmi, ahi, tst, names AS drugs
FROM visits v LEFT JOIN lists ON v.subj_id IS NOT DISTINCT FROM lists.subj_id
