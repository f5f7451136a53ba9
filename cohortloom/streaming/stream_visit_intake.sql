-- Each visit's first row, and how often it was received.
SELECT
    subj_id, visit_no, src_row,
    CASE WHEN age > 89 THEN 90 ELSE age END AS std_age,
    CASE sex
        WHEN 'M' THEN 'male' WHEN 'F' THEN 'female' WHEN '.' THEN 'not reported'
    END AS std_sex,
    bmi, ahi,
    count(*) OVER visit AS n_received,
    max(received_at) OVER visit AS last_received_at
FROM clinic_visits
WINDOW visit AS (PARTITION BY subj_id, visit_no)
QUALIFY src_row = min(src_row) OVER visit
