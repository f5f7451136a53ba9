-- Prevalence of sleep apnea by sex, age and body mass, with all subtotals.
WITH visits AS (
    SELECT * FROM clinic_visits
    WHERE subj_id IS NOT NULL AND visit_no IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY subj_id, visit_no ORDER BY src_row) = 1
),
subjects AS (
    SELECT
        CASE sex WHEN 'M' THEN 'male' WHEN 'F' THEN 'female' ELSE 'unknown' END AS by_sex,
        CASE
            WHEN age < 50 THEN 'under_50' WHEN age < 70 THEN '50_to_69' WHEN age >= 70 THEN '70_up'
            ELSE 'unknown'
        END AS by_age,
        CASE
            WHEN bmi < 25 THEN 'under_25' WHEN bmi < 30 THEN '25_to_29' WHEN bmi >= 30 THEN '30_up'
            ELSE 'unknown'
        END AS by_bmi,
        ahi
    FROM visits
    WHERE ahi IS NOT NULL
    QUALIFY visit_no = min(visit_no) OVER (PARTITION BY subj_id)
)
SELECT
    coalesce(by_sex, 'all') AS sex_group,
    coalesce(by_age, 'all') AS age_group,
    coalesce(by_bmi, 'all') AS bmi_group,
    count(*) AS n_subjects,
    100 * avg((ahi >= 5)::INTEGER) AS pct_ahi_5,
    100 * avg((ahi >= 15)::INTEGER) AS pct_ahi_15,
    avg(ahi) AS mean_ahi
FROM subjects
GROUP BY CUBE (by_sex, by_age, by_bmi)
HAVING count(*) > 0
