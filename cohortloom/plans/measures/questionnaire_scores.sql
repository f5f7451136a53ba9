-- Drinks, caffeine and the depression index of each visit.
WITH visits AS (
    SELECT * FROM clinic_visits
    QUALIFY row_number() OVER (PARTITION BY subj_id, visit_no ORDER BY src_row) = 1
)
SELECT
    subj_id, visit_no,
    CASE
        WHEN nondrinker = 'Y' THEN 0 ELSE list_sum([beer_week, hard_week, wine_week])
    END AS alcohol_wk,
    list_sum([cups_coffee, cans_cola]) AS caffeine,
    100 * depression_score / 80 AS depression_index
FROM visits
