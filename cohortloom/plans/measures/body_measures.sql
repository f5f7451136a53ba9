-- Mean girths, waist-to-hip ratio and measured BMI of each visit.
WITH visits AS (
    SELECT * FROM clinic_visits
    QUALIFY row_number() OVER (PARTITION BY subj_id, visit_no ORDER BY src_row) = 1
)
SELECT
    subj_id, visit_no,
    list_avg([hip_girth1, hip_girth2]) AS hip_mean,
    list_avg([neck_girth1, neck_girth2]) AS neck_mean,
    list_avg([waist_girth1, waist_girth2]) AS waist_mean,
    waist_mean / nullif(hip_mean, 0) AS waist_hip,
    weightkg / pow(nullif(heightcm, 0) / 100, 2) AS measured_bmi
FROM visits
