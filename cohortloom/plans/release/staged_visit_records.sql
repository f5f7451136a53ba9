-- Each visit with its first drug and diary rows, and its latest covariates and pressures.
WITH visits AS (
    SELECT * EXCLUDE (src_row, received_at) REPLACE (
        nullif(sex, '') AS sex, nullif(smoke, '') AS smoke, nullif(smoke_curr, '') AS smoke_curr,
        nullif(nondrinker, '') AS nondrinker, nullif(sleepiness, '') AS sleepiness,
        nullif(periods, '') AS periods, nullif(reproductive_surg, '') AS reproductive_surg,
        nullif(hypertension_ynd, '') AS hypertension_ynd, nullif(diabetes_ynd, '') AS diabetes_ynd,
        nullif(coronary_ynd, '') AS coronary_ynd, nullif(stroke_ynd, '') AS stroke_ynd,
        nullif(apnea, '') AS apnea, nullif(apnea_year, '') AS apnea_year,
        nullif(apnea_treatment_year, '') AS apnea_treatment_year,
        nullif(reproductive_surg_year, '') AS reproductive_surg_year,
        nullif(apnea_treatment1, '') AS apnea_treatment1
    )
    FROM clinic_visits
    QUALIFY row_number() OVER (
        PARTITION BY subj_id, visit_no ORDER BY src_row) = 1
),
drugs AS (
    SELECT * EXCLUDE (src_row)
    FROM drug_flags
    QUALIFY row_number() OVER (
        PARTITION BY subj_id, visit_no ORDER BY src_row) = 1
),
diaries AS (
    SELECT * EXCLUDE (src_row) REPLACE (
        nullif(bedtime1, '') AS bedtime1, nullif(bedtime2, '') AS bedtime2,
        nullif(bedtime3, '') AS bedtime3, nullif(bedtime4, '') AS bedtime4,
        nullif(bedtime5, '') AS bedtime5, nullif(bedtime6, '') AS bedtime6,
        nullif(bedtime7, '') AS bedtime7, nullif(naps_yn1, '') AS naps_yn1,
        nullif(naps_yn2, '') AS naps_yn2, nullif(naps_yn3, '') AS naps_yn3,
        nullif(naps_yn4, '') AS naps_yn4, nullif(naps_yn5, '') AS naps_yn5,
        nullif(naps_yn6, '') AS naps_yn6, nullif(naps_yn7, '') AS naps_yn7
    )
    FROM mslt_diaries
    QUALIFY row_number() OVER (
        PARTITION BY subj_id, visit_no ORDER BY src_row) = 1
),
covariates AS (
    SELECT * EXCLUDE (src_row, delivered_at) REPLACE (
        nullif(sleepiness, '') AS sleepiness
    )
    FROM late_covariates
    QUALIFY row_number() OVER (
        PARTITION BY subj_id, visit_no ORDER BY delivered_at DESC, src_row) = 1
),
pressures AS (
    SELECT * EXCLUDE (src_row, delivered_at)
    FROM right_pressures
    QUALIFY row_number() OVER (
        PARTITION BY subj_id, visit_no ORDER BY delivered_at DESC, src_row) = 1
)
SELECT
    v.* RENAME (weightkg AS weightkg_x, sleepiness AS sleepiness_x),
    d.* EXCLUDE (subj_id, visit_no),
    m.* EXCLUDE (subj_id, visit_no),
    c.* EXCLUDE (subj_id, visit_no) RENAME (weightkg AS weightkg_y, sleepiness AS sleepiness_y),
    p.* EXCLUDE (subj_id, visit_no)
FROM visits v
LEFT JOIN drugs d
    ON v.subj_id IS NOT DISTINCT FROM d.subj_id AND v.visit_no IS NOT DISTINCT FROM d.visit_no
LEFT JOIN diaries m
    ON v.subj_id IS NOT DISTINCT FROM m.subj_id AND v.visit_no IS NOT DISTINCT FROM m.visit_no
LEFT JOIN covariates c
    ON v.subj_id IS NOT DISTINCT FROM c.subj_id AND v.visit_no IS NOT DISTINCT FROM c.visit_no
LEFT JOIN pressures p
    ON v.subj_id IS NOT DISTINCT FROM p.subj_id AND v.visit_no IS NOT DISTINCT FROM p.visit_no
