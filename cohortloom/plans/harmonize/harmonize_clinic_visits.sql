-- Clinic visits in the 28 standard columns.
WITH visits AS (
    SELECT * FROM clinic_visits
    QUALIFY row_number() OVER (PARTITION BY subj_id, visit_no ORDER BY src_row) = 1
)
SELECT
    subj_id,
    visit_no::VARCHAR AS std_visit,
    visit_no,
    CASE WHEN age > 89 THEN 90 ELSE age END AS std_age,
    CASE WHEN age > 89 THEN 'yes' WHEN age <= 89 THEN 'no' END AS std_age_gt89,
    CASE sex
        WHEN 'M' THEN 'male' WHEN 'F' THEN 'female' WHEN '.' THEN 'not reported'
    END AS std_sex,
    CASE
        WHEN race = 0 THEN 'asian'
        WHEN race = 1 THEN 'black or african american'
        WHEN race = 2 THEN 'hispanic'
        WHEN race = 3 THEN 'american indian or alaska native'
        WHEN race = 5 THEN 'white'
    END AS std_race,
    bmi AS std_bmi, sbp_mean AS std_sbp_mean, dbp_mean AS std_dbp_mean,
    CASE
        WHEN smoke = 'N' OR smoke_curr = 'N' THEN 'no' WHEN smoke_curr = 'Y' THEN 'yes'
    END AS std_current_smoker,
    CASE smoke WHEN 'N' THEN 'no' WHEN 'Y' THEN 'yes' END AS std_ever_smoker,
    ahi AS std_ahi, ahi3 AS std_ahi3, tst AS std_tst, se AS std_se,
    sleep_latency AS std_sleep_latency, rem_latency AS std_rem_latency,
    waso AS std_waso, pcttststagen1 AS std_pcttststagen1,
    pcttststagen2 AS std_pcttststagen2, pcttststage34 AS std_pcttststage34,
    pcttstrem AS std_pcttstrem, mean_desat_dur AS std_mean_desat_dur,
    ptstl90 AS std_ptstl90, avgo2sattst AS std_avgo2sattst, minsao2tst AS std_minsao2tst,
    'cohort-visit' || visit_no || '-' || subj_id AS std_file_prefix
FROM visits
