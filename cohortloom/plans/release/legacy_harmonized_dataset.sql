-- The older 22-column layout. Measures are rounded from their shortest decimal form.
WITH visits AS (
    SELECT * FROM clinic_visits
    QUALIFY row_number() OVER (PARTITION BY subj_id, visit_no ORDER BY src_row) = 1
),
labelled AS (
    SELECT
        *,
        CASE WHEN age > 89 THEN 'yes' ELSE 'no' END AS std_age_gt89,
        CASE sex
            WHEN 'M' THEN 'male' WHEN 'F' THEN 'female' WHEN '.' THEN 'not reported'
        END AS std_sex,
        CASE
            WHEN race IS NULL THEN 'not reported'
            WHEN race = 0 THEN 'asian'
            WHEN race = 1 THEN 'black or african american'
            WHEN race = 2 THEN 'hispanic'
            WHEN race = 3 THEN 'american indian or alaska native'
            WHEN race = 5 THEN 'white'
        END AS std_race,
        CASE
            WHEN smoke = 'N' OR smoke_curr = 'N' THEN 'no' WHEN smoke_curr = 'Y' THEN 'yes'
            ELSE 'not reported'
        END AS std_current_smoker,
        CASE smoke WHEN 'N' THEN 'no' WHEN 'Y' THEN 'yes' ELSE 'not reported' END AS std_ever_smoker
    FROM visits
)
SELECT
    subj_id, visit_no,
    (CASE WHEN age > 89 THEN 90 ELSE age END)::VARCHAR::DECIMAL(38, 2)::VARCHAR AS std_age,
    std_age_gt89, std_sex, std_race,
    bmi::VARCHAR::DECIMAL(38, 7)::VARCHAR AS std_bmi,
    sbp_mean::VARCHAR::DECIMAL(38, 2)::VARCHAR AS std_sbp_mean,
    dbp_mean::VARCHAR::DECIMAL(38, 2)::VARCHAR AS std_dbp_mean,
    std_current_smoker, std_ever_smoker,
    ahi::VARCHAR::DECIMAL(38, 2)::VARCHAR AS std_ahi,
    ahi3::VARCHAR::DECIMAL(38, 2)::VARCHAR AS std_ahi3,
    tst::VARCHAR::DECIMAL(38, 2)::VARCHAR AS std_tst,
    se::VARCHAR::DECIMAL(38, 2)::VARCHAR AS std_se,
    sleep_latency::VARCHAR::DECIMAL(38, 2)::VARCHAR AS std_sleep_latency,
    rem_latency::VARCHAR::DECIMAL(38, 2)::VARCHAR AS std_rem_latency,
    waso::VARCHAR::DECIMAL(38, 2)::VARCHAR AS std_waso,
    pcttststagen1::VARCHAR::DECIMAL(38, 2)::VARCHAR AS std_pcttststagen1,
    pcttststagen2::VARCHAR::DECIMAL(38, 2)::VARCHAR AS std_pcttststagen2,
    pcttststage34::VARCHAR::DECIMAL(38, 2)::VARCHAR AS std_pcttststage34,
    pcttstrem::VARCHAR::DECIMAL(38, 2)::VARCHAR AS std_pcttstrem
FROM labelled
