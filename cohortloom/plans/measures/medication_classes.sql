-- A 0/1 flag per visit and drug class.
WITH drugs AS (
    SELECT * FROM drug_flags
    QUALIFY row_number() OVER (PARTITION BY subj_id, visit_no ORDER BY src_row) = 1
),
taken AS (
    SELECT src_row, drug FROM drugs UNPIVOT (flag FOR drug IN (COLUMNS('^dr[0-9]+$')))
    WHERE flag = 1
),
classes AS (
    SELECT subj_id, visit_no, list(drug_class) || list(parent_class) AS names
    FROM drugs JOIN taken USING (src_row) JOIN drug_classes ON lower(drug_classes.drug) = taken.drug
    GROUP BY ALL
),
visits AS (
    SELECT v.*, coalesce(names, []) AS names
    FROM (SELECT DISTINCT subj_id, visit_no FROM clinic_visits) v LEFT JOIN classes c
        ON v.subj_id IS NOT DISTINCT FROM c.subj_id AND v.visit_no IS NOT DISTINCT FROM c.visit_no
)
SELECT
    subj_id, visit_no,
    list_contains(names, 'androgen_med')::INTEGER AS androgen_med,
    list_contains(names, 'antihistamines_med')::INTEGER AS antihistamines_med,
    list_contains(names, 'anxiety_med')::INTEGER AS anxiety_med,
    list_contains(names, 'asthma_control_med')::INTEGER AS asthma_control_med,
    list_contains(names, 'asthma_med')::INTEGER AS asthma_med,
    list_contains(names, 'asthma_rescue_med')::INTEGER AS asthma_rescue_med,
    list_contains(names, 'cholesterol_med')::INTEGER AS cholesterol_med,
    list_contains(names, 'decongestants_med')::INTEGER AS decongestants_med,
    list_contains(names, 'dep_maoi_med')::INTEGER AS dep_maoi_med,
    list_contains(names, 'dep_ssri_med')::INTEGER AS dep_ssri_med,
    list_contains(names, 'dep_tca_med')::INTEGER AS dep_tca_med,
    list_contains(names, 'depression_med')::INTEGER AS depression_med,
    list_contains(names, 'diabetes_med')::INTEGER AS diabetes_med,
    list_contains(names, 'estrogen_med')::INTEGER AS estrogen_med,
    list_contains(names, 'htn_acei_med')::INTEGER AS htn_acei_med,
    list_contains(names, 'htn_alpha_med')::INTEGER AS htn_alpha_med,
    list_contains(names, 'htn_arb_med')::INTEGER AS htn_arb_med,
    list_contains(names, 'htn_beta_med')::INTEGER AS htn_beta_med,
    list_contains(names, 'htn_diuretic_med')::INTEGER AS htn_diuretic_med,
    list_contains(names, 'htn_med')::INTEGER AS htn_med,
    list_contains(names, 'narcotics_med')::INTEGER AS narcotics_med,
    list_contains(names, 'progesterone_med')::INTEGER AS progesterone_med,
    list_contains(names, 'sedative_med')::INTEGER AS sedative_med,
    list_contains(names, 'stimulants_med')::INTEGER AS stimulants_med,
    list_contains(names, 'thyroid_med')::INTEGER AS thyroid_med
FROM visits
