-- Each row rule that each visit row breaks.
WITH judged AS (
    SELECT
        src_row, subj_id, visit_no,
        subj_id IS NULL OR visit_no IS NULL AS null_key,
        coalesce(sex, '') NOT IN ('M', 'F') AS sex_allowed,
        apnea = 'Y' AND coalesce(apnea_year, '') = '' AS year_required,
        apnea_year <> '' AND NOT regexp_full_match(apnea_year, '[0-9]{4}') AS year_pattern,
        vst_year IS DISTINCT FROM year(study_date) AS year_match,
        length(apnea_treatment1) > 255 AS note_size,
        smoke = 'N' AND smoke_curr = 'Y' AS smoking_conflict
    FROM clinic_visits
)
SELECT src_row, subj_id, visit_no, check_name FROM judged
UNPIVOT (broken FOR check_name IN (COLUMNS(* EXCLUDE (src_row, subj_id, visit_no))))
WHERE broken
