-- Each visit row's place in the sort order of both release profiles.
SELECT
    src_row, subj_id, visit_no,
    row_number() OVER (ORDER BY subj_id NULLS LAST, visit_no NULLS LAST, src_row) AS place_current,
    row_number() OVER (ORDER BY subj_id NULLS FIRST, visit_no NULLS FIRST, src_row) AS place_legacy
FROM clinic_visits
