-- Orphans, gaps and fan-out between the visits and their partner tables.
WITH partner_rows AS (
    SELECT 'drug_flags' AS source, subj_id, visit_no FROM drug_flags
    UNION ALL
    SELECT 'late_covariates' AS source, subj_id, visit_no FROM late_covariates
    UNION ALL
    SELECT 'mslt_diaries' AS source, subj_id, visit_no FROM mslt_diaries
    UNION ALL
    SELECT 'sleep_epochs' AS source, subj_id, visit_no FROM sleep_epochs
    UNION ALL
    SELECT 'breathing_events' AS source, subj_id, visit_no FROM breathing_events
),
clinic AS (
    SELECT DISTINCT subj_id, visit_no FROM clinic_visits
),
by_key AS (
    SELECT source, count(*) AS n_keys, count(known) AS n_matched, max(n) AS most
    FROM (SELECT *, count(*) AS n FROM partner_rows GROUP BY ALL) p
    LEFT JOIN (SELECT *, true AS known FROM clinic) c
        ON p.subj_id IS NOT DISTINCT FROM c.subj_id AND p.visit_no IS NOT DISTINCT FROM c.visit_no
    GROUP BY ALL
),
by_subject AS (
    SELECT source, count(*) - count(known) AS n_unknown, max(n) AS most
    FROM (SELECT source, subj_id, count(*) AS n FROM partner_rows GROUP BY ALL) p
    LEFT JOIN (SELECT DISTINCT subj_id, true AS known FROM clinic) c
        ON p.subj_id IS NOT DISTINCT FROM c.subj_id
    GROUP BY ALL
),
partners AS (
    SELECT unnest([
        'drug_flags', 'late_covariates', 'mslt_diaries', 'sleep_epochs', 'breathing_events'
    ]) AS source
)
SELECT
    source AS table_name,
    coalesce(n_keys, 0) AS n_keys,
    coalesce(n_keys - n_matched, 0) AS n_orphan_keys,
    coalesce(n_unknown, 0) AS n_unknown_subjects,
    (SELECT count(*) FROM clinic) - coalesce(n_matched, 0) AS n_visits_without,
    coalesce(by_key.most, 0) AS max_rows_per_key,
    coalesce(by_subject.most, 0) AS max_rows_per_subject
FROM partners LEFT JOIN by_key USING (source) LEFT JOIN by_subject USING (source)
