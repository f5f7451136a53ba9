-- The apnea-hypopnea index by night, sleep phase and posture.
WITH epochs AS (
    SELECT DISTINCT *, coalesce(stage IN ('N1', 'N2', 'N3', 'N4', 'R'), false) AS asleep
    FROM sleep_epochs
),
scored AS (
    SELECT DISTINCT * FROM breathing_events
    WHERE lower(trim(kind, ' ')) = 'apnea'
        OR (lower(trim(kind, ' ')) = 'hypopnea' AND desat_pct >= 4)
),
per_epoch AS (
    SELECT subj_id, visit_no, floor(start_sec / 30) AS epoch_no, count(*) AS n FROM scored
    GROUP BY ALL
),
states AS (
    SELECT
        subj_id, visit_no,
        CASE WHEN stage = 'R' THEN 'rem' ELSE 'nrem' END AS phase,
        CASE
            WHEN body_position = 'supine' THEN 'supine'
            WHEN body_position IN ('left', 'right', 'prone') THEN 'other'
            ELSE 'unknown'
        END AS posture,
        count(*) / 2 AS sleep_minutes,
        coalesce(sum(n), 0)::BIGINT AS n_events
    FROM epochs LEFT JOIN per_epoch USING (subj_id, visit_no, epoch_no)
    WHERE asleep
    GROUP BY ALL
)
SELECT *, 60 * n_events / sleep_minutes AS ahi FROM states
