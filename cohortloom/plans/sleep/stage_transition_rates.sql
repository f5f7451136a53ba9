-- Transitions between the stages of neighbouring epochs, by sex.
WITH epochs AS (
    SELECT DISTINCT * FROM sleep_epochs WHERE stage IN ('W', 'N1', 'N2', 'N3', 'N4', 'R')
),
sexes AS (
    SELECT subj_id, arg_min(sex, src_row) AS sex FROM clinic_visits WHERE sex IN ('M', 'F')
    GROUP BY subj_id
),
counts AS (
    SELECT
        coalesce(sex, 'unknown') AS sex, a.stage AS from_stage, b.stage AS to_stage, count(*) AS n
    FROM epochs a
    JOIN epochs b
        ON a.subj_id = b.subj_id AND a.visit_no = b.visit_no AND b.epoch_no = a.epoch_no + 1
    LEFT JOIN sexes ON sexes.subj_id = a.subj_id
    GROUP BY ALL
)
SELECT *, n / sum(n) OVER (PARTITION BY sex, from_stage) AS probability FROM counts
