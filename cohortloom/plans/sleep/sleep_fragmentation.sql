-- Each night's sleep bouts, awakenings and stage shifts.
WITH epochs AS (
    SELECT DISTINCT *, coalesce(stage IN ('N1', 'N2', 'N3', 'N4', 'R'), false) AS asleep
    FROM sleep_epochs
),
steps AS (
    SELECT a.subj_id, a.visit_no, a.asleep, b.asleep AS stays_asleep, a.stage, b.stage AS next_stage
    FROM epochs a LEFT JOIN epochs b
        ON a.subj_id = b.subj_id AND a.visit_no = b.visit_no AND b.epoch_no = a.epoch_no + 1
),
breaks AS (
    SELECT
        subj_id, visit_no,
        count(*) FILTER (asleep AND next_stage = 'W') AS n_awakenings,
        count(*) FILTER (asleep AND stays_asleep AND stage <> next_stage) AS n_stage_shifts
    FROM steps
    GROUP BY ALL
),
numbered AS (
    SELECT
        subj_id, visit_no,
        epoch_no - row_number() OVER (PARTITION BY subj_id, visit_no ORDER BY epoch_no) AS bout
    FROM epochs WHERE asleep
),
bouts AS (
    SELECT subj_id, visit_no, bout, count(*) / 2 AS duration FROM numbered GROUP BY ALL
)
SELECT
    subj_id, visit_no, count(duration) AS n_bouts, max(duration) AS longest_bout,
    avg(duration) AS mean_bout, n_awakenings, n_stage_shifts
FROM breaks LEFT JOIN bouts USING (subj_id, visit_no)
GROUP BY ALL
