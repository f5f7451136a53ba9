-- Starts, stops and continuations of each drug between consecutive reports.
WITH drugs AS (
    SELECT * FROM drug_flags
    WHERE subj_id IS NOT NULL AND visit_no IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY subj_id, visit_no ORDER BY src_row) = 1
),
pairs AS (
    SELECT drug, flag, lead(flag) OVER (PARTITION BY drug, subj_id ORDER BY visit_no) AS next_flag
    FROM drugs UNPIVOT INCLUDE NULLS (flag FOR drug IN (COLUMNS('^dr[0-9]+$')))
)
SELECT
    drug,
    count(*) FILTER (flag IN (0, 1) AND next_flag IN (0, 1)) AS n_pairs,
    count(*) FILTER (flag = 0 AND next_flag = 1) AS n_started,
    count(*) FILTER (flag = 1 AND next_flag = 0) AS n_stopped,
    count(*) FILTER (flag = 1 AND next_flag = 1) AS n_continued
FROM pairs
GROUP BY ALL
