-- Runs of at least two consecutive epochs under 90% saturation.
WITH lows AS (
    SELECT *, epoch_no - row_number() OVER (PARTITION BY subj_id, visit_no ORDER BY epoch_no) AS run
    FROM (SELECT DISTINCT * FROM sleep_epochs WHERE spo2 > 0 AND spo2 < 90)
)
SELECT
    subj_id, visit_no,
    min(epoch_no) AS first_epoch, max(epoch_no) AS last_epoch, min(spo2) AS min_spo2
FROM lows
GROUP BY subj_id, visit_no, run
HAVING count(*) >= 2
