-- Sleep, oxygen and pulse per night and clock hour.
SELECT
    subj_id, visit_no,
    date_trunc('hour', lights_out + to_seconds(30 * epoch_no)) AS hour_start,
    count(*) AS n_epochs,
    count(*) FILTER (stage IN ('N1', 'N2', 'N3', 'N4', 'R')) / 2 AS sleep_minutes,
    avg(spo2 ORDER BY spo2) FILTER (spo2 > 0 AND spo2 <= 100) AS mean_spo2,
    min(spo2) FILTER (spo2 > 0 AND spo2 <= 100) AS min_spo2,
    avg(pulse ORDER BY pulse) AS mean_pulse
FROM (SELECT DISTINCT * FROM sleep_epochs)
GROUP BY ALL
