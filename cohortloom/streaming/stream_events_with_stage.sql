-- Each breathing event with the epoch in which it starts.
SELECT DISTINCT
    event_id, b.subj_id, b.visit_no, epoch_no, kind, desat_pct, stage, body_position, spo2
FROM breathing_events b JOIN sleep_epochs e
    ON b.subj_id = e.subj_id AND b.visit_no = e.visit_no AND epoch_no = floor(start_sec / 30)
