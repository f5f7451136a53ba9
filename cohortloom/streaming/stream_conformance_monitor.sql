-- Coded values and unknown codes by month of arrival.
WITH cells AS (
    SELECT * FROM (
        SELECT strftime(received_at, '%Y-%m') AS arrival_month, COLUMNS(*)::VARCHAR
        FROM clinic_visits
    )
    UNPIVOT (cell FOR variable IN (COLUMNS(* EXCLUDE (arrival_month))))
    WHERE cell <> ''
)
SELECT
    arrival_month, variable, count(*) AS n_values,
    count(*) FILTER (NOT list_contains([choice.code FOR choice IN choices], cell)) AS n_unknown
FROM cells JOIN codebook ON var_id = variable
WHERE var_type = 'choices' AND len(choices) > 0
GROUP BY ALL
