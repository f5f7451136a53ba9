-- Label frequencies of the older profile, with running totals.
WITH visits AS (
    SELECT * FROM clinic_visits
    QUALIFY row_number() OVER (PARTITION BY subj_id, visit_no ORDER BY src_row) = 1
),
labelled AS (
    SELECT
        *,
        CASE WHEN age > 89 THEN 'yes' ELSE 'no' END AS std_age_gt89,
        CASE sex
            WHEN 'M' THEN 'male' WHEN 'F' THEN 'female' WHEN '.' THEN 'not reported'
        END AS std_sex,
        CASE
            WHEN race IS NULL THEN 'not reported'
            WHEN race = 0 THEN 'asian'
            WHEN race = 1 THEN 'black or african american'
            WHEN race = 2 THEN 'hispanic'
            WHEN race = 3 THEN 'american indian or alaska native'
            WHEN race = 5 THEN 'white'
        END AS std_race,
        CASE
            WHEN smoke = 'N' OR smoke_curr = 'N' THEN 'no' WHEN smoke_curr = 'Y' THEN 'yes'
            ELSE 'not reported'
        END AS std_current_smoker,
        CASE smoke WHEN 'N' THEN 'no' WHEN 'Y' THEN 'yes' ELSE 'not reported' END AS std_ever_smoker
    FROM visits
),
counts AS (
    SELECT variable, label, count(*) AS n FROM labelled
    UNPIVOT INCLUDE NULLS (label FOR variable IN (
        std_age_gt89, std_sex, std_race, std_current_smoker, std_ever_smoker
    ))
    GROUP BY ALL
)
SELECT
    variable, label, n,
    100 * n / sum(n) OVER whole AS pct,
    (sum(n) OVER so_far)::BIGINT AS cum_n,
    100 * sum(n) OVER so_far / sum(n) OVER whole AS cum_pct
FROM counts
WHERE label IS NOT NULL
WINDOW whole AS (PARTITION BY variable), so_far AS (PARTITION BY variable ORDER BY label)
UNION ALL
SELECT variable, label, n, NULL, NULL, NULL FROM counts WHERE label IS NULL
