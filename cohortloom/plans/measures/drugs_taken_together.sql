-- Pairs of drugs that are reported together, and their lift.
WITH drugs AS (
    SELECT * FROM drug_flags
    QUALIFY row_number() OVER (PARTITION BY subj_id, visit_no ORDER BY src_row) = 1
),
taken AS (
    SELECT src_row, drug FROM drugs UNPIVOT (flag FOR drug IN (COLUMNS('^dr[0-9]+$')))
    WHERE flag = 1
),
counted AS (
    SELECT *, count(*) OVER (PARTITION BY drug) AS n FROM taken
),
pairs AS (
    SELECT a.drug AS drug_a, b.drug AS drug_b, count(*) AS n_both, a.n AS n_a, b.n AS n_b
    FROM counted a JOIN counted b USING (src_row)
    WHERE a.drug < b.drug
    GROUP BY ALL
)
SELECT *, n_both * (SELECT count(*) FROM drugs) / (n_a * n_b) AS lift FROM pairs
