-- Each distinct file content with its first delivery.
SELECT
    sha256(body) AS sha256, octet_length(body) AS n_bytes,
    file_id AS first_file_id, file_path AS first_path,
    count(*) OVER (PARTITION BY body) AS n_deliveries
FROM delivered_files
QUALIFY row_number() OVER (PARTITION BY body ORDER BY delivered_at, file_id) = 1
