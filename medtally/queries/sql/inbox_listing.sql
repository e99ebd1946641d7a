-- Each file's size, hash and copies.
SELECT file_name, octet_length(file_bytes) AS size_bytes, sha256(file_bytes) AS sha256,
    count(*) OVER (PARTITION BY sha256(file_bytes)) AS copies,
    first_value(file_name) OVER (PARTITION BY sha256(file_bytes) ORDER BY modified_at, file_name)
        AS first_copy
FROM inbox_files
