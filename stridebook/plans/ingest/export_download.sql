WITH newest AS (
    SELECT athlete_id, file_id, coalesce(file_bytes, ''::BLOB) AS content
    FROM drive_files WHERE file_name = 'Health Connect.zip'
    QUALIFY row_number() OVER (
        PARTITION BY athlete_id ORDER BY modified_time DESC, file_id DESC
    ) = 1
)
SELECT athlete_id, if(file_id IS NULL, 'not_found', 'downloaded') AS status, file_id,
       octet_length(content) AS size_bytes, sha256(content) AS sha256
FROM (SELECT athlete_id FROM athletes UNION SELECT athlete_id FROM drive_files)
LEFT JOIN newest USING (athlete_id)
