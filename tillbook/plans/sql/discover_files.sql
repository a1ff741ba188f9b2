SELECT file_path, dataset IS NOT NULL AS is_data, folder, dataset, drop_date, drop_hour, is_first,
    octet_length(f.content)::BIGINT AS size_bytes
FROM incoming_files f LEFT JOIN landed_data USING (file_path)
