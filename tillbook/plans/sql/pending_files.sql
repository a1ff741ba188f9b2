SELECT file_path, folder, dataset, if(valid, 'save', 'validate') AS next_step
FROM landed_data LEFT JOIN folder_status USING (folder, dataset)
WHERE is_first AND coalesce(valid, true) AND NOT coalesce(saved, false)
