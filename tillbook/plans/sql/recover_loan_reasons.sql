SELECT file_id, row_no, key AS recovered_key, counted AS score, plain_reason
FROM (SELECT *, if(key = 0, 0, score) AS counted FROM key_trials)
QUALIFY row_number() OVER (PARTITION BY file_id, row_no ORDER BY counted DESC, key) = 1
