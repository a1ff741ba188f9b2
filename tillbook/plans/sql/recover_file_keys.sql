SELECT file_id, reasons, key AS recovered_key, score, lead(score) OVER best_first AS runner_up_score
FROM (
    SELECT file_id, key, count(*) AS reasons, sum(score)::BIGINT AS score
    FROM key_trials GROUP BY 1, 2
)
WINDOW best_first AS (PARTITION BY file_id ORDER BY score DESC, key)
QUALIFY row_number() OVER best_first = 1
