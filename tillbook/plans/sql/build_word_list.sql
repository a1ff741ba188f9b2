WITH given AS (
    SELECT DISTINCT word, true AS is_given FROM english_words
    WHERE regexp_matches(word, '[A-Za-z]') AND NOT regexp_matches(word, '\p{Lu}')
), used AS (
    SELECT word, count(*) AS tokens, count(DISTINCT (file_id, row_no)) AS texts
    FROM (
        SELECT file_id, row_no, lower(unnest(string_split(loan_reason, ' '))) AS word FROM raw_loans
    )
    GROUP BY word
)
SELECT word, coalesce(is_given, false) AS listed, coalesce(tokens, 0) AS occurrences,
    coalesce(texts, 0) AS reasons
FROM given FULL JOIN used USING (word)
WHERE is_given OR (texts >= 5 AND regexp_full_match(word, '[a-z]+'))
