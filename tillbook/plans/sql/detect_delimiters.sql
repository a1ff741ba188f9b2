WITH texts AS (
    SELECT file_path, dataset, regexp_replace(try(decode(content)), '^\x{FEFF}', '') AS text
    FROM landed_data WHERE regexp_matches(lower(file_path), '\.(csv|txt)$')
), candidates AS (
    SELECT file_path, dataset,
        [line FOR line IN regexp_split_to_array(text, '\r?\n') IF line <> ''][1] AS header,
        unnest(['comma', 'pipe', 'tab', 'semicolon']) AS delimiter,
        unnest([',', '|', chr(9), ';']) AS mark,
        unnest([1, 2, 3, 4]) AS preference
    FROM texts WHERE regexp_matches(text, '\S')
)
SELECT file_path, dataset, delimiter, (len(string_split(header, mark)) - 1)::INT AS occurrences
FROM candidates
QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY occurrences DESC, preference) = 1
