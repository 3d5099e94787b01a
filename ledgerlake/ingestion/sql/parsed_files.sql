-- Every upload with its status and its records as lists of fields, the header first.
WITH decoded AS (
    SELECT
        file_id, file_path, arrived_at, octet_length(content) AS size_bytes,
        CASE WHEN size_bytes <= 10485760
            THEN regexp_replace(try(decode(content)), '^\x{feff}', '')
        END AS text
    FROM upload_files
),
-- A token is one field with the comma or line end after it.
tokenized AS (
    SELECT
        *,
        regexp_extract_all(
            text || chr(10), '(?:(?:"[^"]*")+(?:[^",\r\n][^,\r\n]*)?|[^",\r\n][^,\r\n]*)?[,\r\n]'
        ) AS tokens
    FROM decoded
),
fields AS (
    SELECT
        file_id, place, token,
        count(*) FILTER (token NOT LIKE '%,') OVER (
            PARTITION BY file_id ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS line,
        regexp_extract(token, '^(?:"[^"]*")*') AS quoted,
        replace(quoted[2:-2], '""', '"') || token[length(quoted) + 1:-2] AS value
    FROM (
        SELECT file_id, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place
        FROM tokenized
    )
),
lines AS (
    SELECT file_id, line, list(value ORDER BY place) AS record
    FROM fields
    GROUP BY ALL
    HAVING NOT bool_and(regexp_full_match(token, '[ \t]*[\r\n]'))
),
contents AS (
    SELECT file_id, list(record ORDER BY line) AS records, max(len(record)) AS widest
    FROM lines
    GROUP BY file_id
)
SELECT
    file_id, file_path, arrived_at, size_bytes, records,
    records[1] AS header,
    ['transaction_id', 'date', 'merchant', 'amount', 'currency', 'type', 'category', 'account',
        'notes'] AS required,
    CASE
        WHEN contains(file_path, '/') OR file_path = 'template.csv'
            OR NOT ends_with(lower(file_path), '.csv') THEN 'ignored'
        WHEN size_bytes > 10485760 THEN 'too_large'
        WHEN records IS NULL OR widest > len(header)
            OR array_to_string(tokens, '') <> text || chr(10) THEN 'unreadable'
        WHEN NOT list_has_all(header, required) THEN 'missing_columns'
        ELSE 'accepted'
    END AS status
FROM tokenized
LEFT JOIN contents USING (file_id)
