WITH bound AS (
    SELECT
        file_id,
        record_number,
        [coalesce(record[list_position(header, name)], '') FOR name IN required] AS cells
    FROM (
        SELECT
            file_id, header, required,
            unnest(records) AS record, generate_subscripts(records, 1) AS record_number
        FROM {{parsed_files}}
        WHERE status = 'accepted'
    )
    WHERE record_number > 1
)
SELECT
    file_id, record_number,
    cells[1] AS transaction_id, cells[2] AS date, cells[3] AS merchant, cells[4] AS amount,
    cells[5] AS currency, cells[6] AS type, cells[7] AS category, cells[8] AS account,
    cells[9] AS notes
FROM bound
