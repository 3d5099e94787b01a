-- The Bronze rows of one load of all uploads.
SELECT * EXCLUDE (file_id, record_number)
    REPLACE (TIMESTAMPTZ '2026-07-10 00:00:00+00' AS _ingested_at)
FROM {{stream_drop_folder}}
