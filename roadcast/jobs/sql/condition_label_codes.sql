-- uses: readings
SELECT
    reading_id,
    CASE
        WHEN condition_text IS NOT NULL
        THEN dense_rank() OVER (ORDER BY condition_text NULLS LAST) - 1
    END::INT AS condition_code,
    condition_text AS decoded
FROM readings
