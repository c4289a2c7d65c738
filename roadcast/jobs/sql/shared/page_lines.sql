-- uses: used_pages, html_table_rows
-- The observations of the pages that count, as text.
SELECT
    used_pages.*,
    row_no,
    nullif(cells[1], '') AS obs_time,
    nullif(trim(replace(cells[2], ' °F', '')), '') AS temperature_f,
    nullif(trim(replace(cells[4], ' %', '')), '') AS humidity_pct,
    nullif(trim(replace(replace(cells[6], ' km/h', ''), ' mph', '')), '') AS wind_speed,
    nullif(trim(replace(cells[8], ' in', '')), '') AS pressure_in,
    nullif(cells[10], '') AS condition_text
FROM used_pages
JOIN html_table_rows USING (page_id)
