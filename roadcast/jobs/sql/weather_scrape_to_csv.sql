-- uses: page_lines
SELECT
    station_id,
    strftime(page_date, '%-m/%-d/%Y') AS obs_date,
    * EXCLUDE (station_id, page_date, page_id)
FROM page_lines
