-- The body rows of every page. Only the entities that weather pages use are decoded.
WITH bodies AS (
    SELECT
        page_id,
        regexp_extract_all(
            regexp_replace(html, '(?is)<thead\b.*?</thead>|<tfoot\b.*?</tfoot>', '', 'g'),
            '(?is)<tr\b.*?</tr>'
        ) AS found
    FROM weather_pages
), numbered AS (
    SELECT page_id, generate_subscripts(found, 1) - 1 AS row_no, unnest(found) AS markup FROM bodies
)
SELECT
    page_id,
    row_no::INT AS row_no,
    list_transform(
        regexp_extract_all(markup, '(?is)<td\b[^>]*>(.*?)</td>', 1),
        lambda cell: regexp_replace(cell, '<[^>]*>', '', 'g')
            .regexp_replace('&nbsp;|&#160;', ' ', 'g')
            .regexp_replace('&deg;|&#176;', '°', 'g')
            .replace('&quot;', '"')
            .replace('&lt;', '<')
            .replace('&gt;', '>')
            .replace('&amp;', '&')
            .regexp_replace('[\pZ\t-\r\x85]+', ' ', 'g')
            .trim()
    ) AS cells
FROM numbered
