-- uses: page_values
SELECT * FROM page_values
