-- uses: page_rows
SELECT page_id, row_no, cells FROM page_rows WHERE len(cells) >= 10
