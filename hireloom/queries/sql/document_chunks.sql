-- uses: scan_pages, whitespace
WITH stripped AS (
    SELECT scan_id, page_no, generate_subscripts(string_split(text, chr(10)), 1) AS line_no,
           trim(unnest(string_split(text, chr(10))), (FROM whitespace)) AS line
    FROM scan_pages
)
SELECT scan_id,
       (row_number() OVER (PARTITION BY scan_id ORDER BY page_no, line_no, start))::INT AS chunk_no,
       substring(line, start + 1, 200) AS text
FROM (SELECT *, unnest(range(0, length(line), 200)) AS start FROM stripped)
