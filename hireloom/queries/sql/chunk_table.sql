-- uses: pdf_files, whitespace
WITH sheets AS (
    SELECT doc_id, generate_subscripts(string_split(body, chr(12)), 1)::INT AS page_no,
           string_split(unnest(string_split(body, chr(12))), chr(10)) AS lines
    FROM pdf_files
), stripped AS (
    SELECT doc_id, page_no, generate_subscripts(lines, 1) AS line_no,
           trim(unnest(lines), (FROM whitespace)) AS line
    FROM sheets
)
SELECT doc_id,
       (row_number() OVER (PARTITION BY doc_id ORDER BY page_no, line_no, start))::INT AS chunk_no,
       page_no, substring(line, start + 1, 200) AS text
FROM (SELECT *, unnest(range(0, length(line), 200)) AS start FROM stripped)
