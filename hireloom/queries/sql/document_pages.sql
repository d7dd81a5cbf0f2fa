-- uses: pdf_files
SELECT doc_id, generate_subscripts(string_split(body, chr(12)), 1)::INT AS page_no,
       unnest(string_split(body, chr(12))) AS text, NULL AS error
FROM pdf_files
WHERE body IS NOT NULL
UNION ALL
SELECT doc_id, 0, NULL,
       CASE WHEN octet_length(content) > 0 THEN 'not valid UTF-8' ELSE 'empty file' END
FROM pdf_files
WHERE body IS NULL
