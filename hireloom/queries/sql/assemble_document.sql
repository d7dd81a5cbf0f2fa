-- uses: scan_pages
SELECT scan_id, count(*)::INT AS pages,
       (greatest(announced, 0) - count(*) FILTER (page_no BETWEEN 1 AND announced))::INT
           AS missing_pages,
       string_agg(text, chr(10) ORDER BY page_no) AS text
FROM scan_pages
GROUP BY scan_id, announced
