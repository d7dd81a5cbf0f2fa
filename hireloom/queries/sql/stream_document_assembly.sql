-- uses: scan_pages
SELECT scan_id, announced AS page_count, max(first_decoded_at) AS completed_at,
       string_agg(text, chr(10) ORDER BY page_no) AS text
FROM scan_pages
WHERE page_no BETWEEN 1 AND announced
GROUP BY scan_id, announced
HAVING count(*) = announced
