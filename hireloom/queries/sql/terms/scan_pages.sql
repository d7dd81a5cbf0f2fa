SELECT scan_id, page_no, coalesce(text, '') AS text,
       max(page_count) OVER (PARTITION BY scan_id) AS announced,
       min(decoded_at) OVER (PARTITION BY scan_id, page_no) AS first_decoded_at
FROM scanned_pages
QUALIFY row_number() OVER (
    PARTITION BY scan_id, page_no ORDER BY decoded_at DESC, delivery_id DESC) = 1
