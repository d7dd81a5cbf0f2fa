-- uses: whitespace
SELECT link_id, name, url, fetch_id, html,
       CASE WHEN fetch_id IS NOT NULL THEN NULL
            WHEN trim(url, (FROM whitespace)) <> '' THEN 'no good fetch'
            ELSE 'no link' END AS reason
FROM company_links
LEFT JOIN (
    SELECT * FROM company_pages
    WHERE http_status = 200 AND html IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) = 1
) USING (url)
