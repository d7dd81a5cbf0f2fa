SELECT *, coalesce(http_status = 200 AND html IS NOT NULL, false) AS good
FROM company_pages
QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) = 1
