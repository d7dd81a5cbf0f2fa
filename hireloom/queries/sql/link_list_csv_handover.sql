SELECT list_id, row_number() OVER (PARTITION BY list_id ORDER BY link_id) AS row_no,
       nullif(name, '') AS name, nullif(url, '') AS url
FROM company_links
