SELECT row_number() OVER (ORDER BY company_links.link_id) AS link_id,
       nullif(name, '') AS name, nullif(url, '') AS url
FROM company_links
