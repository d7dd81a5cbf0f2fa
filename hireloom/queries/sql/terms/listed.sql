-- uses: whitespace
SELECT * FROM company_links WHERE trim(url, (FROM whitespace)) <> ''
