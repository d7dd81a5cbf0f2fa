-- uses: linked_pages
SELECT link_id, name, url, reason FROM linked_pages WHERE fetch_id IS NULL
