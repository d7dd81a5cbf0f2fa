-- uses: linked_pages
SELECT * FROM linked_pages
