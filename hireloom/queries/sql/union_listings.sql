-- uses: listed
SELECT url, row_number() OVER (ORDER BY min(link_id)) AS row_no, min(link_id) AS link_id,
       arg_min_null(name, link_id) AS name, count(*) AS copies, count(DISTINCT list_id) AS lists
FROM listed
GROUP BY url
