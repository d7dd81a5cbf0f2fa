-- uses: listed
WITH companies AS (FROM listed QUALIFY link_id = max(link_id) OVER (PARTITION BY url))
SELECT crawl_id, search_id, count(url) AS companies
FROM crawls s
LEFT JOIN companies c
    ON (s.industry IS NULL OR s.industry = c.industry)
    AND (s.province IS NULL OR s.province = c.province)
    AND (s.city IS NULL OR s.city = c.city)
    AND (coalesce(len(s.size_classes), 0) = 0 OR list_contains(s.size_classes, c.size_class))
GROUP BY ALL
