-- uses: listed, latest_fetches
SELECT url, http_status, fetched_at, CASE WHEN good THEN f.html END AS html,
       CASE WHEN good THEN NULL
            WHEN http_status = 200 THEN 'no content'
            WHEN http_status IS NOT NULL THEN 'HTTP ' || http_status
            WHEN trim(f.error, (FROM whitespace)) <> '' THEN f.error
            WHEN fetch_id IS NOT NULL THEN 'network failure'
            WHEN regexp_matches(url, '(?i)^\s*https?://[^/?#:\s]') THEN 'never fetched'
            ELSE 'malformed url' END AS error
FROM (SELECT DISTINCT url FROM listed) LEFT JOIN latest_fetches f USING (url)
