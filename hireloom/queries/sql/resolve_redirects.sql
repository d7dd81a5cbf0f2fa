-- uses: listed, latest_fetches
WITH RECURSIVE visits AS (
    SELECT DISTINCT url AS start, url AS place, 0 AS steps FROM listed
    UNION ALL
    SELECT start, redirect_to, steps + 1
    FROM visits JOIN latest_fetches ON url = place
    WHERE steps <= 20 AND http_status IN (301, 302) AND trim(redirect_to, (FROM whitespace)) <> ''
)
SELECT start AS url,
       CASE WHEN steps <= 20 THEN place END AS final_url,
       CASE WHEN steps <= 20 THEN steps END AS hops,
       CASE WHEN steps > 20 THEN 'too_many' WHEN good THEN 'ok'
            WHEN good IS NULL THEN 'unfetched' ELSE 'failed' END AS outcome
FROM visits LEFT JOIN latest_fetches f ON f.url = place
QUALIFY steps = max(steps) OVER (PARTITION BY start)
