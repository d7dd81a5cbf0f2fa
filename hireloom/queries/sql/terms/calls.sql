-- uses: whitespace
SELECT *,
       CASE WHEN http_status = 429 THEN 'rate_limited'
            WHEN http_status = 200 AND stripped <> '' THEN 'ok'
            WHEN http_status = 200 THEN 'empty'
            ELSE 'error' END AS status
FROM (SELECT DISTINCT ON (call_id) *, trim(text, (FROM whitespace)) AS stripped FROM model_calls)
