-- uses: calls
SELECT client_id, count(*) AS calls, count(*) FILTER (http_status = 429) AS rate_limited,
       count(*) FILTER (gap < 2000000) AS early_calls, max(in_minute) AS peak_per_minute
FROM (
    SELECT client_id, http_status,
           epoch_us(called_at) - lag(epoch_us(called_at)) OVER client AS gap,
           count(*) OVER (client RANGE BETWEEN CURRENT ROW AND 59999999 FOLLOWING) AS in_minute
    FROM calls
    WINDOW client AS (PARTITION BY client_id ORDER BY epoch_us(called_at))
)
GROUP BY client_id
