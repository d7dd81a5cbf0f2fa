-- uses: calls
SELECT to_timestamp(epoch_us(called_at) // 300000000 * 300) AS window_start, preset,
       count(*) AS calls,
       count(*) FILTER (status = 'ok') AS ok,
       count(*) FILTER (status = 'empty') AS empty,
       count(*) FILTER (status = 'rate_limited') AS rate_limited,
       count(*) FILTER (status = 'error') AS errors
FROM calls
GROUP BY ALL
