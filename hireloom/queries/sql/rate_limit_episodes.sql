-- uses: calls
WITH placed AS (
    SELECT *, row_number() OVER client AS place, lead(called_at) OVER client AS next_at
    FROM calls
    WINDOW client AS (PARTITION BY client_id ORDER BY called_at, call_id)
), limited AS (
    SELECT *, place - row_number() OVER (PARTITION BY client_id ORDER BY place) AS episode
    FROM placed
    WHERE http_status = 429
)
SELECT client_id, arg_min(call_id, place) AS first_call_id, min(called_at) AS started_at,
       count(*) AS calls,
       count(DISTINCT (question_id, preset, level, attempt, stage)) AS requests,
       (epoch_us(arg_max_null(next_at, place)) - epoch_us(min(called_at))) // 1000 AS recovery_ms
FROM limited
GROUP BY client_id, episode
