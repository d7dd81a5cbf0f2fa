-- uses: calls
-- The last call that was really made for each request.
SELECT question_id, preset, level, attempt, stage, called_at, status, place AS made,
       CASE WHEN status = 'ok' THEN stripped ELSE '' END AS reply
FROM (
    SELECT *,
           row_number() OVER request AS place,
           count(*) FILTER (status <> 'rate_limited') OVER (
               request ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS decided_before
    FROM calls
    WINDOW request AS (
        PARTITION BY question_id, preset, level, attempt, stage ORDER BY called_at, call_id)
)
WHERE place <= 3 AND decided_before = 0
QUALIFY place = max(place) OVER (PARTITION BY question_id, preset, level, attempt, stage)
