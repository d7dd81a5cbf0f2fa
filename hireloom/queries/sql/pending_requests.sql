-- uses: asked, attempts
WITH slots AS (
    SELECT question_id,
           unnest(['instruction', 'capped', 'graded', 'graded', 'graded', 'graded']) AS preset,
           unnest([0, 0, 1, 2, 3, 4]) AS level,
           unnest([5, 1, 1, 1, 1, 1]) AS wanted
    FROM asked
), logged AS (
    SELECT question_id, preset, level, count(DISTINCT attempt) FILTER (succeeded) AS done,
           max(attempt) AS highest, max(called_at) AS last_called_at
    FROM calls JOIN attempts USING (question_id, preset, level, attempt)
    GROUP BY ALL
)
SELECT question_id, preset, level, (wanted - coalesce(done, 0))::INT AS missing,
       coalesce(highest, 0) + 1 AS next_attempt, last_called_at
FROM slots LEFT JOIN logged USING (question_id, preset, level)
WHERE missing > 0
