-- uses: graded_run
WITH RECURSIVE candidates AS (
    SELECT question_id, level, record_no IS NOT NULL AS succeeded,
           row_number() OVER (ORDER BY question_id, level) AS turn,
           count(record_no) OVER (ORDER BY question_id, level) AS records
    FROM (SELECT question_id, unnest([1, 2, 3, 4]) AS level FROM asked)
    LEFT JOIN graded_run USING (question_id, level)
), waves AS (
    SELECT 1 AS wave, 1::BIGINT AS first_turn, 1096::BIGINT AS last_turn
    UNION ALL
    SELECT wave + 1, last_turn + 1, last_turn + 1096 - records
    FROM waves JOIN candidates ON turn = last_turn
    WHERE records < 1096
)
SELECT question_id, level, wave, succeeded
FROM candidates JOIN waves ON turn BETWEEN first_turn AND last_turn
