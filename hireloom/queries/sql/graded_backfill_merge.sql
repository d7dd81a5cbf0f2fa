-- uses: successes
SELECT question_id, level, attempt, question, answer, feedback
FROM successes
WHERE preset = 'graded' AND level BETWEEN 1 AND 4
QUALIFY attempt = min(attempt) OVER (PARTITION BY question_id, level)
