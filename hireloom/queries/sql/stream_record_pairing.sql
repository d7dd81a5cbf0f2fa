-- uses: attempts
SELECT question_id, preset, level, attempt, answer, feedback, completed_at
FROM attempts
WHERE succeeded
