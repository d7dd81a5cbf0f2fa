-- uses: successes
SELECT question_id, answer, feedback
FROM successes
WHERE preset = 'capped' AND level = 0 AND attempt = 1
