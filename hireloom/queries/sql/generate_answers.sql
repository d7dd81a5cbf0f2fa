-- uses: asked, attempts
SELECT question_id, level, answer
FROM attempts JOIN asked USING (question_id)
WHERE preset = 'graded' AND level BETWEEN 1 AND 4 AND attempt = 1 AND answer <> ''
